"""Order-sensitive fingerprints of texts: order MinHash.

A text is seen as its k-mers of words, each numbered by its occurrence, so that
repeats count. All k-mers are dealt by their hash into as many ranges as the
fingerprint has components, and each component takes the two smallest from the
start of its range on; they are put back into text order and hashed together. Where
a range has too few, those of the next ranges follow, after the last range the first.
So every k-mer counts, however long the text is. Two texts share a component if they
have the same k-mers in the same order there, which makes the share of equal
components fall with the edit distance, and not only with the difference of the sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import let, read_documents, words_of
from lodestar.operators.keys import dense_keys

_RANGE_BITS = 6
#: Components of a fingerprint.
COMPONENTS = 1 << _RANGE_BITS
#: Words in a k-mer; a shorter text is one k-mer.
KMER_WORDS = 2
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1


def _at(place: Column, digest: Column) -> Column:
    """A number that sorts by hash, then by place."""
    return digest.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.least(place, F.lit(_PLACE)).cast("long"))


def _kmers(words: Column) -> Column:
    """Each k-mer's hash and place in one number, in ascending order."""
    last = lambda w: F.greatest(F.size(w) - KMER_WORDS + 1, F.least(F.size(w), F.lit(1)))
    kmer = lambda w: lambda x, i: _at(i, F.xxhash64(x, *(F.get(w, i + k) for k in range(1, KMER_WORDS))))
    return F.sort_array(let(words, lambda w: F.transform(F.slice(w, 1, last(w)), kmer(w))))


def _numbered(kmers: Column) -> Column:
    """Give the second and later occurrences of a k-mer hashes of their own."""
    digest = lambda x: F.shiftright(x, _PLACE_BITS)
    is_new = lambda all_, x, i: F.coalesce(digest(F.get(all_, i - 1)) != digest(x), F.lit(True))

    def renumber(repeats: Column) -> Column:
        # Where each k-mer's repeats begin: a running maximum in doubling steps.
        begins = F.transform(repeats, lambda x, i: F.when(is_new(repeats, x, i), i).otherwise(0))
        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(repeats) + 1.0)).cast("int"))
        wider = lambda m, s: F.transform(
            m, lambda v, i: F.greatest(v, F.get(m, i - F.call_function("shiftleft", F.lit(1), s)))
        )
        number = lambda m: F.transform(
            repeats, lambda x, i: _at(x.bitwiseAND(F.lit(_PLACE)), F.xxhash64(digest(x), i - F.get(m, i)))
        )
        return let(F.aggregate(steps, begins, wider), number)

    def both(all_: Column) -> Column:
        first = F.filter(all_, lambda x, i: is_new(all_, x, i))
        repeats = F.filter(all_, lambda x, i: ~is_new(all_, x, i))
        return let(repeats, lambda r: F.when(F.size(r) == 0, all_).otherwise(F.sort_array(F.concat(first, renumber(r)))))

    return let(kmers, both)


def _range_starts(kmers: Column) -> Column:
    """For each component, the position of the first k-mer from the start of its range on."""
    lowest = -COMPONENTS // 2
    range_of = lambda i: F.shiftright(F.get(kmers, i), 64 - _RANGE_BITS).cast("int")
    is_first = lambda x, i: F.coalesce(range_of(i) != range_of(i - 1), F.lit(True))
    firsts = F.filter(F.transform(kmers, lambda x, i: F.when(is_first(x, i), i)), lambda i: i.isNotNull())
    # A k-mer also serves the empty ranges before its own; the first one those after the last.
    served = lambda i: F.array_repeat(i, range_of(i) - F.coalesce(range_of(i - 1), F.lit(lowest - 1)))
    after = F.array_repeat(F.lit(0), -lowest - 1 - F.coalesce(range_of(F.size(kmers) - 1), F.lit(lowest - 1)))
    return F.concat(F.flatten(F.transform(firsts, served)), after)


def fingerprint(text: Column) -> Column:
    """The text's components as an array of integers; texts without words have equal ones."""

    def components(kmers: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.lit(_PLACE))
        digest = lambda x: F.shiftright(x, _PLACE_BITS)

        def component(i: Column) -> Column:
            one, two = F.get(kmers, i), F.get(kmers, F.when(i + 1 < F.size(kmers), i + 1).otherwise(0))
            in_order = place(one) <= place(two)
            pair = F.xxhash64(digest(F.when(in_order, one).otherwise(two)), digest(F.when(in_order, two).otherwise(one)))
            return pair.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")

        return F.transform(_range_starts(kmers), component)

    return let(_numbered(_kmers(words_of(text))), components)


def likeness(one: Column, other: Column) -> Column:
    """The share of components that two fingerprints have in common, 0 to 1."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), lambda i: F.get(one, i) == F.get(other, i))
    return F.size(equal) / float(COMPONENTS)


def as_text(components: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each component."""
    return F.array_join(F.transform(components, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def with_next_halves(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text after its second half is overwritten by the next document's start.

    Next is the document with the next smaller id; after the smallest comes the
    largest. Returns the id, ``n_chars``, ``edited`` (the edited text), and the
    components ``own``, ``changed`` (of the edited text) and ``following`` (of the next
    text). A null text counts as empty. Rows that repeat in id and text count as one
    document when the next one is looked up, and each get their result; of different
    texts under one id, the order is fixed by their hashes. Ids that are null come last.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = documents.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("row", F.xxhash64("id", "text"))
    lengths = docs.select("id", "row", F.char_length("text").cast("long").alias("n_chars"))
    ranked = dense_keys(lengths.groupBy("id", "row", "n_chars").count(), [F.col("id").desc_nulls_last(), "row"], "rank")
    total = ranked.groupBy().count().first()[0]
    after = ranked.select(F.col("row").alias("taker"), F.col("n_chars").alias("chars"), (F.col("rank") % max(total, 1) + 1).alias("rank"))
    givers = ranked.select("row", "rank").join(after, "rank").drop("rank")

    # Each text is sent once, to say what it keeps and what it gives to another; then both halves meet.
    printed = docs.select("row", "text", fingerprint(F.col("text")).alias("own")).join(givers, "row")
    start = F.substring(F.col("text"), F.lit(1), F.floor(F.col("chars") / 2).cast("int"))
    length = F.char_length("text")
    kept = F.substring(F.col("text"), F.lit(1), length - F.floor(length / 2).cast("int"))
    nothing = F.lit(None)
    halves = F.array(
        F.struct(F.col("row").alias("row"), kept.alias("kept"), nothing.cast("string").alias("given"), F.col("own").alias("own"), nothing.cast("array<int>").alias("following")),
        F.struct(F.col("taker").alias("row"), nothing.cast("string").alias("kept"), start.alias("given"), nothing.cast("array<int>").alias("own"), F.col("own").alias("following")),
    )
    met = printed.select(F.explode(halves).alias("h")).select("h.*").groupBy("row")
    met = met.agg(*(F.max(c).alias(c) for c in ("kept", "given", "own", "following")))
    met = met.withColumn("edited", F.concat("kept", "given")).withColumn("changed", fingerprint(F.col("edited")))
    copies = ranked.select("row", "id", "n_chars", F.explode(F.sequence(F.lit(1), F.col("count"))))
    result = copies.join(met, "row")
    return result.select(F.col("id").alias(id_col), "n_chars", "edited", "own", "changed", "following")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and its half-overwritten text, and how alike they and the next document's are."""
    found = with_next_halves(read_documents(spark, sf_dir))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
