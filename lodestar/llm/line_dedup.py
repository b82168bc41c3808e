"""Remove runs of lines that occur in more than one place of a corpus.

A rolling hash over the hashes of neighbouring lines chooses where blocks begin:
at its local minima. Lines inserted or removed elsewhere therefore don't shift the
blocks, and long equal passages fall into equal blocks. Short passages and the edges
of long ones hold no whole block, so every pair of neighbouring lines is looked up
too; overlapping repeated pairs make up a repeated run of any length. Digests find
what may repeat; only those texts are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import let, read_documents

#: A run of fewer letters and digits is ordinary structure, such as closing brackets and blank lines, and stays.
LEAST_LETTERS = 40


def _block_starts(lines: Column) -> Column:
    """The positions of the lines that begin a block."""

    def minima(rolling: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(rolling) - 1)
        lowest = lambda i: (F.get(rolling, i) < F.get(rolling, i - 1)) & (F.get(rolling, i) <= F.get(rolling, i + 1))
        return F.filter(places, lambda i: (i == 0) | ((i > 1) & F.coalesce(lowest(i), F.lit(False))))

    def roll(hashes: Column) -> Column:
        return let(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i - 1))), minima)

    return let(F.transform(lines, lambda line: F.xxhash64(line)), roll)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _joined(lines: Column, start: Column, n: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, n), "\n")


def line_blocks(text: Column) -> Column:
    """The text as an array of blocks (start, lines, text); joined by line feeds they give the text again."""

    def cut(lines: Column) -> Column:
        def blocks(starts: Column) -> Column:
            size = lambda start, k: F.coalesce(F.get(starts, k + 1), F.size(lines)) - start
            part = lambda start, k: F.struct(
                start.alias("start"), size(start, k).alias("lines"), _joined(lines, start, size(start, k)).alias("text")
            )
            return F.transform(starts, part)

        return let(_block_starts(lines), blocks)

    return let(_lines(text), cut)


def _passages(text: Column) -> Column:
    """Every pair of neighbouring lines and every longer block, as an array of (start, lines, digest)."""
    passage = lambda start, lines, digest: F.struct(start.alias("start"), lines.alias("lines"), digest.alias("digest"))

    def pairs(hashes: Column) -> Column:
        pair = lambda h, i: passage(i, F.lit(2), F.xxhash64(h, F.get(hashes, i + 1)))
        return F.transform(F.slice(hashes, 1, F.size(hashes) - 1), pair)

    longer = F.filter(line_blocks(text), lambda b: b["lines"] > 2)
    blocks = F.transform(longer, lambda b: passage(b["start"], b["lines"], F.xxhash64(b["text"])))
    return F.concat(let(F.transform(_lines(text), lambda line: F.xxhash64(line)), pairs), blocks)


def _long_runs(gone: Column, lines: Column, least_letters: int) -> Column:
    """Of the lines to be removed, in order, those in runs of neighbours with enough letters."""
    first = F.filter(gone, lambda line, i: (i == 0) | (F.get(gone, i - 1) != line - 1))
    last = F.filter(gone, lambda line, i: F.coalesce(F.get(gone, i + 1) != line + 1, F.lit(True)))
    runs = F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
    text = lambda run: _joined(lines, run["first"], run["last"] - run["first"] + 1)
    long = F.filter(runs, lambda run: F.length(F.regexp_replace(text(run), r"[^\p{L}\p{N}]", "")) >= least_letters)
    return F.flatten(F.transform(long, lambda run: F.sequence(run["first"], run["last"])))


def remove_repeated_blocks(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = LEAST_LETTERS
) -> DataFrame:
    """Remove every run of two or more lines that stands elsewhere too, except where it stands first.

    First is the smallest id, then the place in the text. A line goes if it and a
    neighbour stood next to each other before, unless the lines that would go there in
    a row have fewer than ``least_letters`` letters and digits between them: then all
    of them stay. All columns are returned, the text without those lines, and two more: ``n_lines`` of the
    input and ``n_removed_lines``. A text that consists of repeated runs becomes empty; a
    null text stays null with no lines. Rows that repeat in id and text count as one
    document and keep the same lines. Input columns named like the two new ones are
    replaced.
    """
    docs = documents.withColumn("__row", F.xxhash64(id_col, text_col))
    passages = docs.select("__row", F.col(id_col).alias("id"), F.inline(_passages(F.col(text_col))))
    # Within one text a passage may repeat as well, so places are counted, not texts.
    place = F.xxhash64("__row", "start")
    twice = passages.groupBy("digest").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    suspects = passages.join(twice.where("one != other").select("digest"), "digest", "left_semi")
    wanted = suspects.groupBy("__row").agg(F.collect_set(F.struct("start", "lines", "digest")).alias("places"))
    texts = docs.select("__row", F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # A single line is no passage, so such texts needn't be sent.
    texts = texts.where(F.contains("text", F.lit("\n"))).join(wanted, "__row")
    passage = lambda lines: F.transform(
        "places", lambda p: F.struct(p["start"], p["lines"], p["digest"], _joined(lines, p["start"], p["lines"]).alias("text"))
    )
    found = texts.select("__row", "id", F.inline(let(_lines(F.col("text")), passage)))
    # Where texts of one digest differ, a second one tells them apart, so each text is sent only once.
    found = found.withColumn("second", F.xxhash64("text", F.lit(1)))
    place = F.struct("id", "__row", "start")
    same = found.groupBy("digest", "text").agg(F.min(place).alias("first")).withColumn("second", F.xxhash64("text", F.lit(1)))
    same = same.groupBy("digest", "second").agg(F.min("first").alias("first"), F.count("*").alias("texts")).where("texts = 1")
    later = found.join(same, ["digest", "second"]).where(place != F.col("first"))
    later = later.select("__row", F.explode(F.expr("sequence(start, start + lines - 1)")).alias("line"))
    gone = later.groupBy("__row").agg(F.sort_array(F.collect_set("line")).alias("__gone"))

    marked = docs.join(gone, "__row", "left")
    long = let(F.col("__gone"), lambda gone: let(_lines(F.col(text_col)), lambda lines: _long_runs(gone, lines, least_letters)))
    marked = marked.withColumn("__gone", F.when(F.col("__gone").isNotNull(), long))

    def without_gone(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    left = let(_lines(F.col(text_col)), without_gone)
    result = marked.withColumns(
        {
            "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(_lines(F.col(text_col)))).cast("long"),
            "n_removed_lines": F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).cast("long"),
            text_col: F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(left),
        }
    )
    return result.drop("__row", "__gone")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document, or its own text, has already."""
    left = remove_repeated_blocks(read_documents(spark, sf_dir))
    return left.select("doc_id", "n_lines", "n_removed_lines", "text")
