"""Find benchmark items in training texts.

The items form an inverted index with BM25 weights; the training texts are the
queries. They are cut into overlapping passages, long enough that every item fits
into one. As in WAND, upper bounds decide what is scored at all: an item's most
common terms can't reach its threshold by themselves, so only passages with one of
its other terms are scored against it. Each item is a block of its own, so its bounds
are exact. All items above the threshold are retrieved for every passage, and
confirmed by the share of their word sequences that the passage contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import read_documents
from lodestar.llm.words import Words, hash_words, segment_hashes, slices

#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75
#: A passage retrieves the items of which it has this share of the weight.
RETRIEVED = 0.6
#: An item is confirmed by this share of its sequences of so many words.
CONFIRMED, SEQUENCE_WORDS = 0.8, 5
#: Least words of half a passage.
HALF_PASSAGE = 64
#: Items with fewer bytes of letters and digits are too short to judge: their words stand in many harmless texts.
LEAST_BYTES = 32
#: Items of an index; larger benchmarks are searched in turns, with the same weights.
INDEX_ITEMS = 50_000


@dataclass
class BenchmarkTerms:
    """What the weights of a term depend on: the whole benchmark, not the items of one index."""

    terms: np.ndarray
    having: np.ndarray
    items: int
    mean_words: float
    most_words: int


@dataclass
class BenchmarkIndex:
    """The terms of every item with their share of its threshold, and each term's items."""

    ids: pa.Array
    terms: np.ndarray
    some: np.ndarray
    item_terms: np.ndarray
    item_weights: np.ndarray
    item_bounds: np.ndarray
    leading_items: np.ndarray
    leading_bounds: np.ndarray
    sequences: list[np.ndarray]
    sizes: np.ndarray
    half: int


def _words(texts: pa.Array) -> Words:
    return hash_words(pc.utf8_lower(texts), punctuation=True)


def _sequences(words: Words, first: int, last: int, size: int) -> np.ndarray:
    """The distinct sequences of so many words in a range."""
    starts = np.arange(first, max(last - size + 1, first)) if size else np.zeros(0, dtype=np.int64)
    return np.unique(segment_hashes(words.hashes[first:last], starts - first, starts - first + size))


def _terms_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct terms with its number of words."""
    for batch in batches:
        for part in slices(batch):
            words = _words(part.column("text"))
            for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                terms = np.unique(words.hashes[a:b]).view(np.int64)
                yield pa.record_batch({"term": terms, "first": np.arange(len(terms)) == 0, "words": np.full(len(terms), b - a)})


def benchmark_terms(items: DataFrame) -> BenchmarkTerms:
    """Count the items that have each term, over all items; only the benchmark's vocabulary reaches the driver."""
    found = items.select("text").mapInArrow(_terms_of_items, "term long, first boolean, words long")
    # An item has one first term, which stands for the item itself.
    counts = found.groupBy("term").agg(
        F.count("*").alias("having"), F.count_if("first").alias("items"),
        F.coalesce(F.sum(F.when(F.col("first"), F.col("words"))), F.lit(0)).alias("words"), F.max("words").alias("most")).toArrow()
    terms, having, n, words, most = (counts.column(c).to_numpy() for c in ("term", "having", "items", "words", "most"))
    terms = terms.view(np.uint64)
    order = np.argsort(terms)
    return BenchmarkTerms(terms[order], having[order], int(n.sum()), words.sum() / max(n.sum(), 1), int(most.max(initial=0)))


def build_index(items: pa.Table, known: BenchmarkTerms) -> BenchmarkIndex:
    """Index the columns id and text; items without words are never found."""
    texts = items.column("text").combine_chunks()
    words = _words(texts)
    length = np.diff(words.bounds)
    terms, term = np.unique(words.hashes, return_inverse=True)
    pair, often = np.unique(words.text_of_word() << 32 | term, return_counts=True)
    item, term = pair >> 32, pair & 0xFFFFFFFF
    having = known.having[np.searchsorted(known.terms, terms)]
    rarity = np.log1p((known.items - having + 0.5) / (having + 0.5))
    norm = K1 * (1 - B + B * length / max(known.mean_words, 1))
    weight = rarity[term] * often * (K1 + 1) / (often + norm[item])
    weight /= RETRIEVED * np.bincount(item, weight, len(texts))[item]
    # Common terms first: those whose weights stay below the threshold together can't retrieve the item.
    order = np.lexsort((-having[term], item))
    item, term, weight = item[order], term[order], weight[order]
    bounds = np.searchsorted(item, np.arange(len(texts) + 1))
    total = np.concatenate([[0.0], np.cumsum(weight)])
    leading = total[1:] - total[bounds[item]] >= 1 - 1e-9
    by_term = np.lexsort((item[leading], term[leading]))
    # An item of fewer words, as in scripts without spaces, is one sequence.
    sizes = np.minimum(length, SEQUENCE_WORDS)
    some = np.zeros(1 << 16, dtype=bool)
    some[terms >> np.uint64(48)] = True
    return BenchmarkIndex(
        ids=items.column("id").combine_chunks(),
        terms=terms,
        some=some,
        item_terms=term,
        item_weights=weight,
        item_bounds=bounds,
        leading_items=item[leading][by_term],
        leading_bounds=np.searchsorted(term[leading][by_term], np.arange(len(terms) + 1)),
        sequences=[_sequences(words, a, b, n) for a, b, n in zip(words.bounds[:-1], words.bounds[1:], sizes, strict=True)],
        sizes=sizes,
        half=max(HALF_PASSAGE, known.most_words),
    )


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of all ranges in a row, and the range that each belongs to."""
    size = ends - starts
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + starts[owner], owner


def search(index: BenchmarkIndex, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, item, score (1 at the threshold) and confirmed share of every item found in a text."""
    nothing = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0)
    words = _words(texts)
    if not len(index.terms) or not len(words.hashes):
        return nothing
    length = np.diff(words.bounds)
    halves = -(-length // index.half)
    base = np.concatenate([[0], np.cumsum(halves)])
    at = np.flatnonzero(index.some[words.hashes >> np.uint64(48)])
    term = np.minimum(np.searchsorted(index.terms, words.hashes[at]), len(index.terms) - 1)
    known = index.terms[term] == words.hashes[at]
    at, term = at[known], term[known]
    text = np.searchsorted(words.bounds, at, side="right") - 1
    half = base[text] + (at - words.bounds[text]) // index.half
    # A passage is a half and the next one; a leading term brings both passages around it.
    place, owner = _ranges(index.leading_bounds[term], index.leading_bounds[term + 1])
    item, near = index.leading_items[place], half[owner]
    before = near > base[text[owner]]
    pairs = np.unique(np.concatenate([near, near[before] - 1]) << 32 | np.concatenate([item, item[before]]))
    if not len(pairs):
        return nothing
    passage, item = pairs >> 32, pairs & 0xFFFFFFFF
    wanted = np.zeros(base[-1] + 2, dtype=bool)
    wanted[passage] = wanted[passage + 1] = True
    present = np.unique(half[wanted[half]] << 32 | term[wanted[half]])
    place, owner = _ranges(index.item_bounds[item], index.item_bounds[item + 1])
    text = np.searchsorted(base, passage, side="right") - 1
    follows = passage + 1 < base[text + 1]

    def holds(half_: np.ndarray) -> np.ndarray:
        key = half_[owner] << 32 | index.item_terms[place]
        return present[np.minimum(np.searchsorted(present, key), len(present) - 1)] == key

    has = holds(passage) | (holds(passage + 1) & follows[owner])
    score = np.bincount(owner, index.item_weights[place] * has, len(item))
    hit = score >= 1 - 1e-9
    text, item, passage, score = text[hit], item[hit], passage[hit], score[hit]
    first = words.bounds[text] + (passage - base[text]) * index.half
    last = np.minimum(first + 2 * index.half, words.bounds[text + 1])
    share = np.zeros(len(item))
    for k, (i, a, b) in enumerate(zip(item, first, last, strict=True)):
        share[k] = np.isin(index.sequences[i], _sequences(words, a, b, index.sizes[i])).mean()
    good = share >= CONFIRMED
    return text[good], item[good], score[good], share[good]


def _long_enough(text_col: str) -> Column:
    letters = F.regexp_replace(text_col, r"[\x00-\x7F&&[^0-9A-Za-z]]", "")
    return F.coalesce(F.octet_length(letters) >= LEAST_BYTES, F.lit(False))


def items_too_short(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The benchmark items that are never looked for, null and empty ones included."""
    return benchmark.where(~_long_enough(text_col))


def _indexes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[BenchmarkIndex]:
    """Indexes of at most about INDEX_ITEMS items each, one after the other."""
    items = benchmark.where(_long_enough(text_col)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = benchmark_terms(items)
    turns = -(-known.items // INDEX_ITEMS)
    for turn in range(turns):
        yield build_index(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(turns)) == turn).toArrow(), known)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row for each input row and benchmark item found in its text.

    Columns: the id, the item's id, ``score`` (BM25, in units of the item's threshold)
    and ``overlap`` (the share of the item's word sequences), each of the best passage.
    Case and ASCII punctuation don't matter. Null and empty texts contain nothing, and
    items under LEAST_BYTES are not looked for (:func:`items_too_short`). Equal items are all reported.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = docs.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    kinds = f"id {id_type}, item {item_type}, score double, overlap double"

    def run_with(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    text, item, score, share = search(index, part.column("text"))
                    order = np.lexsort((-score, -share, item, text))
                    key = (text << 32 | item)[order]
                    best = order[np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]]
                    ids, items = part.column("id").take(pa.array(text[best])), index.ids.take(pa.array(item[best]))
                    yield pa.record_batch({"id": ids, "item": items, "score": score[best], "overlap": share[best]})

        return run

    found = documents.sparkSession.createDataFrame([], kinds)
    for index in _indexes(benchmark, item_col, item_text_col):
        found = found.union(docs.mapInArrow(run_with(index), kinds))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The documents that contain no benchmark item, all columns unchanged."""

    def run_with(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text_col):
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[search(index, part.column(text_col))[0]] = False
                    yield part.filter(pa.array(clean))

        return run

    for index in _indexes(benchmark, item_col, item_text_col):
        documents = documents.mapInArrow(run_with(index), documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_benchmark_items(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "benchmark"))
