"""Remove passages that occur more than once anywhere in a corpus.

The texts are parsed by recompression (see ``recompression``), which names equal
stretches alike wherever they stand. Four steps follow:

1. Spark counts the names of all texts. A long symbol that occurs twice proves
   that its whole stretch is repeated.
2. A window of words that holds a symbol found nowhere else can't be repeated, so
   most of the remaining text needs no further look.
3. The windows still open, chiefly those across the edges of long repeats, are
   compared by their digests.
4. Every word inside a repeated window is removed.

The result equals a comparison of all windows with each other. Names and digests
have 64 bits; two different stretches share one with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.recompression import LEAST_ANCHOR_WORDS, Symbols, anchors, long_symbols
from lodestar.llm.tables import read_documents
from lodestar.llm.words import Words, hash_words, mix, segment_hashes, slices

#: Consecutive words that count as a passage.
WINDOW_WORDS = 35
#: A repeated range; a window to be judged; a window in a repeated range, of use to other texts only.
SURE, OPEN, SHOWN = 0, 1, 2
_LONG = np.uint64(0x5851F42D4C957F2D)


def _parse(texts: pa.Array, window: int) -> tuple[Words, Symbols, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, usable anchors and long symbols of some texts."""
    words = hash_words(texts)
    symbols = anchors(words.hashes, words.bounds)
    names, start, end = long_symbols(symbols, words.bounds, window)
    usable = (symbols.high - symbols.low <= window) & (symbols.end - symbols.start >= LEAST_ANCHOR_WORDS)
    symbols = symbols.take(usable)
    # Anchors only rule windows out, so shorter names do for them and are cheaper to send.
    symbols.names >>= np.uint64(16)
    return words, symbols, (names ^ _LONG, start, end)


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of so many places lie in one of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _inside(size: int, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """At which places a window starts that lies in one of the ranges as a whole."""
    return _covered(size, starts, ends - window + 1)


def _owner(words: Words, at: np.ndarray) -> np.ndarray:
    """The text that holds each of these words."""
    return np.searchsorted(words.bounds, at, side="right") - 1


def _with_text(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(names + mix(text.astype(np.uint64)))


def _names(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, symbols, (names, start, _) = _parse(part.column("text"), window)
                keys = part.column("key").to_numpy(zero_copy_only=False)
                at = np.concatenate([symbols.start, start])
                owner = _owner(words, at)
                found = np.concatenate([symbols.names, names]).view(np.int64)
                yield pa.record_batch({"key": keys[owner], "name": found})

    return run


def _repeats_and_open_windows(window: int):
    """The ranges known to be repeated, and the windows that remain to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, symbols, (names, start, end) = _parse(part.column("text"), window)
                repeated = part.column("names").flatten().to_numpy().view(np.uint64)
                size, texts = len(words.hashes), part.num_rows
                sure = np.isin(names, repeated)
                names, start, end = names[sure], start[sure], end[sure]
                # Of copies, the text with the smallest key shows the windows inside to all others.
                later = part.column("later")
                owner = np.repeat(np.arange(texts), pc.list_value_length(later).to_numpy(zero_copy_only=False))
                later = _with_text(later.flatten().to_numpy().view(np.uint64), owner)
                shown = np.isin(_with_text(names, _owner(words, start)), later)
                shown = _inside(size, start[shown], end[shown], window)
                alone = ~np.isin(symbols.names, repeated)
                dead = _covered(size, np.maximum(symbols.high[alone] - window, 0), symbols.low[alone] + 1)
                at = np.arange(size)
                last = np.repeat(words.bounds[1:], np.diff(words.bounds))
                at = at[(at + window <= last) & ~dead & ~shown]
                unknown = np.concatenate([[0], np.cumsum(~_covered(size, start, end))])
                base = words.bounds[:-1]
                first, last = np.concatenate([start, at]), np.concatenate([end, at + window])
                owner = _owner(words, first)
                # A digest of its own keeps a range that is sure apart from all windows.
                kind = np.where(unknown[at + window] > unknown[at], OPEN, SHOWN)
                kind = np.concatenate([np.full(len(start), SURE), kind]).astype(np.int32)
                digest = np.concatenate([mix(names + np.uint64(1)), segment_hashes(words.hashes, at, at + window)])
                yield pa.record_batch(
                    {
                        "key": part.column("key").take(pa.array(owner)),
                        "start": (first - base[owner]).astype(np.int32),
                        "end": (last - base[owner]).astype(np.int32),
                        "kind": kind,
                        "digest": digest.view(np.int64),
                    }
                )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            total, removed, kept = [], [], []
            for text, start, end in zip(*(part.column(c) for c in ("text", "start", "end")), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if start.is_valid:
                    gone = _covered(len(words), start.values.to_numpy(), end.values.to_numpy())
                    words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch(
                {
                    "id": part.column("id"),
                    "n_words": pa.array(total, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "text": pa.array(kept, pa.string()),
                }
            )


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each word that lies in a window of words which also starts anywhere else.

    Returns one row for each input row: the id, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by one space. All occurrences go, the first
    too. Null and empty texts have no words; texts shorter than a window stay
    whole; repeated rows are copies of each other like any others. Further input
    columns are not returned, so their names don't matter.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("id", "text"))
    names = docs.select("key", "text").mapInArrow(_names(window), "key long, name long")
    repeated = names.groupBy("name").agg(F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1")
    later = F.when(F.col("key") != F.col("first"), F.col("name"))
    of_text = names.join(repeated, "name").groupBy("key")
    of_text = of_text.agg(F.collect_set("name").alias("names"), F.collect_set(later).alias("later"))
    none = F.array().cast("array<long>")
    # This join and the last one send the texts by the same key and columns, so Spark sends them once.
    parsed = docs.join(of_text, "key", "left")
    parsed = parsed.select("key", "id", "text", *(F.coalesce(c, none).alias(c) for c in ("names", "later")))
    kinds = "key long, start int, end int, kind int, digest long"
    found = parsed.mapInArrow(_repeats_and_open_windows(window), kinds)
    # Rows that repeat in the input share a key and count as two occurrences.
    twice = found.where(F.col("kind") != SURE).groupBy("digest").count().where("count > 1").select("digest", F.lit(True).alias("twice"))
    gone = found.where(F.col("kind") != SHOWN).join(twice, "digest", "left")
    gone = gone.where((F.col("kind") == SURE) | F.col("twice")).groupBy("key")
    gone = gone.agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    kept = docs.join(gone, "key", "left").select("id", "text", "gone.start", "gone.end")
    id_type = docs.schema["id"].dataType.simpleString()
    result = kept.mapInArrow(_remove, f"id {id_type}, n_words long, n_removed long, text string")
    return result.withColumnRenamed("id", id_col)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    left = remove_repeated_passages(read_documents(spark, sf_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
