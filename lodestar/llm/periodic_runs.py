"""Find stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that
goes on for at least four periods and six words and can't be made longer.

A block of 4, 8, 16, ... words at every multiple of half its size asks for its next
occurrence in the window behind it. The occurrences of a block inside a run form a
progression whose step is the period, so the next one gives a candidate period, and
each run holds a block that finds it. The questions are answered by a suffix array of
the words and a wavelet tree over it, which gives the smallest place behind the block
among the suffixes that begin with it. Each candidate is then extended word by word,
so the result is exact but for words of equal 64-bit hashes.

Everything happens within a text, so Spark only deals out the texts and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import hash_words, slices

#: A run has so many words and so many periods at least. The blocks find no shorter runs.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The smallest blocks that look for their next occurrence.
FIRST_BLOCK = 4

RUNS = "array<struct<start: int, length: int, period: int>>"


def _sort_groups(places: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort places by key over the slots they take in the suffix array; return places, groups and group sizes.

    A group of equal keys is named by its first slot.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    sizes = np.diff(np.append(first, len(keys)))
    return places[order], np.repeat(slots[first], sizes), np.repeat(sizes, sizes)


def _levels(values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """The levels of a wavelet tree from the top: the bit, zeros before each place, and all zeros.

    Only one level is in memory at a time.
    """
    for bit in reversed(range(bits)):
        one = (values >> bit) & 1 == 1
        zeros = np.concatenate([[0], np.cumsum(~one)])
        yield bit, zeros, int(zeros[-1])
        values = np.concatenate([values[~one], values[one]])


def range_successors(values: np.ndarray, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The smallest of values[low:high] that is larger than ``above``, for each question; -1 if there is none."""
    bits = max(int(values.max(initial=0)), int(above.max(initial=0)) + 1).bit_length()
    at, end, least = low, high, above + 1
    smaller = np.zeros(len(low), dtype=np.int64)
    for bit, zeros, total in _levels(values, bits):
        left, right = zeros[at], zeros[end]
        up = (least >> bit) & 1 == 1
        smaller += np.where(up, right - left, 0)
        at, end = np.where(up, total + at - left, left), np.where(up, total + end - right, right)
    known = smaller < high - low
    at, end, rank = low[known], high[known], smaller[known]
    value = np.zeros(len(at), dtype=np.int64)
    for bit, zeros, total in _levels(values, bits):
        left, right = zeros[at], zeros[end]
        up = rank >= right - left
        rank = np.where(up, rank - (right - left), rank)
        at, end = np.where(up, total + at - left, left), np.where(up, total + end - right, right)
        value |= up.astype(np.int64) << bit
    found = np.full(len(low), -1, dtype=np.int64)
    found[known] = value
    return found


def _candidates(names: np.ndarray, slots: np.ndarray, places: np.ndarray, sizes: np.ndarray, longest: int):
    """Places of blocks and the distance to their next occurrence, where it may be the period of a run.

    names: the group of every place by its first word; places, slots and sizes: the same, sorted.
    """
    size, asked, length = len(names), [], 1
    array = kept = np.zeros(0, dtype=np.int64)
    while True:
        if length > FIRST_BLOCK:
            array[np.searchsorted(kept, slots)] = places
        # Blocks that stand once have no next occurrence, nor have longer ones that begin with them.
        again = sizes > 1
        places, slots, sizes = places[again], slots[again], sizes[again]
        if length == FIRST_BLOCK:
            array, kept = places.copy(), slots
        if length >= FIRST_BLOCK:
            ask = places % (length // 2) == 0
            low = names[places[ask]]
            asked.append((places[ask], low, low + sizes[ask], np.full(ask.sum(), length)))
        # The next blocks find runs of at least twice their length, the first ones also of six words.
        if not len(places) or longest < (LEAST_WORDS if length < FIRST_BLOCK else 4 * length):
            break
        # A repeated block holds no end of a text, so there is always a place behind it.
        keys = names[places] * size + names[places + length]
        places, groups, sizes = _sort_groups(places, slots, keys)
        names[places] = groups
        length *= 2
    if not asked:
        return np.zeros((2, 0), dtype=np.int64)
    place, low, high, length = (np.concatenate(x) for x in zip(*asked, strict=True))
    step = range_successors(array, np.searchsorted(kept, low), np.searchsorted(kept, high), place) - place
    # Shorter periods are found by shorter blocks.
    good = (step > 0) & (step < length) & ((step >= length // 2) | (length == FIRST_BLOCK))
    return place[good], step[good]


def _agreement(first: np.ndarray, second: np.ndarray) -> int:
    """How many values two sequences of one length have in common from the start."""
    done, size = 0, 64
    while done < len(first):
        differs = first[done : done + size] != second[done : done + size]
        if differs.any():
            return done + int(differs.argmax())
        done, size = done + size, size * 2
    return len(first)


def runs_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order, of texts given by their words' hashes."""
    texts = len(bounds) - 1
    # Every text is followed by a place of its own, so that no block reaches into the next text.
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    size = len(hashes) + texts
    words = np.zeros(size, dtype=np.int64)
    at = np.arange(len(hashes)) + owner
    ends = bounds[1:] + np.arange(texts)
    slots = np.arange(size)
    places, groups, sizes = _sort_groups(at, slots[: len(at)], hashes)
    words[places] = groups
    words[ends] = slots[len(at) :]
    place, step = _candidates(words.copy(), slots[: len(at)], places, sizes, int(np.diff(bounds).max(initial=0)))
    order = np.lexsort((place, step))
    place, step = place[order], step[order]
    text = np.searchsorted(ends, place)
    found, last, reach = [], 0, 0
    low, high = (bounds[:-1] + np.arange(texts))[text], ends[text]
    for t, s, q, first, end in zip(*(x.tolist() for x in (text, place, step, low, high)), strict=True):
        if q == last and s + q <= reach:
            continue
        start = s - _agreement(words[first:s][::-1], words[first + q : s + q][::-1])
        reach, last = s + q + _agreement(words[s : end - q], words[s + q : end]), q
        if reach - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
            found.append((t, start - first, reach - start, q))
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 4)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = hash_words(part.column("text"))
            runs = runs_of(words.hashes, words.bounds)
            bounds = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
            left = []
            for i, text in enumerate(part.column("text")):
                kept = (text.as_py() or "").encode().split()
                if bounds[i] < bounds[i + 1]:
                    keep = np.ones(len(kept), dtype=bool)
                    for _, start, length, period in runs[bounds[i] : bounds[i + 1]].tolist():
                        keep[start + period : start + length] = False
                    kept = [word for word, stays in zip(kept, keep.tolist(), strict=True) if stays]
                left.append(b" ".join(kept).decode())
            fields = [pa.array(column, pa.int32()) for column in runs[:, 1:].T]
            structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            yield pa.record_batch(
                {
                    "id": part.column("id"),
                    "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs),
                    "text": pa.array(left, pa.string()),
                }
            )


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of every text and keep only its first period.

    Returns one row for each input row: the id, ``n_words``, ``runs`` (start, length
    and period in words, by start, then period) and ``text``, the words that are left
    joined by one space. A word that one run drops is gone, also if another run would
    keep it. Null and empty texts have no words and no runs and give an empty text.
    Repeated rows give equal rows. Further input columns are not returned, so their
    names don't matter. Memory grows with the longest single text only.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = f"id {docs.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, text string"
    return docs.mapInArrow(_collapse, kinds).withColumnRenamed("id", id_col)


def summarise_runs(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row a text: how many runs it has, its most repetitive one, and digests of runs and text.

    The most repetitive run has the greatest length for its period; ties go to the
    smallest start, then period. Without runs its columns are null.
    """

    def better(best, run):
        # Cross products compare the quotients exactly; runs come by start and period, so the first of equals stays.
        greater = run["length"].cast("long") * best["period"] > best["length"].cast("long") * run["period"]
        return F.when(best.isNull() | greater, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start: int, length: int, period: int>"), better)
    line = lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    wide = collapsed.withColumn("best", best)
    return wide.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").cast("long").alias(c) for c in ("start", "length", "period")),
        F.expr("1000L * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
