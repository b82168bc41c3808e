"""Compress vectors into short codes by product quantisation with integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry of its position's codebook. The codebooks start from the first vectors and move to
the means of what is assigned to them, round by round.

In a task, equal parts are one, and the different ones form a trie by their components.
It is walked in lexicographic order, that is depth first: all parts that begin alike share
the sums of squared distances to the entries up to where they part. A leaf picks the
nearest entry and adds its components to the entry's sums as often as the part occurs.
Only these sums leave the tasks, so a round shuffles a few thousand numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import read_documents, staged

#: Components become whole numbers of this part of one.
SCALE = 256
#: Larger components are cut to this size, so that no sum of squares overflows.
LARGEST = 1 << 27
#: Leaves of the trie that are walked together.
LEAVES = 2048


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For different parts in lexicographic order: their nearest entry, the first of equals, and its squared distance."""
    size, width = parts.shape
    code, distance = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for low in range(0, size, LEAVES):
        leaves = parts[low : low + LEAVES]
        new = np.arange(len(leaves)) == 0
        nodes, shared = np.zeros(len(leaves), dtype=np.int64), np.zeros((1, len(entries)), dtype=np.int64)
        for depth in range(width):
            # A node of this depth is a new one where the prefix up to here changes.
            new[1:] |= leaves[1:, depth] != leaves[:-1, depth]
            first = np.flatnonzero(new)
            values, which = np.unique(leaves[first, depth], return_inverse=True)
            shared = shared[nodes[first]] + ((values[:, None] - entries[:, depth]) ** 2)[which]
            nodes = np.cumsum(new) - 1
        best = shared.argmin(axis=1)
        code[low : low + LEAVES] = best[nodes]
        distance[low : low + LEAVES] = shared[np.arange(len(best)), best][nodes]
    return code, distance


def _assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different parts, how often each occurs, its entry and distance, and which of them each row has."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
    which = np.zeros(len(parts), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    code, distance = nearest_entries(ordered[first], entries)
    return ordered[first], np.diff(np.append(first, len(parts))), code, distance, which


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The vectors of a batch by part position, row and component."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return whole_numbers(flat).reshape(batch.num_rows, len(books), -1).swapaxes(0, 1)


def _sums(books: np.ndarray):
    """Sum the components and the number of parts assigned to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, entries, width = books.shape
        sums = np.zeros((positions, entries, width + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                for position, parts in enumerate(_parts(batch, books)):
                    distinct, times, code, _, _ = _assign(parts, books[position])
                    weighted = np.column_stack([distinct * times[:, None], times])
                    np.add.at(sums[position], code, weighted)
        place = np.flatnonzero(sums.any(axis=2).repeat(width + 1))
        yield pa.record_batch({"place": place.astype(np.int32), "total": sums.reshape(-1)[place]})

    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = np.zeros((batch.num_rows, len(books)), dtype=np.uint8), np.zeros(batch.num_rows, dtype=np.int64)
            for position, parts in enumerate(_parts(batch, books)):
                _, _, code, distance, which = _assign(parts, books[position])
                codes[:, position] = code[which]
                error += distance[which]
            raw = [row.tobytes() for row in codes]
            yield pa.record_batch(
                {"id": batch.column("id"), "label": batch.column("label"), "code": pa.array(raw, pa.binary()), "error": error}
            )

    return run


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Return a table of codes and the codebooks by part position, entry and component.

    The table has the id, the label, ``code`` (one byte a part) and ``error``, the squared
    distance to what the code stands for, in units of 1/256 squared. Vectors that are null
    or hold null or non-finite components are left out, as are vectors of another length
    than the one with the smallest id has; that length must be a multiple of ``parts``.
    The codebooks start with the vectors of the smallest ids, or with all if there are
    fewer than ``entries`` (256 at most). Entries that nothing is assigned to stay. Repeated
    rows count as often as they occur and get equal codes. Without vectors both results are empty.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vector").isNotNull() & finite)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, code binary, error long"
    if not length:
        return spark.createDataFrame([], kinds.replace("id ", f"`{id_col}` ", 1)), np.zeros((parts, 0, 0), dtype=np.int64)
    rows = rows.where(F.size("vector") == length)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    start = whole_numbers(np.array([row["vector"] for row in first]))
    books = np.ascontiguousarray(start.reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        found = rows.mapInArrow(_sums(books), "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((parts, len(first), length // parts + 1), dtype=np.int64)
        sums.reshape(-1)[found["place"].to_numpy()] = found["total"].to_numpy()
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return rows.mapInArrow(_codes(books), kinds).withColumnsRenamed({"id": id_col, "label": label_col}), books


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of all vectors of the same label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_documents(spark, sf_dir, "embeddings"))
    codes = staged(codes)
    # One row a label. As a stored table it has a known size, by which Spark picks the join.
    labels = staged(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    labels = labels.withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
