"""Vector codes against plain Python, on small made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from lodestar.llm.vector_codes import compress_vectors, nearest_entries, vector_codes

KINDS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=16, entries=64):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            groups = {}
            for i in cut:
                groups.setdefault(assign(cut[i][p], book)[1], []).append(cut[i][p])
            books[p] = [tuple(sum(c) // len(groups[e]) for c in zip(*groups[e])) if e in groups else entry
                        for e, entry in enumerate(book)]
    found = {i: [assign(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    made = [(5 * i + 3, [draw.gauss(0, 0.1) for _ in range(32)], draw.choice([None, 1, 2, 3])) for i in range(300)]
    made += [(2000 + i, made[7][1], 9) for i in range(50)]
    made += [(3000 + i, [draw.choice([0.0, 0.25]) for _ in range(32)], 9) for i in range(100)]
    return made + [(1, None, 1), (2, [None] + [0.1] * 31, 1), (4, [math.inf] + [0.1] * 31, 1), (6, [math.nan] * 32, None)]


def test_codes_equal_a_comparison_with_all_entries(spark, rows, tmp_path):
    codes, books = plain_codes(rows)
    spark.createDataFrame(rows, KINDS).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r["vec_id"]: r for r in vector_codes(spark, str(tmp_path)).collect()}
    assert {i: (r["code"], r["error"]) for i, r in found.items()} == codes
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    totals = {}
    for i, _, label in rows:
        totals[label] = totals.get(label, 0) + codes.get(i, ("", 0))[1]
    label_of = {i: label for i, _, label in rows}
    assert all(r["codebooks_sha256"] == digest and r["label_error"] == totals[label_of[i]] for i, r in found.items())


def test_few_and_no_vectors(spark):
    few = [(i, [float(i), 1.0, -3e38, 3e38], 1) for i in range(3)] + [(9, [1.0], 1), (8, [], 1)]
    codes, books = compress_vectors(spark.createDataFrame(few, KINDS), parts=2)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == {i: (bytes([i, 0]), 0) for i in range(3)}
    assert books.shape == (2, 3, 2)
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1)], KINDS))
    assert codes.count() == 0 and books.size == 0 and codes.columns == ["vec_id", "label", "code", "error"]


def test_shared_prefixes_give_the_nearest_entry():
    draw = np.random.default_rng(3)
    parts, entries = np.unique(draw.integers(-4, 5, (9000, 5)), axis=0), draw.integers(-4, 5, (20, 5))
    code, distance = nearest_entries(parts, entries)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (code == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
