"""Periodic runs against a comparison of all stretches, on small made-up texts."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from lodestar.llm.periodic_runs import collapse_runs, range_successors, summarise_runs


def all_runs(words):
    """Every run, found by trying all periods at all places."""
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                part = words[start:end]
                if not any(all(part[i] == part[i - p] for i in range(p, len(part))) for p in range(1, q)):
                    found.add((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x " * 700, "ab ab ab", "a b " * 300 + "c " + "a b c " * 40]
    for _ in range(250):
        words = draw.choices("abc", k=draw.randint(0, 30))
        for _ in range(draw.randint(0, 3)):
            unit = draw.choices("abcd", k=draw.randint(1, 20))
            words += (unit * 8)[: draw.randint(1, 8 * len(unit))] + draw.choices("abc", k=draw.randint(0, 5))
        made.append(draw.choice([" ", "\n", "\t "]).join(words))
    # Strings that are full of short repeats.
    one, two = "b", "a"
    for _ in range(12):
        one, two = two, two + one
    made += [" ".join(two), made[20], made[21]]
    return made


def test_runs_equal_a_search_of_all_stretches(spark, texts):
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, id string")
    collapsed = collapse_runs(rows.repartition(3))
    found = {r["doc_id"]: r for r in collapsed.collect()}
    summary = {r["doc_id"]: r for r in summarise_runs(collapsed).collect()}
    planted = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        planted += len(runs)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["text"]) == (len(words), left)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        row = summary[i]
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()
    assert planted > 150


def test_no_rows(spark):
    assert summarise_runs(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_successors_in_ranges():
    draw = np.random.default_rng(1)
    values = draw.permutation(500)
    low, above = draw.integers(0, 500, 300), draw.integers(-1, 520, 300)
    high = np.minimum(low + draw.integers(0, 90, 300), 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
    assert range_successors(values, low, high, above).tolist() == expected
