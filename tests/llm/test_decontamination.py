"""Benchmark items found equal a comparison of every item with every passage."""

import random

import pytest

from lodestar.llm import decontamination

SIZE = decontamination.SEQUENCE_WORDS


def sequences(words):
    return {tuple(words[i : i + SIZE]) for i in range(len(words) - SIZE + 1)}


@pytest.fixture(scope="module")
def made():
    """Invented texts with items in them, whole or with some words changed, and one very long text."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    items = [draw.choices(vocabulary, k=draw.randint(12, 50)) for _ in range(30)]
    texts = []
    for i in range(250):
        text = draw.choices(vocabulary, k=20_000 if i == 7 else draw.randint(1, 400))
        if i % 2:
            item = list(draw.choice(items))
            for _ in range(draw.randint(0, 3)):
                item[draw.randrange(len(item))] = "changed"
            at = draw.randint(0, len(text))
            text[at:at] = item
        texts.append(text)
    return texts, items


def test_equals_a_comparison_of_all_passages(spark, made, monkeypatch):
    texts, items = made
    half = max(decontamination.HALF_PASSAGE, *map(len, items))
    expected = set()
    for i, text in enumerate(texts):
        passages = [sequences(text[a : a + 2 * half]) for a in range(0, len(text), half)]
        for k, item in enumerate(items):
            wanted = sequences(item)
            if max(len(wanted & p) for p in passages) >= decontamination.CONFIRMED * len(wanted):
                expected.add((i, k))
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(k, " ".join(t).upper() + "?") for k, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_benchmark_items(documents, benchmark).collect()}
    assert len(expected) > 30 and found.keys() == expected

    # A benchmark searched in several turns gives the same scores.
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 7)
    again = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_benchmark_items(documents, benchmark).collect()}
    assert again == pytest.approx(found)


def test_items_too_short_to_judge_are_reported_and_not_found(spark):
    items = [(1, "Yes."), (2, "we said yes to it"), (3, None), (4, " ?! "), (5, "the tallest tower of the old harbour town"), (6, "港の古い町で一番高い塔の名前は何ですか")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(1, "and then we said yes to it."), (2, "It was the tallest tower of the old harbour town!"), (3, "港の古い町で一番高い塔の名前は何ですか"), (4, None), (5, "yes")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r["item_id"] for r in decontamination.items_too_short(benchmark).collect()} == {1, 2, 3, 4}
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(documents, benchmark).collect()} == {(2, 5), (3, 6)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(documents, benchmark).collect()} == {1, 4, 5}
