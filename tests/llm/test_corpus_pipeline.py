"""The stages of the corpus pipeline, one by one and together, on small made-up tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

KINDS = "doc_id long, text string, lang string, source string, n_chars long, kept int, shard string, size int, place string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, near copies, repeated lines, a benchmark item, made-up abuse, and nulls, repeats and empty texts."""
    draw = random.Random(12)
    vocabulary = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts = [text(80) for _ in range(120)]
    passage = "\n".join(text(9) for _ in range(6))
    texts[20] += "\n" + passage
    texts[21] += "\n" + passage
    texts[31] = texts[30].replace(" ", "  ", 3) + " end"
    texts[32] = texts[30]
    texts[40] = texts[40] + " " + ITEM + " " + text(20)
    # Made-up words that stand for abuse in this test.
    for i in range(60, 90):
        texts[i] = texts[i][:60] + f" grmblx grmblz grmbl{'xyz'[i % 3]} " + texts[i][60:]
    made = [(i, t, "en", f"s{i % 3}", len(t), 1, "x", 2, "y") for i, t in enumerate(texts)]
    odd = [(200, None, None, None, None, None, None, None, None), (201, "", "en", "s1", 0, 1, "x", 2, "y")]
    return made + odd + [made[5], made[5]]


ITEM = "what is the made up capital of the invented country that nobody has ever seen before answer grenlaville by the sea"


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, KINDS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(60 <= i < 90)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(frame):
    return sorted(r["doc_id"] for r in frame.select("doc_id").collect())


def test_each_stage_does_its_part(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = sorted(r[0] for r in rows)
    left = {name: stage(spark, docs, folder) for name, stage in list(STAGES.items())[:-1]}
    assert all(frame.columns == docs.columns for frame in left.values())
    assert ids(left["toxicity"]) == [i for i in every if not 60 <= i < 90]
    lines = left["line dedup"]
    assert ids(lines) == every
    shortened = {r["doc_id"] for r in lines.join(docs.select("doc_id", F.col("text").alias("old")), "doc_id").where("text != old").collect()}
    assert shortened == {21}
    assert ids(left["n-gram Jaccard join"]) == sorted(set(every) - {31, 32})
    assert ids(left["benchmark decontamination"]) == [i for i in every if i != 40]


def test_mix_keeps_clashing_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = STAGES["source mixing"](spark, docs, folder)
    assert mixed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "position"]
    assert mixed.where("doc_id < 120 and (size != 2 or kept != 1 or place != 'y')").count() == 0
    assert mixed.where("doc_id < 120").count() > 60


def test_all_stages_in_a_row(spark, folder):
    found = set(ids(corpus_pipeline.run(spark, folder)))
    assert found and not found & ({31, 32, 40} | set(range(60, 90)))


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_an_empty_table(spark, folder, name):
    assert STAGES[name](spark, spark.createDataFrame([], KINDS), folder).count() == 0
