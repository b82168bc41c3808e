"""Joins with whole texts leave no shuffle files behind, and toxicity doesn't shuffle the texts at all."""

from pathlib import Path

from lodestar.llm import ngram_join, toxicity
from lodestar.llm.tables import staged_in_portions


def shuffle_files(spark):
    """The names of all shuffle files on this machine's disk."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f.name for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def made_up_texts(spark):
    rows = [(i, " ".join(f"w{(i // 2 * 31 + k * k) % 997}" for k in range(60)), i % 5 == 0) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")


def test_portions_together_give_the_whole_join(spark):
    texts = spark.createDataFrame([(i % 40, f"text {i}") for i in range(100)] + [(None, "no key")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 3)] * 2 + [(None, 1)], "doc_id int, toxic int")
    found = staged_in_portions(texts, "doc_id", lambda part: part.join(labels, "doc_id"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, texts.join(labels, "doc_id").collect()))


def test_similar_groups_leave_no_shuffle_files(spark):
    texts = made_up_texts(spark)
    before = shuffle_files(spark)
    groups = ngram_join.group_similar(texts)
    assert not shuffle_files(spark) - before
    assert groups.select("component_id").distinct().count() == 100


def test_labels_go_to_the_texts(spark, monkeypatch):
    texts = made_up_texts(spark)
    labels = texts.selectExpr("doc_id", "cast(toxic as int) as toxic")
    plans = []

    def watched(frame, key, step):
        plans.append(step(frame)._jdf.queryExecution().executedPlan().toString())
        return staged_in_portions(frame, key, step)

    monkeypatch.setattr(toxicity, "staged_in_portions", watched)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        few = toxicity.learn_from_labels(texts.drop("toxic"), labels)
        monkeypatch.setattr(toxicity, "SENT_LABELS", 1)
        many = toxicity.learn_from_labels(texts.drop("toxic"), labels)
    finally:
        spark.conf.set(threshold, before)
    assert ["SortMergeJoin" in plan for plan in plans] == [False, True]
    assert (few.sequences == many.sequences).all() and (few.ratios == many.ratios).all() and few.cut == many.cut
