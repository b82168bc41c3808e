"""Prepare a corpus for training: filter, deduplicate, decontaminate and mix its documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns the
documents that go on; ``run`` applies them to the documents of a folder and keeps
the result of each stage as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontamination, line_dedup, mixing, ngram_join, toxicity
from lodestar.llm.tables import read_documents
from lodestar.session import new_work_dir

#: Positions that differ in their lowest bits only, this many, are written together: 4,096 ranges a shard.
POSITION_BITS = 52


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of the folder's labelled documents finds toxic."""
    model = toxicity.learn_from_labels(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out blocks of lines that an earlier document has; every document stays, if only with an empty text."""
    left = line_dedup.remove_repeated_blocks(docs)
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    groups = ngram_join.group_similar(docs)
    kept = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks, in shards of random order.

    ``shard`` and ``position`` say where in the mix a row belongs; input columns of these names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "position")]
    # Inside a struct, columns can't clash with those that mixing adds.
    rows = docs.select("doc_id", "text", "source", F.struct(*columns).alias("__doc"))
    placed = mixing.mix_sources(rows).select("__doc", F.explode("places").alias("__place"))
    dealt = placed.select("__doc.*", "__place.shard", "__place.position")
    # A shard is written in many ranges of positions, so that no task grows with the corpus.
    part = F.shiftright("position", POSITION_BITS)
    return dealt.repartition("shard", part).sortWithinPartitions("shard", "position")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the documents of a folder, one row for each time a document is taken."""
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, start=1):
        folder = new_work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
