"""Dense keys, first rows per key, ranks within groups and survivors."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.operators.keys import dense_keys, first_row_per_key, first_seen_keys, rank_within, survivors


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dense_keys_equal_a_global_row_number_whatever_the_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), F.col("id").cast("string").alias("b"), F.col("id").alias("u"))
    expected = _rows(base.withColumn("k", F.row_number().over(Window.orderBy("a", "b", "u"))), "u", "k")
    for parts in (1, 3, 17):
        got = dense_keys(base.repartition(parts), ["a", "b", "u"], "k")
        assert _rows(got, "u", "k") == expected


def test_dense_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "u bigint")
    assert dense_keys(empty, ["u"], "k").count() == 0


def test_dense_keys_descending_and_nulls_first(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, "a"), (4, None)], "u int, s string")
    got = dense_keys(df, [F.col("s").asc_nulls_first(), F.col("u").desc()], "k")
    assert _rows(got, "k", "u") == [(1, 4), (2, 1), (3, 3), (4, 2)]


def test_first_row_per_key_takes_smallest_order(spark):
    df = spark.createDataFrame([("x", 3, "late"), ("x", 1, "early"), ("y", 2, None), ("y", 5, "later")],
                               "k string, line int, v string")
    got = first_row_per_key(df, ["k"], "line", ["v"])
    assert _rows(got, "k", "line", "v") == [("x", 1, "early"), ("y", 2, None)]


def test_first_seen_keys_number_by_first_appearance(spark):
    df = spark.createDataFrame([("b", 5), ("a", 2), ("b", 1), ("c", 3), ("a", 9)], "k string, line int")
    assert _rows(first_seen_keys(df, ["k"], "line"), "k", "id") == [("a", 2), ("b", 1), ("c", 3)]


def test_rank_within_groups(spark):
    df = spark.createDataFrame([("g", 5), ("g", 9), ("h", 1), (None, 4), (None, 2), ("g", 7)], "grp string, v int")
    got = rank_within(df.repartition(3), ["grp"], [F.col("v").desc()], "r")
    ranks = {(r["grp"], r["v"]): r["r"] for r in got.collect()}
    assert ranks == {("g", 9): 1, ("g", 7): 2, ("g", 5): 3, ("h", 1): 1, (None, 4): 1, (None, 2): 2}


def test_survivors_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", "x"), (4, "b", "x")],
                               "id int, n string, c string")
    got = survivors(df, ["n", "c"], "id")
    assert _rows(got, "id", "survivor_id", "group_size") == [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)]
