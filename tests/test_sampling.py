"""Exact seeded sampling: size, reproducibility across partitionings, complement and split laws."""

from pyspark.sql import functions as F

from lodestar.operators.sampling import complement, exact_sample, sample_size, split_flag


def test_sample_size_rounds_half_even():
    assert sample_size(51290, 0.2) == 10258
    assert sample_size(5, 0.5) == 2
    assert sample_size(7, 0.5) == 4
    assert sample_size(0, 0.2) == 0


def test_exact_size_and_reproducible(spark):
    lines = spark.range(1, 51291).withColumnRenamed("id", "line_no")
    a = exact_sample(lines.repartition(1), "line_no", 0.2, seed=1)
    b = exact_sample(lines.repartition(13), "line_no", 0.2, seed=1)
    ids_a = {r[0] for r in a.collect()}
    assert len(ids_a) == 10258
    assert ids_a == {r[0] for r in b.collect()}
    other = {r[0] for r in exact_sample(lines, "line_no", 0.2, seed=2).collect()}
    assert other != ids_a and len(other) == 10258


def test_sample_spreads_over_the_whole_input(spark):
    lines = spark.range(1, 100001).withColumnRenamed("id", "line_no")
    chosen = exact_sample(lines, "line_no", 0.2, seed=7)
    per_decile = chosen.groupBy(F.floor((F.col("line_no") - 1) / 10000)).count().collect()
    assert len(per_decile) == 10
    assert all(1700 < r[1] < 2300 for r in per_decile)


def test_complement_is_by_identity_not_content(spark):
    # Equal content under different line numbers: two separate candidates.
    df = spark.createDataFrame([(i, "same") for i in range(1, 101)], "line_no bigint, txt string")
    sample = exact_sample(df, "line_no", 0.2, seed=1)
    rest = complement(df, sample, "line_no")
    s, r = {x[0] for x in sample.collect()}, {x[0] for x in rest.collect()}
    assert len(s) == 20 and len(r) == 80 and not s & r and s | r == set(range(1, 101))


def test_split_flag_covers_every_row_once(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "line_no")
    flagged = split_flag(df, "line_no", 0.2, seed=1)
    counts = dict(flagged.groupBy("split").count().collect())
    assert counts == {"holdout": 200, "main": 800}


def test_extreme_fractions(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "line_no")
    assert exact_sample(df, "line_no", 0.0).count() == 0
    assert exact_sample(df, "line_no", 1.0).count() == 10
