"""Integrity checks find planted violations and pass clean tables."""

from pyspark.sql import functions as F

from lodestar.model import NORMALISED
from lodestar.operators.checks import check_tables, column_violations, dangling_references, duplicate_keys


def test_planted_violations_are_counted(spark):
    # Made-up tables with one NULL name, one over-long name, a repeated id and a dangling reference.
    country = spark.createDataFrame(
        [(1, "Austria", "Central", "EU"), (2, None, "South", "EU"), (2, "x" * 46, "North", "EU")],
        "id bigint, name string, region string, market string")
    customer = spark.createDataFrame(
        [(1, "Ana", "Consumer", "Wien", 1), (2, "Bo", "Consumer", "Graz", 9), (3, "Cy", "Consumer", "Linz", None)],
        "id bigint, name string, segment string, state string, country_fk bigint")
    checks = check_tables(spark, {"country": country, "customer": customer}, NORMALISED)
    cols = {(r.table_name, r.column_name, r.rule): r.n_bad for r in checks["columns"].collect()}
    assert cols[("country", "name", "not_null")] == 1
    assert cols[("country", "name", "max_length")] == 1
    assert cols[("customer", "name", "not_null")] == 0
    unique = {(r.table_name, r.key_column): (r.n_dup_values, r.n_dup_rows) for r in checks["unique"].collect()}
    assert unique[("country", "id")] == (1, 2)
    assert unique[("customer", "id")] == (0, 0)
    refs = {(r.table_name, r.column_name): (r.n_null, r.n_orphans) for r in checks["references"].collect()}
    assert refs == {("customer", "country_fk"): (1, 1)}


def test_length_rule_ignores_null_and_counts_characters(spark):
    df = spark.createDataFrame([("é" * 45,), ("é" * 46,), (None,)], "name string")
    out = column_violations(df, "t", [("name", "max_length", 45)]).collect()
    assert out[0].n_bad == 1


def test_hot_foreign_key_counts_rows(spark):
    child = spark.range(0, 1000).select((F.col("id") % 2 + 100).alias("fk"))
    parent = spark.createDataFrame([(100,)], "id bigint")
    row = dangling_references(child, "c", "fk", parent, "id").first()
    assert (row.n_null, row.n_orphans) == (0, 500)
    assert duplicate_keys(child, "c", "fk").first().n_dup_rows == 1000
