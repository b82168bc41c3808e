"""Empty tables keep their rules in the catalog, and built rows are counted against these."""

import os
import tempfile

import pytest

from lodestar.model import NORMALISED, STAR
from lodestar.operators.checks import refused_rows
from lodestar.plans.pipelines import IntegrityError, run_etl, scan_extract_typed
from lodestar.plans.schema import create_star_schema, create_warehouse_schema
from lodestar.plans.star import build_star
from lodestar.sources.tables import read_snapshot
from lodestar.sources.warehouse import create_tables, declared_tables


def scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-test-"), name)


@pytest.mark.parametrize("model", [NORMALISED, STAR])
def test_catalog_gives_back_the_rules(spark, model):
    create_tables(spark, model, "rules_test_db", scratch("rules_test_db"))
    assert declared_tables(spark, "rules_test_db", model) == model
    # Recreating replaces altered rules.
    name = next(iter(model))
    spark.sql(f"ALTER TABLE rules_test_db.`{name}` SET TBLPROPERTIES ('rule.not_null' = '')")
    assert declared_tables(spark, "rules_test_db", [name])[name] != model[name]
    create_tables(spark, model, "rules_test_db", scratch("rules_test_db"))
    assert declared_tables(spark, "rules_test_db", model) == model


def test_star_schema_lists_every_column_of_the_built_star(spark, sf_small):
    rows = create_star_schema(spark, sf_small, "star_schema_test").collect()
    star = build_star(read_snapshot(spark, sf_small))
    stored = {(r.table_name, r.position): (r.column_name, r.data_type) for r in rows}
    assert stored == {(name, i): column for name, df in star.items() for i, column in enumerate(df.dtypes, start=1)}
    assert all(r.is_key == (r.position == 1) for r in rows)
    by_name = {(r.table_name, r.column_name): r for r in rows}
    assert by_name["fact_sales", "ship_date_tk"].refers_to == "dim_date.date_tk"
    assert by_name["dim_product", "product_name"].max_length == 255 and by_name["dim_date", "day"].max_length is None
    long = star["dim_product"].where("length(product_name) > 255").count()
    assert {k: r.n_refused for k, r in by_name.items() if r.n_refused} == ({("dim_product", "product_name"): long} if long else {})
    assert all(spark.table(f"star_schema_test.{name}").isEmpty() for name in STAR)


def test_normalised_schema_is_empty(spark, sf_small):
    rows = create_warehouse_schema(spark, sf_small, "normalised_schema_test").collect()
    assert {r.table_name for r in rows} == set(NORMALISED)
    assert all(spark.table(f"normalised_schema_test.`{name}`").isEmpty() for name in NORMALISED)


def test_refused_rows_are_counted_per_column(spark):
    # Made-up rows: a repeated and a NULL key, a NULL name, a long name, a dangling and a NULL reference.
    model = {n: NORMALISED[n] for n in ("category", "subcategory")}
    tables = {
        "category": spark.createDataFrame([(1, "a"), (1, "b"), (None, None), (2, "x" * 46)], "id long, name string"),
        "subcategory": spark.createDataFrame([(1, "a", 1), (2, "b", 7), (3, "b", None)], "id long, name string, category_fk long"),
    }
    found = {(r.table_name, r.column_name): r.n_refused for r in refused_rows(tables, model).collect()}
    assert found == {("category", "id"): 3, ("category", "name"): 2, ("subcategory", "id"): 0, ("subcategory", "name"): 2,
                     ("subcategory", "category_fk"): 1}


@pytest.mark.parametrize("late", [False, True])
def test_a_file_without_a_column_is_named_in_any_order(spark, sf_small, late):
    table = scratch("source")
    extract = spark.read.parquet(os.path.join(sf_small, "order_line_extract.parquet")).limit(20)
    parts = [extract, extract.drop("customer_name")]
    for part in parts if late else reversed(parts):
        part.coalesce(1).write.mode("append").parquet(f"{table}/order_line_extract.parquet")
    with pytest.raises(Exception, match="customer_name"):
        scan_extract_typed(spark, table).collect()


def test_a_file_with_another_type_is_refused(spark, sf_small):
    table = scratch("source")
    extract = spark.read.parquet(os.path.join(sf_small, "order_line_extract.parquet")).limit(20)
    extract.write.parquet(f"{table}/order_line_extract.parquet")
    extract.selectExpr("* except (year)", "cast(year as int) as year").write.mode("append").parquet(f"{table}/order_line_extract.parquet")
    with pytest.raises(Exception, match="(?i)merge|year"):
        scan_extract_typed(spark, table).collect()


def test_broken_rules_stop_the_load(spark, sf_small):
    source, target = scratch("source"), scratch("target")
    for name in os.listdir(sf_small):
        if name.startswith(("src_", "order_line_extract")):
            table = spark.read.parquet(os.path.join(sf_small, name))
            if name.startswith("order_line"):
                table = table.withColumn("quantity", table["quantity"] * 0 + None)
            table.write.parquet(os.path.join(source, name))
    with pytest.raises(IntegrityError, match="quantity"):
        run_etl(spark, source, target)
    assert not os.path.exists(target)
