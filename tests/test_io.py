"""Sources and sinks: CSV round trip, declared-schema scans, loads, skipped empty writes, streaming restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from lodestar.model import STAR
from lodestar.sources.csv import read_csv, write_csv
from lodestar.sources.tables import EXTRACT_SCHEMA, read_extract_at
from lodestar.sources.warehouse import create_tables, load_tables, write_if_any
from lodestar.plans.pipelines import scan_extract_typed
from lodestar.streaming.ingest import ingest_available


def scratch():
    return tempfile.mkdtemp(prefix="run-test-")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up lines with quotes, commas, edge spaces, tabs, line breaks, NULLs and empty strings.
    awkward = ['Tape 1", Blue', " lead", "trail ", "in\tside", "two  spaces", "Côte d'Ivoire", "line\nbreak", "",
               None, '""', "a,b,c", "#hash"]
    rows = []
    for i, text in enumerate(awkward):
        row = [i + 1] + [text] * 15 + [i, 0.1 * i, -1.5e-3 * i, 1e10 + i, text, 2011 + i]
        rows.append(tuple(row))
    df = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    path = os.path.join(scratch(), "csv")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, EXTRACT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_no_csv_file_holds_a_whole_large_partition(spark, monkeypatch):
    monkeypatch.setattr("lodestar.sources.csv.FILE_LINES", 40)
    path = os.path.join(scratch(), "csv")
    write_csv(spark.range(100).selectExpr("id", "'two\nlines' as text").coalesce(1), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 3
    back = read_csv(spark, path, spark.range(0).selectExpr("id", "'' as text").schema)
    assert sorted(back.collect()) == [(i, "two\nlines") for i in range(100)]


def test_declared_schema_scan_rejects_a_wrong_file(spark):
    folder = scratch()
    good = os.path.join(folder, "good")
    spark.createDataFrame([], EXTRACT_SCHEMA).write.parquet(good)
    assert read_extract_at(spark, good).schema == EXTRACT_SCHEMA
    bad = os.path.join(folder, "bad")
    spark.createDataFrame([(1, "x")], "line_no string, order_id string").write.parquet(bad)
    with pytest.raises(ValueError, match="line_no"):
        read_extract_at(spark, bad)
    missing = os.path.join(folder, "missing")
    spark.createDataFrame([(1,)], "line_no bigint").write.parquet(missing)
    with pytest.raises(ValueError, match="order_id"):
        read_extract_at(spark, missing)


def _tiny_star(spark):
    dim = spark.createDataFrame([(1, "A-1"), (2, "A-2")], STAR["dim_order"].schema)
    fact = spark.createDataFrame([], STAR["fact_sales"].schema)
    return {"dim_order": dim, "fact_sales": fact}


def test_refresh_load_is_repeatable_and_skips_empty_inputs(spark):
    target = scratch()
    first = dict(load_tables(spark, _tiny_star(spark), STAR, target).collect())
    second = dict(load_tables(spark, _tiny_star(spark), STAR, target).collect())
    assert first == second == {"dim_order": 2, "fact_sales": 0}
    assert spark.read.parquet(os.path.join(target, "dim_order")).count() == 2


def test_refresh_empties_tables_whose_input_is_empty_now(spark):
    target, star = scratch(), _tiny_star(spark)
    load_tables(spark, star, STAR, target)
    assert not os.path.exists(os.path.join(target, "fact_sales"))
    star["dim_order"] = star["dim_order"].limit(0)
    assert dict(load_tables(spark, star, STAR, target).collect()) == {"dim_order": 0, "fact_sales": 0}
    assert spark.read.parquet(os.path.join(target, "dim_order")).count() == 0


def test_write_if_any_leaves_target_untouched(spark):
    target = os.path.join(scratch(), "fact")
    assert write_if_any(spark.createDataFrame([], "x int"), target) is False
    assert not os.path.exists(target)
    assert write_if_any(spark.createDataFrame([(1,)], "x int"), target) is True
    assert spark.read.parquet(target).count() == 1


def test_create_tables_builds_empty_declared_tables(spark):
    db = "schema_test_db"
    order = create_tables(spark, STAR, db, os.path.join(scratch(), db))
    assert order.index("fact_sales") > order.index("dim_order")
    tables = {t.name for t in spark.catalog.listTables(db)}
    assert tables == set(STAR)
    assert spark.table(f"{db}.fact_sales").schema.fieldNames() == STAR["fact_sales"].schema.fieldNames()
    assert spark.table(f"{db}.dim_date").count() == 0


def test_one_file_without_a_filled_column_stops_batch_and_stream(spark, sf_small):
    folder = os.path.join(scratch(), "source")
    table = os.path.join(folder, "order_line_extract.parquet")
    extract = spark.read.parquet(os.path.join(sf_small, "order_line_extract.parquet")).limit(5)
    extract.write.parquet(table)
    assert len(scan_extract_typed(spark, folder).collect()) == 5
    extract.drop("sales").write.mode("append").parquet(table)
    with pytest.raises(Exception, match="sales"):
        scan_extract_typed(spark, folder).collect()
    with pytest.raises(Exception, match="sales"):
        ingest_available(spark, table, os.path.join(scratch(), "ingest"))


def test_streaming_ingest_resumes_without_duplicates(spark, sf_small):
    source_root = scratch()
    incoming = os.path.join(source_root, "incoming")
    os.makedirs(incoming)
    extract = spark.read.parquet(os.path.join(sf_small, "order_line_extract.parquet"))
    parts = extract.randomSplit([0.5, 0.5], seed=3)
    target = os.path.join(scratch(), "ingest")
    parts[0].write.parquet(os.path.join(source_root, "batch1"))
    for name in os.listdir(os.path.join(source_root, "batch1")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(source_root, "batch1", name), os.path.join(incoming, "b1-" + name))
    first = ingest_available(spark, incoming, target)
    n_first = first.count()
    parts[1].write.parquet(os.path.join(source_root, "batch2"))
    for name in os.listdir(os.path.join(source_root, "batch2")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(source_root, "batch2", name), os.path.join(incoming, "b2-" + name))
    again = ingest_available(spark, incoming, target)
    assert again.count() == extract.count() > n_first
    assert again.select("line_no").distinct().count() == extract.count()
    rerun = ingest_available(spark, incoming, target)
    assert rerun.count() == extract.count()
    assert dict(rerun.dtypes)["sales"] == "decimal(18,4)"


def test_csv_without_schema_infers_types(spark):
    path = os.path.join(scratch(), "inferred")
    write_csv(spark.createDataFrame([(1, "a", 2.5)], "n int, s string, x double"), path)
    back = read_csv(spark, path)
    assert dict(back.dtypes) == {"n": "int", "s": "string", "x": "double"}
    assert back.collect()[0] == (1, "a", 2.5)


def test_raw_export_reads_in_file_order_with_clean_headers(spark):
    from lodestar.plans.normalize import normalise
    from lodestar.sources.extract_csv import read_extract_csv

    # A made-up export in the display-style header layout, with a quoted comma and a doubled quote.
    header = ("Order ID,Order Date,Ship Date,Ship Mode,Customer Name,Segment,State,Country,Market,Region,"
              "Product ID,Category,Sub Category,Product Name,Sales,Quantity,Discount,Profit,Shipping Cost,"
              "Order Priority,Year")
    lines = [header]
    for i in range(1, 301):
        lines.append(f"A-{i % 40},{1 + i % 28}/2/2011,{1 + i % 28}/3/2011,Standard Class,Cust {i % 17},Consumer,"
                     f"Wien,Austria,EU,Central,P-{i % 9},Tech,Phones,\"Phone {i}, \"\"Blue\"\"\",\"1,{i:03d}.50\","
                     f"{1 + i % 5},0.1,{i}.5,2.25,High,2011")
    folder = scratch()
    for part in range(3):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", encoding="utf-8") as out:
            out.write("\n".join([header] + lines[1 + part * 100: 1 + (part + 1) * 100]) + "\n")
    df = read_extract_csv(spark, folder)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in EXTRACT_SCHEMA.fields]
    got = sorted((r.line_no, r.product_name, r.sales, r.quantity) for r in df.collect())
    assert [g[0] for g in got] == list(range(1, 301))
    assert got[0][1] == 'Phone 1, "Blue"' and got[0][2] == "1,001.50" and got[299][1] == 'Phone 300, "Blue"'
    assert normalise(df)["order_details"].count() == 300


def test_raw_export_with_wrong_header_fails(spark):
    folder = scratch()
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8") as out:
        out.write("Order ID,Ship Mode\nA-1,First Class\n")
    from lodestar.sources.extract_csv import read_extract_csv
    with pytest.raises(ValueError, match="missing"):
        read_extract_csv(spark, folder)


def test_csv_with_a_foreign_header_fails_against_the_declared_schema(spark):
    path = os.path.join(scratch(), "foreign")
    write_csv(spark.createDataFrame([(1, "x")], "wrong_name bigint, order_id string"), path)
    schema = EXTRACT_SCHEMA
    with pytest.raises(Exception):
        read_csv(spark, path, schema).collect()
