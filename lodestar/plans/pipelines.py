"""End-to-end jobs that read, build and write: scans, sinks, model builds, loads and the ETL run.

Jobs that write take a ``target`` folder (or database name). Without one they
write to a fresh folder under the session's shared checkpoint folder, so a run
never touches data it did not create.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.model import NORMALISED, STAR, load_order
from lodestar.operators.checks import check_tables, column_violations, failures
from lodestar.plans.normalize import normalise, rejected_lines
from lodestar.plans.star import STAR_TABLES, build_star
from lodestar.session import new_work_dir
from lodestar.sources.csv import read_csv, write_csv
from lodestar.sources.extract_csv import read_extract_csv
from lodestar.sources.tables import (
    EXTRACT_FILLED,
    EXTRACT_SCHEMA,
    EXTRACT_TABLE,
    SNAPSHOT_TABLES,
    read_extract,
    read_snapshot,
    read_whole_extract_at,
    register_views,
    table_path,
)
from lodestar.sources.warehouse import (
    inventory,
    load_tables,
    save_as_tables,
    table_location,
    write_if_any,
)


def scan_extract_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract read with its declared 22-column schema.

    A column of another type in any file fails before a row is read; a file that lacks
    a column fails, with both named, when its rows are read.
    """
    return read_whole_extract_at(spark, table_path(source_dir, EXTRACT_TABLE))


def scan_source_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine operational tables registered under their model names, with their row counts.

    The counts run through SQL over the registered views, ``order`` quoted.
    """
    tables = read_snapshot(spark, source_dir)
    register_views(tables)
    parts = [spark.sql(f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM `{name}`") for name in SNAPSHOT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def sink_csv_roundtrip(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the extract as header CSV files and read them back with the declared types."""
    path = target or new_work_dir(spark, "extract-csv")
    write_csv(read_extract(spark, source_dir), path)
    return read_csv(spark, path, EXTRACT_SCHEMA)


def sink_skip_empty_fact(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the sales fact only when it has rows; report whether it was written and how many rows."""
    path = target or new_work_dir(spark, "fact-sales")
    fact = build_star(read_snapshot(spark, source_dir))["fact_sales"]
    written = write_if_any(fact, path)
    n_rows = spark.read.parquet(path).count() if written else 0
    return spark.createDataFrame([(written, n_rows)], "written boolean, n_rows bigint")


def _write_tables(tables: dict[str, DataFrame], order: tuple[str, ...], target: str) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in order:
        tables[name].write.mode("overwrite").parquet(table_location(target, name))
        counts.append((name, spark.read.parquet(table_location(target, name)).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def normalize_extract(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Normalise the whole extract into the nine tables, write them parents first, and count them.

    Lines that give no order-line row are written beside them as ``rejected_lines``
    with their reason.
    """
    out = target or new_work_dir(spark, "normalised")
    lines = read_extract(spark, source_dir)
    tables = normalise(lines)
    summary = _write_tables(tables, tuple(load_order(NORMALISED)), out)
    rejected_lines(lines, spark.read.parquet(table_location(out, "order"))).write.mode("overwrite").parquet(
        table_location(out, "rejected_lines")
    )
    return summary


def load_export(spark: SparkSession, export: str, target: str | None = None) -> DataFrame:
    """Take a raw CSV export all the way: clean and normalise it, then build the star schema from the result.

    export: a folder of header CSV files. The nine normalised tables go to
    ``target``/normalised, parents first, with the lines that found no place in them
    as ``rejected_lines``; the seven star tables go to ``target``/star, dimensions
    before the fact. How the export is split into files makes no difference if its
    lines are numbered. Returns one row per table: its layer, name, rows and, where it
    holds order lines, their summed sales.
    """
    out = target or new_work_dir(spark, "export")
    # The CSV text is parsed once; each table then reads only the columns that it needs.
    read_extract_csv(spark, export).write.mode("overwrite").parquet(table_location(out, "lines"))
    lines = spark.read.schema(EXTRACT_SCHEMA).parquet(table_location(out, "lines"))
    normalised = f"{out}/normalised"
    _write_tables(normalise(lines), tuple(load_order(NORMALISED)), normalised)
    tables = {name: spark.read.parquet(table_location(normalised, name)) for name in NORMALISED}
    rejected_lines(lines, tables["order"]).write.mode("overwrite").parquet(table_location(normalised, "rejected_lines"))
    _write_tables(build_star(tables), STAR_TABLES, f"{out}/star")

    def summary(layer: str, name: str) -> DataFrame:
        table = spark.read.parquet(table_location(f"{out}/{layer}", name))
        sales = F.coalesce(F.sum(F.col("sales").cast("double")), F.lit(0.0)) if "sales" in table.columns else F.lit(None).cast("double")
        return table.agg(F.count(F.lit(1)).alias("n_rows"), sales.alias("sales")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows", "sales")

    written = [("normalised", name) for name in NORMALISED] + [("star", name) for name in STAR_TABLES]
    return reduce(DataFrame.unionByName, [summary(*table) for table in written])


def build_star_schema(spark: SparkSession, source_dir: str, target: str | None = None,
                      load_ts: dt.datetime | None = None) -> DataFrame:
    """Build the star schema from the snapshot and write it, dimensions before the fact."""
    out = target or new_work_dir(spark, "star")
    star = build_star(read_snapshot(spark, source_dir), load_ts)
    return _write_tables(star, STAR_TABLES, out)


def warehouse_inventory(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Load the star into a warehouse database, then list its tables with their row counts."""
    db = database or f"warehouse_{uuid.uuid4().hex[:10]}"
    location = new_work_dir(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    save_as_tables(build_star(read_snapshot(spark, source_dir)), STAR, db)
    return inventory(spark, db)


def load_star(spark: SparkSession, star: dict[str, DataFrame], target: str, mode: str = "overwrite") -> DataFrame:
    """Load the star tables present in ``star`` into ``target``; see :func:`load_tables`."""
    return load_tables(spark, star, STAR, target, mode)


def load_star_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                      mode: str = "overwrite") -> DataFrame:
    """Load a built star into the warehouse as a repeatable full refresh and report what was loaded."""
    out = target or new_work_dir(spark, "warehouse")
    return load_star(spark, build_star(read_snapshot(spark, source_dir)), out, mode)


class IntegrityError(RuntimeError):
    """A table breaks a declared key, NOT NULL or reference rule."""


def run_etl(spark: SparkSession, source_dir: str, target: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Extract the snapshot and the extract, build the star, check it and load it; return the load audit.

    The extract's lines are checked for the columns that each must fill, but the star
    is built from the snapshot tables alone. The checks run before any write; the
    load is a full refresh, so reruns replace rather than add rows.
    """
    tables = read_snapshot(spark, source_dir)
    lines = column_violations(read_extract(spark, source_dir), EXTRACT_TABLE, [(c, "not_null", None) for c in EXTRACT_FILLED])
    unfilled = [f"{r.table_name}.{r.column_name}: NULL in {r.n_bad} lines" for r in lines.where("n_bad > 0").collect()]
    if unfilled:
        raise IntegrityError("; ".join(unfilled))
    star = build_star(tables, load_ts)
    # Parquet text has no length limit, so keys, NOT NULL columns and references are checked.
    problems = failures(check_tables(spark, star, STAR, lengths=False))
    if problems:
        raise IntegrityError("; ".join(problems))
    return load_star(spark, star, target, "overwrite")


def etl_end_to_end(spark: SparkSession, source_dir: str, target: str | None = None,
                   load_ts: dt.datetime | None = None) -> DataFrame:
    """Extract, transform, check and load the star schema into the warehouse target."""
    return run_etl(spark, source_dir, target or new_work_dir(spark, "etl"), load_ts)
