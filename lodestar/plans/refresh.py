"""Load a star, and load it again after customers and products have changed.

The later load keeps the history of both dimensions, leaves loaded sales alone and adds
the order lines that only now find their customer or product. Each load becomes visible
at once; one that stopped part-way is simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.keys import dense_keys
from lodestar.plans.history import LATER_TS, LOAD_TS, customer_history, product_history
from lodestar.plans.star import STAR_TABLES, build_dimensions, fact_lines, typed_fact
from lodestar.session import new_work_dir
from lodestar.sources.tables import read_snapshot, read_table
from lodestar.sources.versions import publish, read_version, versions


def _write(tables: dict[str, DataFrame], target: str) -> dict[str, list[str]]:
    """Write tables into fresh folders of the target and return these."""
    load, root = f"load-{uuid.uuid4().hex[:12]}", target.rstrip("/")
    for name, table in tables.items():
        table.write.parquet(f"{root}/{load}/{name}")
    return {name: [f"{load}/{name}"] for name in tables}


def _numbered(lines: DataFrame, after: int = 0) -> DataFrame:
    """Fact rows with keys that follow ``after``, and the id of the order line each comes from."""
    keyed = dense_keys(lines, ["_detail_id", "order_tk"], "_n").withColumn("fact_sales_tk", F.col("_n") + F.lit(after))
    return typed_fact(keyed, F.col("_detail_id").alias("order_details_id"))


def first_load(spark: SparkSession, target: str, tables: dict[str, DataFrame], load_ts: dt.datetime) -> None:
    """Build the star from a snapshot and publish it as the target's first version.

    The stored fact also has ``order_details_id``, by which later loads know the lines that it holds.
    """
    written = _write(build_dimensions(tables, load_ts), target)
    root = target.rstrip("/")
    dims = {name: spark.read.parquet(f"{root}/{folder}") for name, (folder,) in written.items()}
    fact = _numbered(fact_lines(tables["order_details"], tables["order"], dims))
    publish(spark, target, load_ts, written | _write({"fact_sales": fact}, target))


def later_load(spark: SparkSession, target: str, tables: dict[str, DataFrame], load_ts: dt.datetime) -> None:
    """Merge a snapshot whose customers and products have changed into the newest version.

    Changed and vanished customers and products are closed, new versions and members
    are opened, and an order line that the fact lacks for one of its orders is added
    if it now resolves; it points to the open rows. Dates, orders, ship modes and
    priorities stay as loaded.
    """
    last = versions(spark, target)[-1]
    star = read_version(spark, target, last)
    changed = _write({
        "dim_customer": customer_history(star["dim_customer"], tables["customer"], tables["country"], load_ts),
        "dim_product": product_history(star["dim_product"], *(tables[t] for t in ("product", "subcategory", "category")), load_ts),
    }, target)
    root = target.rstrip("/")
    still_open = {name: spark.read.parquet(f"{root}/{folder}").where(F.col("date_to").isNull()) for name, (folder,) in changed.items()}
    loaded = star["fact_sales"].select(F.col("order_details_id").alias("_detail_id"), "order_tk")
    lines = fact_lines(tables["order_details"], tables["order"], star | still_open).join(loaded, ["_detail_id", "order_tk"], "left_anti")
    after = star["fact_sales"].agg(F.coalesce(F.max("fact_sales_tk"), F.lit(0)).alias("n")).first()["n"]
    added = _write({"fact_sales": _numbered(lines, after)}, target)
    folders = last["tables"] | changed | {"fact_sales": last["tables"]["fact_sales"] + added["fact_sales"]}
    publish(spark, target, load_ts, folders)


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """What the newest version changed: rows before it, rows it closed and added, and rows it holds, per table."""
    before, after = (read_version(spark, target, v) for v in versions(spark, target)[-2:])

    def count(table: DataFrame) -> tuple[int, int]:
        closed = F.count("date_to") if "date_to" in table.columns else F.lit(0)
        return tuple(table.agg(F.count(F.lit(1)), closed).first())

    rows = []
    for name in STAR_TABLES:
        (old, old_closed), (new, new_closed) = count(before[name]), count(after[name])
        rows.append((name, old, new_closed - old_closed, new - old, new))
    return spark.createDataFrame(rows, "table_name string, n_loaded bigint, n_closed bigint, n_added bigint, n_rows bigint")


def refresh_versioned_star(spark: SparkSession, source_dir: str, target: str | None = None,
                           load_ts: dt.datetime = LOAD_TS, later_ts: dt.datetime = LATER_TS) -> DataFrame:
    """Load the snapshot's star, then the later customers and products, and report what the second load changed.

    With a ``target``, loads that it already holds are not repeated, so the job goes on where it stopped.
    """
    out = target or new_work_dir(spark, "versioned-star")
    tables = read_snapshot(spark, source_dir)
    if not versions(spark, out):
        first_load(spark, out, tables, load_ts)
    if len(versions(spark, out)) < 2:
        later = {name: read_table(spark, source_dir, f"src_{name}_later") for name in ("customer", "product")}
        later_load(spark, out, tables | later, later_ts)
    return load_report(spark, out)
