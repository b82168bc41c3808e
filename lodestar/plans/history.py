"""Type-2 history for dimensions: close changed rows and open new versions.

A dimension row is open while ``date_to`` is NULL. Merging a new snapshot of
the dimension's members closes the open row of every member whose tracked
attributes changed or that the snapshot no longer has (``date_to`` = load time),
and opens a version for every member left without an open row. Surrogate keys of
new rows continue after the largest key in use, so existing keys never move and
fact rows keep pointing at the version that was current when they were loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.keys import dense_keys
from lodestar.plans.star import cleaned_products, customer_dimension, merged_customers, product_dimension
from lodestar.sources.tables import read_snapshot, read_table

CUSTOMER_TRACKED = ("customer_name", "segment", "state", "country", "region", "market")
PRODUCT_TRACKED = ("product_name", "subcategory", "category")

#: When the snapshot and the later one are loaded, unless the caller says otherwise.
LOAD_TS = dt.datetime(2015, 2, 1, tzinfo=dt.timezone.utc)
LATER_TS = dt.datetime(2015, 3, 1, tzinfo=dt.timezone.utc)


def scd2_merge(
    current: DataFrame,
    incoming: DataFrame,
    business_key: str,
    tracked: Sequence[str],
    surrogate: str,
    load_ts: dt.datetime,
) -> DataFrame:
    """The dimension after merging ``incoming`` (one row per member) into ``current``.

    ``current`` holds ``surrogate``, ``version``, ``date_from``, ``date_to``,
    ``business_key`` (a number, maybe as text) and the ``tracked`` columns.
    Attributes compare NULL-safely. A member that was missing for a while goes on
    with its next version. Merging the same snapshot again changes nothing.
    """
    ts = F.lit(load_ts).cast("timestamp")
    new = incoming.select(F.col(business_key).alias("_key"), F.struct(*tracked).alias("_new"))
    same = F.struct(*tracked).eqNullSafe(F.col("_new"))
    date_to = F.when(F.col("date_to").isNull() & ~same, ts).otherwise(F.col("date_to"))
    kept = current.join(new, F.col(business_key) == F.col("_key"), "left").withColumn("date_to", date_to)
    kept = kept.select(*current.columns)

    still_open = kept.where(F.col("date_to").isNull()).select(F.col(business_key).alias("_key"))
    versions = current.groupBy(F.col(business_key).alias("_key")).agg(F.max("version").alias("_last"))
    opened = new.join(still_open, "_key", "left_anti").join(versions, "_key", "left")
    start = current.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("m")).first()["m"]
    numbered = dense_keys(opened, [F.col("_key").cast("bigint")], "_n").select(
        (F.col("_n") + F.lit(start)).alias(surrogate),
        (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("version"),
        ts.alias("date_from"), F.lit(None).cast("timestamp").alias("date_to"),
        F.col("_key").alias(business_key), "_new.*",
    )
    return kept.unionByName(numbered)


def customer_history(current: DataFrame, customer: DataFrame, country: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Merge a new customer snapshot into a type-2 customer dimension, keyed by customer id.

    Records of one customer (equal name, country and state) are merged first, so a
    record that has become another customer's is closed.
    """
    return scd2_merge(current, merged_customers(customer, country), "customer_id", CUSTOMER_TRACKED, "customer_tk", load_ts)


def product_history(current: DataFrame, product: DataFrame, subcategory: DataFrame, category: DataFrame,
                    load_ts: dt.datetime) -> DataFrame:
    """Merge a new product snapshot into a type-2 product dimension, keyed by product id."""
    incoming = cleaned_products(product, subcategory, category)
    return scd2_merge(current, incoming, "product_id", PRODUCT_TRACKED, "product_tk", load_ts)


def scd2_customer_history(spark: SparkSession, source_dir: str, load_ts: dt.datetime = LOAD_TS,
                          later_ts: dt.datetime = LATER_TS) -> DataFrame:
    """The customer dimension's history over the snapshot and the later one, one row per version."""
    t = read_snapshot(spark, source_dir, ("customer", "country"))
    later = read_table(spark, source_dir, "src_customer_later")
    return customer_history(customer_dimension(t["customer"], t["country"], load_ts), later, t["country"], later_ts)


def scd2_product_history(spark: SparkSession, source_dir: str, load_ts: dt.datetime = LOAD_TS,
                         later_ts: dt.datetime = LATER_TS) -> DataFrame:
    """The product dimension's history over the snapshot and the later one, one row per version."""
    t = read_snapshot(spark, source_dir, ("product", "subcategory", "category"))
    later = read_table(spark, source_dir, "src_product_later")
    parents = t["subcategory"], t["category"]
    return product_history(product_dimension(t["product"], *parents, load_ts), later, *parents, later_ts)


def sales_by_version(details: DataFrame, order: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines and sales by the sub-category a product had on the order date and the one it has now.

    history: the product dimension's versions, of which at most one is valid at a time.
    Lines are summed per product and day before they meet the versions, so a product
    sold in a third of all lines is a few thousand rows by then.
    """
    dated = details.join(order.select(F.col("id").alias("order_fk"), "order_date"), "order_fk")
    daily = dated.groupBy("product_fk", "order_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("sales").cast("double")).alias("sales"))
    versions = history.select(F.col("product_id").cast("bigint").alias("_key"), "date_from", "date_to", "subcategory")
    day = F.col("order_date").cast("timestamp")
    valid = (F.col("product_fk") == F.col("_key")) & (F.col("date_from") <= day) & (F.col("date_to").isNull() | (day < F.col("date_to")))
    now = versions.where(F.col("date_to").isNull()).select(F.col("_key").alias("product_fk"), F.col("subcategory").alias("subcategory_now"))
    found = daily.join(versions, valid, "left").join(now, "product_fk", "left")
    return found.groupBy(
        F.col("_key").isNotNull().alias("version_found"), F.col("subcategory").alias("subcategory_then"), "subcategory_now",
    ).agg(F.sum("n_lines").alias("n_lines"), F.sum("sales").alias("sales"))


def sales_by_valid_version(spark: SparkSession, source_dir: str,
                           load_ts: dt.datetime = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc),
                           later_ts: dt.datetime = dt.datetime(2013, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Sales by the sub-category valid on the order date against today's, had the snapshots been loaded at these times."""
    t = read_snapshot(spark, source_dir, ("order", "order_details"))
    return sales_by_version(t["order_details"], t["order"], scd2_product_history(spark, source_dir, load_ts, later_ts))
