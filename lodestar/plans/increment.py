"""Loading new extract lines into an already loaded model and star as an increment.

The held-out part of a split extract arrives after the main part has been
normalised, built into a star and loaded. Its lines are normalised against the
loaded tables: business keys already present keep their ids; new keys get ids
after the largest in use, in first-seen order; orders whose code is already
loaded take the new lines as extra lines. The star then gains only new
members: calendar days outside the loaded span, new customers (by cleaned
name and place), products, codes and order headers, each numbered after the
largest key in use, and the fact rows of the new lines. Existing keys never
change, so facts already loaded stay valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import clean_label, parse_amount, parse_day_first
from lodestar.operators.keys import dense_keys, first_row_per_key
from lodestar.operators.sampling import split_flag
from lodestar.plans.normalize import normalise
from lodestar.plans.star import (
    STAR_TABLES,
    build_star,
    calendar_between,
    cleaned_customers,
    collect_bounds,
    default_load_ts,
    first_version,
    product_hierarchy,
    sales_fact,
)
from lodestar.session import new_work_dir
from lodestar.sources.tables import read_extract
from lodestar.sources.warehouse import table_location


def _max(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def _numbered_after(df: DataFrame, order: list, name: str, start: int) -> DataFrame:
    """Dense numbers in ``order`` shifted to start after ``start``."""
    return dense_keys(df, order, "_n").withColumn(name, F.col("_n") + F.lit(start)).drop("_n")


def _new_codes(lines: DataFrame, column: str, existing: DataFrame) -> DataFrame:
    present = lines.where(F.col(column).isNotNull())
    first = present.groupBy(F.col(column).alias("name")).agg(F.min("line_no").alias("_first"))
    fresh = first.join(existing.select("name"), "name", "left_anti")
    return _numbered_after(fresh, ["_first", "name"], "id", _max(existing, "id")).select("id", "name")


def normalise_increment(existing: dict[str, DataFrame], lines: DataFrame) -> dict[str, DataFrame]:
    """New rows of each of the nine tables for ``lines``, given the loaded tables ``existing``."""
    new: dict[str, DataFrame] = {}
    # country: id is the first line's position, as in a full normalisation
    first_country = first_row_per_key(lines.where(F.col("country").isNotNull()), ["country"], "line_no",
                                      ["region", "market"])
    new["country"] = first_country.join(existing["country"].select(F.col("name").alias("country")), "country",
                                        "left_anti").select(F.col("line_no").alias("id"),
                                                            F.col("country").alias("name"), "region", "market")
    for code in ("ship_mode", "order_priority", "category"):
        new[code] = _new_codes(lines, code, existing[code])
    country = existing["country"].unionByName(new["country"])
    category = existing["category"].unionByName(new["category"])

    # sub-category pairs, compared with the loaded pairs by names
    loaded_pairs = existing["subcategory"].join(
        category.select(F.col("id").alias("category_fk"), F.col("name").alias("category")), "category_fk", "left"
    ).select(F.col("name").alias("sub_category"), "category")
    pairs = lines.where(F.col("sub_category").isNotNull()).groupBy("sub_category", "category").agg(
        F.min("line_no").alias("_first"))
    fresh_pairs = pairs.join(loaded_pairs, [pairs["sub_category"] == loaded_pairs["sub_category"],
                                            pairs["category"].eqNullSafe(loaded_pairs["category"])], "left_anti")
    numbered = _numbered_after(fresh_pairs, ["_first", "sub_category", "category"], "id",
                               _max(existing["subcategory"], "id"))
    new["subcategory"] = numbered.join(category.select(F.col("id").alias("category_fk"),
                                                       F.col("name").alias("_cat")),
                                       F.col("category") == F.col("_cat"), "left").select(
        "id", F.col("sub_category").alias("name"), "category_fk")
    subcategory = existing["subcategory"].unionByName(new["subcategory"])

    first_product = first_row_per_key(lines.where(F.col("product_id").isNotNull()), ["product_id"], "line_no",
                                      ["product_name", "sub_category"])
    fresh_products = first_product.join(existing["product"].select("product_id"), "product_id", "left_anti")
    sub_by_name = subcategory.groupBy(F.col("name").alias("_sub")).agg(F.max("id").alias("subcategory_fk"))
    new["product"] = _numbered_after(fresh_products, ["line_no", "product_id"], "id",
                                     _max(existing["product"], "id")).join(
        sub_by_name, F.col("sub_category") == F.col("_sub"), "left").select(
        "id", "product_id", F.col("product_name").alias("name"), "subcategory_fk")
    product = existing["product"].unionByName(new["product"])

    tuple_cols = ["customer_name", "segment", "state", "country"]
    loaded_tuples = existing["customer"].join(
        country.select(F.col("id").alias("country_fk"), F.col("name").alias("country")), "country_fk", "left"
    ).select(F.col("name").alias("customer_name"), "segment", "state", "country")
    tuples = lines.where(F.col("customer_name").isNotNull() & F.col("segment").isNotNull()
                         & F.col("state").isNotNull()).groupBy(*tuple_cols).agg(F.min("line_no").alias("_first"))
    fresh_tuples = tuples.join(loaded_tuples, [tuples[c].eqNullSafe(loaded_tuples[c]) for c in tuple_cols],
                               "left_anti")
    new["customer"] = _numbered_after(fresh_tuples, ["_first", *tuple_cols], "id",
                                      _max(existing["customer"], "id")).join(
        country.select(F.col("id").alias("country_fk"), F.col("name").alias("_country")),
        F.col("country") == F.col("_country"), "left").select(
        "id", F.col("customer_name").alias("name"), "segment", "state", "country_fk")
    customer = existing["customer"].unionByName(new["customer"])

    first_order = first_row_per_key(
        lines.where(F.col("order_id").isNotNull()), ["order_id"], "line_no",
        ["order_date", "ship_date", "year", "customer_name", "ship_mode", "order_priority"],
    ).join(existing["order"].select("order_id"), "order_id", "left_anti")
    dated = first_order.select(
        "line_no", "order_id", parse_day_first("order_date").alias("order_date"),
        parse_day_first("ship_date").alias("ship_date"), F.col("year").cast("int").alias("year"),
        "customer_name", "ship_mode", "order_priority",
    ).where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    cust_by_name = customer.groupBy(F.col("name").alias("_cust")).agg(F.max("id").alias("customer_fk"))
    sm = existing["ship_mode"].unionByName(new["ship_mode"]).select(F.col("id").alias("ship_mode_fk"),
                                                                    F.col("name").alias("_sm"))
    op = existing["order_priority"].unionByName(new["order_priority"]).select(
        F.col("id").alias("order_priority_fk"), F.col("name").alias("_op"))
    new["order"] = _numbered_after(dated, ["line_no", "order_id"], "id", _max(existing["order"], "id")).join(
        cust_by_name, F.col("customer_name") == F.col("_cust"), "left").join(
        sm, F.col("ship_mode") == F.col("_sm"), "left").join(op, F.col("order_priority") == F.col("_op"), "left").select(
        "id", "order_id", "order_date", "ship_date", "year", "customer_fk", "ship_mode_fk", "order_priority_fk")
    order = existing["order"].unionByName(new["order"])

    o = order.select(F.col("id").alias("order_fk"), F.col("order_id").alias("_code"))
    p = product.select(F.col("id").alias("product_fk"), F.col("product_id").alias("_pcode"))
    placed = lines.join(o, lines["order_id"] == o["_code"]).join(p, lines["product_id"] == p["_pcode"]).select(
        "line_no", "order_fk", "product_fk", F.col("quantity").cast("int").alias("quantity"),
        parse_amount("sales").alias("sales"), F.col("discount").cast("decimal(18,4)").alias("discount"),
        F.col("profit").cast("decimal(18,4)").alias("profit"),
        F.col("shipping_cost").cast("decimal(18,4)").alias("shipping_cost"),
    )
    new["order_details"] = _numbered_after(placed, ["line_no", "order_fk", "product_fk"], "id",
                                           _max(existing["order_details"], "id")).select(
        "id", "order_fk", "product_fk", "quantity", "sales", "discount", "profit", "shipping_cost")
    return new


def missing_days(calendar: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """The days to add so that the calendar covers ``lo`` to ``hi`` without a gap between old and new days."""
    held = calendar.agg(F.min("date_value").alias("lo"), F.max("date_value").alias("hi")).first()
    first = min((day for day in (lo, held["lo"]) if day), default=None)
    last = max((day for day in (hi, held["hi"]) if day), default=None)
    days = calendar_between(calendar.sparkSession, first, last).select("date_value")
    return days.join(calendar.select("date_value"), "date_value", "left_anti")


def star_increment(star: dict[str, DataFrame], tables: dict[str, DataFrame], new: dict[str, DataFrame],
                   load_ts: dt.datetime) -> dict[str, DataFrame]:
    """New rows of each star table, given the loaded star, the extended model ``tables`` and its new rows."""
    added: dict[str, DataFrame] = {}
    cal = star["dim_date"]
    lo_row = cal.where(F.col("date_tk") == 1).select("date_value").first()
    new_lo, new_hi = collect_bounds(new["order"])
    # Day numbers keep counting from the loaded calendar's first day; days before it get keys <= 0.
    # With nothing loaded yet, the new dates start the count.
    first_day = lo_row["date_value"] if lo_row else new_lo
    days = missing_days(cal, new_lo, new_hi)
    d = F.col("date_value")
    added["dim_date"] = days.select(
        (F.datediff(d, F.lit(first_day)) + 1).cast("int").alias("date_tk"), d,
        F.dayofmonth(d).cast("int").alias("day"), F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"), F.year(d).cast("int").alias("year"),
        F.lit(0).cast("int").alias("is_holiday"), F.dayofweek(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "MMMM").alias("month_name"),
    )

    place = ["customer_name", "country", "state"]
    groups = cleaned_customers(new["customer"], tables["country"]).groupBy(*place).agg(
        F.min(F.struct("customer_id", "segment", "region", "market")).alias("_s"))
    loaded = star["dim_customer"].select(*place)
    fresh = groups.join(loaded, [groups[c].eqNullSafe(loaded[c]) for c in place], "left_anti").select(
        F.col("_s.customer_id").alias("customer_id"), "customer_name", F.col("_s.segment").alias("segment"),
        "state", "country", F.col("_s.region").alias("region"), F.col("_s.market").alias("market"))
    added["dim_customer"] = _numbered_after(
        fresh, [F.col(c).asc_nulls_first() for c in ("country", "state", "customer_name")], "customer_tk",
        _max(star["dim_customer"], "customer_tk")).select(
        "customer_tk", *first_version(load_ts), "customer_id", "customer_name", "segment", "state", "country",
        "region", "market")

    products = product_hierarchy(new["product"], tables["subcategory"], tables["category"])
    added["dim_product"] = _numbered_after(products, ["product_pk"], "product_tk",
                                           _max(star["dim_product"], "product_tk")).select(
        "product_tk", *first_version(load_ts), F.col("product_pk").cast("string").alias("product_id"),
        clean_label("name").alias("product_name"), clean_label("subcategory").alias("subcategory"),
        clean_label("category").alias("category"))

    for code in ("ship_mode", "order_priority"):
        rows = new[code].select(F.col("id").alias(f"{code}_id"), clean_label("name").alias(f"{code}_name"))
        added[f"dim_{code}"] = _numbered_after(rows, [f"{code}_name", f"{code}_id"], f"{code}_tk",
                                               _max(star[f"dim_{code}"], f"{code}_tk")).select(
            f"{code}_tk", *first_version(load_ts), f"{code}_id", f"{code}_name")

    headers = new["order"].select(F.col("id").alias("_pk"), "order_id")
    added["dim_order"] = _numbered_after(headers, ["order_id", "_pk"], "order_tk",
                                         _max(star["dim_order"], "order_tk")).select("order_tk", "order_id")

    dims = {name: star[name].unionByName(added[name]) for name in STAR_TABLES if name != "fact_sales"}
    fact = sales_fact(new["order_details"], tables["order"], dims)
    added["fact_sales"] = fact.withColumn("fact_sales_tk",
                                          F.col("fact_sales_tk") + F.lit(_max(star["fact_sales"], "fact_sales_tk")))
    return added


def load_holdout_increment(spark: SparkSession, source_dir: str, target: str | None = None,
                           fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Load the main part of the extract as a star, then its held-out part as an increment.

    Returns one row per star table with the rows loaded from the main part, the
    rows the increment added and the rows held afterwards.
    """
    out = target or new_work_dir(spark, "increment")
    lines = split_flag(read_extract(spark, source_dir), "line_no", fraction, seed)
    main = lines.where(F.col("split") == "main").drop("split")
    holdout = lines.where(F.col("split") == "holdout").drop("split")

    model = normalise(main)
    load_ts = default_load_ts(model["order"])
    star = build_star(model, load_ts)
    before = {}
    for name in STAR_TABLES:
        star[name].write.mode("overwrite").parquet(table_location(out, name))
        before[name] = spark.read.parquet(table_location(out, name)).count()
    loaded = {name: spark.read.parquet(table_location(out, name)) for name in STAR_TABLES}

    new_rows = normalise_increment(model, holdout)
    extended = {name: model[name].unionByName(new_rows[name]) for name in model}
    added = star_increment(loaded, extended, new_rows, load_ts + dt.timedelta(days=1))
    counts = []
    for name in STAR_TABLES:
        n_added = added[name].count()
        if n_added:
            added[name].write.mode("append").parquet(table_location(out, name))
        counts.append((name, before[name], n_added, spark.read.parquet(table_location(out, name)).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows_main bigint, n_rows_added bigint, "
                                         "n_rows_after bigint")
