"""Star schema over the operational snapshot: six dimensions and the sales fact.

Dimensions carry cleaned labels and dense surrogate keys; the fact holds one
row per order line (per matching order-dimension row) with seven keys and the
five measures copied unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import clean_label
from lodestar.operators.keys import dense_keys, survivors
from lodestar.sources.tables import read_snapshot

STAR_TABLES = (
    "dim_date", "dim_customer", "dim_product", "dim_ship_mode", "dim_order_priority", "dim_order", "fact_sales",
)


# ---------------------------------------------------------------- calendar


def date_bounds_of(order: DataFrame) -> DataFrame:
    """One row (lo, hi): the earliest and latest of all order and ship dates, NULLs ignored."""
    return order.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"),
    )


CALENDAR_SCHEMA = (
    "date_tk int, date_value date, day int, month int, quarter int, year int, is_holiday int, day_of_week int, "
    "day_name string, month_name string"
)


def collect_bounds(order: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The earliest and latest order or ship date, as two values (one small aggregation)."""
    row = date_bounds_of(order).first()
    return row["lo"], row["hi"]


def calendar_between(spark: SparkSession, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """The calendar dimension for the days ``lo`` to ``hi``; empty when there are no dates.

    Days are generated from a distributed range, so the calendar needs no scan
    of the orders once the two bounds are known. ``date_tk`` is the day number
    from ``lo`` (1 on ``lo``); Sunday is weekday 1; day and month names are full
    English words; ``is_holiday`` is 0.
    """
    if lo is None or hi is None:
        return spark.createDataFrame([], CALENDAR_SCHEMA)
    days = spark.range((hi - lo).days + 1).select(
        (F.col("id") + 1).cast("int").alias("date_tk"),
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias("date_value"),
    )
    d = F.col("date_value")
    return days.select(
        "date_tk",
        d,
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.lit(0).cast("int").alias("is_holiday"),
        F.dayofweek(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def calendar(order: DataFrame) -> DataFrame:
    """The calendar dimension over the order and ship dates, keyed by day number from the first date."""
    lo, hi = collect_bounds(order)
    return calendar_between(order.sparkSession, lo, hi)


def load_ts_after(hi: dt.date | None) -> dt.datetime:
    """Midnight UTC after the latest date of a snapshot: its as-of time."""
    day = (hi or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def default_load_ts(order: DataFrame) -> dt.datetime:
    """The snapshot's as-of time: midnight UTC after its latest order or ship date.

    Used when a run gets no explicit ``load_ts``, so repeated runs over the same
    snapshot stamp the same version times.
    """
    return load_ts_after(collect_bounds(order)[1])


def first_version(load_ts: dt.datetime) -> list[Column]:
    return [
        F.lit(1).cast("int").alias("version"),
        F.lit(load_ts).cast("timestamp").alias("date_from"),
        F.lit(None).cast("timestamp").alias("date_to"),
    ]


# ---------------------------------------------------------------- dimensions


def customer_geography(customer: DataFrame, country: DataFrame) -> DataFrame:
    """Customers with their country's name, region and market (NULL when the country is missing)."""
    c = country.select(
        F.col("id").alias("_country_id"),
        F.col("name").alias("country"),
        F.col("region"),
        F.col("market"),
    )
    return customer.join(c, customer["country_fk"] == c["_country_id"], "left").select(
        customer["id"].alias("customer_id"), customer["name"], customer["segment"], customer["state"],
        "country", "region", "market",
    )


def product_hierarchy(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Products with their sub-category and category names (NULL where a parent is missing)."""
    s = subcategory.select(F.col("id").alias("_sub_id"), F.col("name").alias("subcategory"),
                           F.col("category_fk").alias("_category_fk"))
    c = category.select(F.col("id").alias("_cat_id"), F.col("name").alias("category"))
    return (
        product.join(s, product["subcategory_fk"] == s["_sub_id"], "left")
        .join(c, F.col("_category_fk") == c["_cat_id"], "left")
        .select(product["id"].alias("product_pk"), product["product_id"], product["name"], "subcategory", "category")
    )


_CUSTOMER_PLACE = ("customer_name", "country", "state")


def cleaned_customers(customer: DataFrame, country: DataFrame) -> DataFrame:
    """Customer records with all six labels cleaned, keyed by record id."""
    geo = customer_geography(customer, country)
    return geo.select(
        "customer_id",
        clean_label("name").alias("customer_name"),
        clean_label("segment").alias("segment"),
        clean_label("state").alias("state"),
        clean_label("country").alias("country"),
        clean_label("region").alias("region"),
        clean_label("market").alias("market"),
    )


def customer_survivors(customer: DataFrame, country: DataFrame) -> DataFrame:
    """Every customer record mapped to the smallest id of its cleaned (name, country, state)."""
    return survivors(cleaned_customers(customer, country), _CUSTOMER_PLACE, "customer_id")


def merged_customers(customer: DataFrame, country: DataFrame) -> DataFrame:
    """One row per cleaned (customer_name, country, state); the smallest record id survives.

    The survivor is picked by a grouped ``min(struct(id, ...))``, which combines
    map-side.
    """
    clean = cleaned_customers(customer, country)
    survivor = F.min(F.struct("customer_id", "segment", "region", "market")).alias("_s")
    return clean.groupBy(*_CUSTOMER_PLACE).agg(survivor).select(
        F.col("_s.customer_id").alias("customer_id"),
        "customer_name",
        F.col("_s.segment").alias("segment"),
        "state",
        "country",
        F.col("_s.region").alias("region"),
        F.col("_s.market").alias("market"),
    )


def customer_dimension(customer: DataFrame, country: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """The merged customers, numbered by country, state and name (NULLs first, code-point order)."""
    order = [F.col("country").asc_nulls_first(), F.col("state").asc_nulls_first(),
             F.col("customer_name").asc_nulls_first()]
    keyed = dense_keys(merged_customers(customer, country), order, "customer_tk")
    return keyed.select("customer_tk", *first_version(load_ts), "customer_id", "customer_name", "segment",
                        "state", "country", "region", "market")


def cleaned_products(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Product records with cleaned labels; ``product_id`` holds the numeric id ``product_pk`` as text."""
    return product_hierarchy(product, subcategory, category).select(
        "product_pk",
        F.col("product_pk").cast("string").alias("product_id"),
        clean_label("name").alias("product_name"),
        clean_label("subcategory").alias("subcategory"),
        clean_label("category").alias("category"),
    )


def product_dimension(product: DataFrame, subcategory: DataFrame, category: DataFrame,
                      load_ts: dt.datetime) -> DataFrame:
    """One row per product record, keys by id."""
    keyed = dense_keys(cleaned_products(product, subcategory, category), ["product_pk"], "product_tk")
    return keyed.select("product_tk", *first_version(load_ts), "product_id", "product_name", "subcategory", "category")


def code_dimension(codes: DataFrame, prefix: str, load_ts: dt.datetime) -> DataFrame:
    """A code table as a dimension: cleaned names, keys by name then id, one row per stored row.

    Code tables are fixed lists of labels, so their keys use a single-task window.
    """
    named = codes.select(F.col("id").alias(f"{prefix}_id"), clean_label("name").alias(f"{prefix}_name"))
    keyed = dense_keys(named, [f"{prefix}_name", f"{prefix}_id"], f"{prefix}_tk", bounded=True)
    return keyed.select(f"{prefix}_tk", *first_version(load_ts), f"{prefix}_id", f"{prefix}_name")


def order_dimension(order: DataFrame) -> DataFrame:
    """One key per order header, by order code then header id; repeated codes keep all headers."""
    keyed = dense_keys(order.select(F.col("id").alias("_order_pk"), "order_id"), ["order_id", "_order_pk"],
                       "order_tk")
    return keyed.select("order_tk", "order_id")


# ---------------------------------------------------------------- fact


def header_keys(order: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Resolve every dimension key that depends only on the order header, at header grain.

    Headers are far fewer than lines, so these six joins run on the small side
    before the lines are attached once.
    """
    dd = dims["dim_date"]
    od = dd.select(F.col("date_value").alias("_od"), F.col("date_tk"))
    sd = dd.select(F.col("date_value").alias("_sd"), F.col("date_tk").alias("ship_date_tk"))
    cust = dims["dim_customer"].select(F.col("customer_id").alias("_cid"), "customer_tk")
    sm = dims["dim_ship_mode"].select(F.col("ship_mode_id").alias("_smid"), "ship_mode_tk")
    op = dims["dim_order_priority"].select(F.col("order_priority_id").alias("_opid"), "order_priority_tk")
    do = dims["dim_order"].select(F.col("order_id").alias("_code"), "order_tk")
    return (
        order.select(F.col("id").alias("_order_pk"), "order_id", "order_date", "ship_date", "customer_fk",
                     "ship_mode_fk", "order_priority_fk")
        .join(od, F.col("order_date") == F.col("_od"))
        .join(sd, F.col("ship_date") == F.col("_sd"))
        .join(cust, F.col("customer_fk") == F.col("_cid"))
        .join(sm, F.col("ship_mode_fk") == F.col("_smid"))
        .join(op, F.col("order_priority_fk") == F.col("_opid"))
        .join(do, F.col("order_id") == F.col("_code"))
        .select("_order_pk", "date_tk", "ship_date_tk", "customer_tk", "ship_mode_tk", "order_priority_tk",
                "order_tk")
    )


FACT_COLUMNS = ("fact_sales_tk", "date_tk", "customer_tk", "product_tk", "ship_mode_tk", "order_priority_tk",
                "order_tk", "ship_date_tk", "quantity", "sales", "discount", "profit", "shipping_cost")


def fact_lines(details: DataFrame, order: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact's rows before numbering: ``_detail_id``, the seven dimension keys and the measures.

    Jobs that only aggregate the fact (roll-ups) use this directly and skip the
    numbering pass.
    """
    headers = header_keys(order, dims)
    prod = dims["dim_product"].select(F.col("product_id").cast("bigint").alias("_ppk"), "product_tk")
    lines = (
        details.select(F.col("id").alias("_detail_id"), "order_fk", "product_fk", "quantity", "sales", "discount",
                       "profit", "shipping_cost")
        .join(headers, F.col("order_fk") == F.col("_order_pk"))
        .join(prod, F.col("product_fk") == F.col("_ppk"))
        .select("_detail_id", *FACT_COLUMNS[1:])
    )
    return lines


def sales_fact(details: DataFrame, order: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The sales fact: inner matches only, keys numbered by detail id then order key."""
    keyed = dense_keys(fact_lines(details, order, dims), ["_detail_id", "order_tk"], "fact_sales_tk")
    return typed_fact(keyed)


def typed_fact(keyed: DataFrame, *others: Column) -> DataFrame:
    """Numbered fact lines with the fact's columns and types, and any other columns behind them."""
    return keyed.select(
        "fact_sales_tk", "date_tk", "customer_tk", "product_tk", "ship_mode_tk", "order_priority_tk", "order_tk",
        "ship_date_tk",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("sales").cast("float").alias("sales"),
        F.col("discount").cast("float").alias("discount"),
        F.col("profit").cast("float").alias("profit"),
        F.col("shipping_cost").cast("float").alias("shipping_cost"),
        *others,
    )


def build_dimensions(tables: dict[str, DataFrame], load_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The six dimensions from a snapshot bundle, all stamped with one ``load_ts``."""
    lo, hi = collect_bounds(tables["order"])
    ts = load_ts or load_ts_after(hi)
    return {
        "dim_date": calendar_between(tables["order"].sparkSession, lo, hi),
        "dim_customer": customer_dimension(tables["customer"], tables["country"], ts),
        "dim_product": product_dimension(tables["product"], tables["subcategory"], tables["category"], ts),
        "dim_ship_mode": code_dimension(tables["ship_mode"], "ship_mode", ts),
        "dim_order_priority": code_dimension(tables["order_priority"], "order_priority", ts),
        "dim_order": order_dimension(tables["order"]),
    }


def dimension_members(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The natural keys of the six dimensions' rows, for jobs that need no surrogate keys.

    Numbering sorts and stages customers, products and every order header; these rows come without it.
    """
    return {
        "dim_date": calendar_between(tables["order"].sparkSession, *collect_bounds(tables["order"])),
        "dim_customer": merged_customers(tables["customer"], tables["country"]).select("customer_id"),
        "dim_product": tables["product"].select(F.col("id").alias("product_id")),
        "dim_ship_mode": tables["ship_mode"].select(F.col("id").alias("ship_mode_id")),
        "dim_order_priority": tables["order_priority"].select(F.col("id").alias("order_priority_id")),
        "dim_order": tables["order"].select("order_id"),
    }


def with_surviving_customers(order: DataFrame, customer: DataFrame, country: DataFrame) -> DataFrame:
    """Order headers of merged customer records, given to the record that survives in the customer dimension."""
    merged = customer_survivors(customer, country).where(F.col("customer_id") != F.col("survivor_id"))
    merged = merged.select("customer_id", "survivor_id")
    remapped = order.join(merged, order["customer_fk"] == merged["customer_id"], "left")
    return remapped.withColumn("customer_fk", F.coalesce("survivor_id", "customer_fk")).select(order.columns)


def build_star(tables: dict[str, DataFrame], load_ts: dt.datetime | None = None,
               remap_merged: bool = False) -> dict[str, DataFrame]:
    """All six dimensions, then the fact that points into them.

    Lines of customer records that were merged away have no customer in the
    dimension and are left out; ``remap_merged`` keeps them under the survivor.
    """
    dims = build_dimensions(tables, load_ts)
    order = tables["order"]
    if remap_merged:
        order = with_surviving_customers(order, tables["customer"], tables["country"])
    return {**dims, "fact_sales": sales_fact(tables["order_details"], order, dims)}


# ---------------------------------------------------------------- jobs


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest date across the order and ship dates of all order headers."""
    return date_bounds_of(read_snapshot(spark, source_dir, ("order",))["order"])


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per calendar day between the earliest and latest order or ship date."""
    return calendar(read_snapshot(spark, source_dir, ("order",))["order"]).select("date_value")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension keyed by day number from the first date."""
    return calendar(read_snapshot(spark, source_dir, ("order",))["order"])


def dim_customer(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """The customer dimension: one survivor per cleaned name and place."""
    t = read_snapshot(spark, source_dir, ("customer", "country", "order"))
    return customer_dimension(t["customer"], t["country"], load_ts or default_load_ts(t["order"]))


def dim_product(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """The product dimension: every product record with its cleaned hierarchy."""
    t = read_snapshot(spark, source_dir, ("product", "subcategory", "category", "order"))
    return product_dimension(t["product"], t["subcategory"], t["category"], load_ts or default_load_ts(t["order"]))


def dim_ship_mode(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """The ship-mode dimension with cleaned names, keys in name order."""
    t = read_snapshot(spark, source_dir, ("ship_mode", "order"))
    return code_dimension(t["ship_mode"], "ship_mode", load_ts or default_load_ts(t["order"]))


def dim_order_priority(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """The order-priority dimension with cleaned names, keys in alphabetical order."""
    t = read_snapshot(spark, source_dir, ("order_priority", "order"))
    return code_dimension(t["order_priority"], "order_priority", load_ts or default_load_ts(t["order"]))


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The degenerate order dimension: one key per order header, by order code."""
    return order_dimension(read_snapshot(spark, source_dir, ("order",))["order"])


def fact_sales(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """The sales fact at order-line grain over the snapshot."""
    return build_star(read_snapshot(spark, source_dir), load_ts)["fact_sales"]


def role_playing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order header keyed by the calendar twice: order date and ship date."""
    order = read_snapshot(spark, source_dir, ("order",))["order"]
    cal = calendar(order)
    od = cal.select(F.col("date_value").alias("_od"), F.col("date_tk"))
    sd = cal.select(F.col("date_value").alias("_sd"), F.col("date_tk").alias("ship_date_tk"))
    return (
        order.join(od, order["order_date"] == od["_od"])
        .join(sd, order["ship_date"] == sd["_sd"])
        .select(order["id"].alias("order_pk"), "date_tk", "ship_date_tk")
    )


def join_header_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their order header; lines whose header is missing are dropped."""
    t = read_snapshot(spark, source_dir, ("order", "order_details"))
    d, o = t["order_details"], t["order"]
    return d.join(o, d["order_fk"] == o["id"]).select(
        d["id"].alias("detail_id"), o["id"].alias("order_pk"), o["order_id"], o["order_date"], o["ship_date"],
        o["customer_fk"], d["product_fk"], d["quantity"], d["sales"], d["discount"], d["profit"],
        d["shipping_cost"],
    )


def flatten_customer_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with their country's name, region and market, keeping those without a country."""
    t = read_snapshot(spark, source_dir, ("customer", "country"))
    return customer_geography(t["customer"], t["country"])


def flatten_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their sub-category and category names, keeping those without parents."""
    t = read_snapshot(spark, source_dir, ("product", "subcategory", "category"))
    return product_hierarchy(t["product"], t["subcategory"], t["category"])


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer record mapped to the surviving record of its cleaned name and place."""
    t = read_snapshot(spark, source_dir, ("customer", "country"))
    m = customer_survivors(t["customer"], t["country"])
    return m.select("customer_id", "survivor_id", (F.col("customer_id") == F.col("survivor_id")).alias("is_survivor"),
                    "group_size")


def customer_merge_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and sales attached to customer records merged away in the customer dimension.

    Only the orders of merged-away records are kept, and only their lines are summed.
    """
    t = read_snapshot(spark, source_dir, ("customer", "country", "order", "order_details"))
    merged = customer_survivors(t["customer"], t["country"]).where(F.col("customer_id") != F.col("survivor_id"))
    o = t["order"].join(merged.select(F.col("customer_id").alias("customer_fk")), "customer_fk", "left_semi")
    d = t["order_details"].join(o.select(F.col("id").alias("order_fk")), "order_fk", "left_semi")
    per_order = d.groupBy("order_fk").agg(F.count(F.lit(1)).alias("_n"),
                                          F.sum(F.col("sales").cast("double")).alias("_s"))
    per_customer = (
        o.select("id", "customer_fk")
        .join(per_order, o["id"] == per_order["order_fk"], "left")
        .groupBy("customer_fk")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(F.coalesce("_n", F.lit(0))).alias("n_lines"),
             F.sum("_s").alias("sales"))
    )
    return merged.join(per_customer, merged["customer_id"] == per_customer["customer_fk"], "left").select(
        merged["customer_id"], merged["survivor_id"],
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("sales", F.lit(0.0)).cast("double").alias("sales"),
    )
