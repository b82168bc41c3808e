"""Analyses of delivery, customers and baskets, and of how customers are matched to orders."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions import clean_label, parse_amount, parse_day_first
from lodestar.operators.keys import dense_keys, first_row_per_key, survivors
from lodestar.operators.matching import within_edits
from lodestar.plans.star import customer_survivors, merged_customers
from lodestar.session import shared_dir
from lodestar.sources.tables import read_extract, read_snapshot

#: Customers are scored from 1 to this number.
SCORES = 5


# ---------------------------------------------------------------- delivery


def shipping_days(order: DataFrame, ship_mode: DataFrame, order_priority: DataFrame) -> DataFrame:
    """Days from order to shipment by cleaned ship mode and priority, over headers with possible dates.

    Headers shipped before they were ordered are only counted (``n_invalid``).
    Headers are counted per codes and number of days first, so the names and the
    exact median work on a few rows.
    """
    days = F.date_diff("ship_date", "order_date")
    counts = order.groupBy("ship_mode_fk", "order_priority_fk", days.alias("days")).agg(F.count("*").alias("n"))

    def names(codes: DataFrame, name: str) -> DataFrame:
        return codes.groupBy(F.col("id").alias(f"{name}_fk")).agg(F.min(clean_label("name")).alias(name))

    named = counts.join(names(ship_mode, "ship_mode"), "ship_mode_fk", "left")
    named = named.join(names(order_priority, "order_priority"), "order_priority_fk", "left")
    possible = F.when(F.col("days") >= 0, F.col("days"))
    return named.groupBy("ship_mode", "order_priority").agg(
        F.sum("n").alias("n_orders"),
        F.sum(F.when(F.col("days") < 0, F.col("n")).otherwise(0)).alias("n_invalid"),
        F.try_divide(F.sum(possible * F.col("n")), F.sum(F.when(possible.isNotNull(), F.col("n")))).cast("double").alias("mean_days"),
        F.percentile(possible, 0.5, F.col("n")).alias("median_days"),
        F.max(possible).alias("max_days"),
    )


def delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days that orders take to ship, by ship mode and order priority."""
    t = read_snapshot(spark, source_dir, ("order", "ship_mode", "order_priority"))
    return shipping_days(t["order"], t["ship_mode"], t["order_priority"])


# ---------------------------------------------------------------- customer scores


def purchase_measures(order: DataFrame, details: DataFrame, survivor_of: DataFrame) -> DataFrame:
    """Latest order date, distinct order codes and sales of each surviving customer with an order."""
    per_order = details.groupBy("order_fk").agg(F.sum(F.col("sales").cast("double")).alias("sales"))
    headers = order.join(survivor_of, order["customer_fk"] == survivor_of["customer_id"])
    headers = headers.select("survivor_id", "id", "order_id", "order_date")
    # One code can be on two headers.
    codes = headers.join(per_order, headers["id"] == per_order["order_fk"], "left").groupBy("survivor_id", "order_id")
    codes = codes.agg(F.max("order_date").alias("latest"), F.sum("sales").alias("sales"))
    return codes.groupBy(F.col("survivor_id").alias("customer_id")).agg(
        F.max("latest").alias("latest"),
        F.count("order_id").alias("n_orders"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
    )


def score_by_rank(rows: DataFrame, key: str, better: dict[str, Column]) -> DataFrame:
    """Add a score from 1 to 5 for each measure: how many fifths of the rows have a strictly lower value.

    ``better`` maps the name of each score to a value that grows with the score.
    A score depends on the value alone, so four values of each measure decide on
    it. They are found in one distributed sort; only they reach the driver.
    """
    shared_dir(rows.sparkSession)
    # Sums of floating-point numbers can differ between runs; the limits must hold for the values returned.
    rows = rows.checkpoint()
    n = rows.count()
    places = [math.ceil(part * n / SCORES) for part in range(1, SCORES)]
    stacked = rows.select(key, F.posexplode(F.array(*[value.cast("double") for value in better.values()])).alias("measure", "value"))
    wanted = [i * n + place for i in range(len(better)) for place in set(places)]
    limits = dense_keys(stacked, ["measure", "value", key], "place").where(F.col("place").isin(wanted))
    found = {row["place"]: row["value"] for row in limits.collect()}
    for i, (name, value) in enumerate(better.items()):
        passed = [(value.cast("double") > F.lit(found[i * n + place])).cast("int") for place in places if n]
        rows = rows.withColumn(name, sum(passed, F.lit(1)))
    return rows


def score_customers_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer scored by recency, frequency and sales; re-entered records count as one customer."""
    t = read_snapshot(spark, source_dir, ("customer", "country", "order", "order_details"))
    survivor_of = customer_survivors(t["customer"], t["country"]).select("customer_id", "survivor_id")
    bought = purchase_measures(t["order"], t["order_details"], survivor_of)
    scored = score_by_rank(bought, "customer_id", {
        "recency_score": F.unix_date("latest"), "frequency_score": F.col("n_orders"), "sales_score": F.col("sales"),
    })
    last = scored.agg(F.max("latest")).first()[0]
    return scored.select("customer_id", F.date_diff(F.lit(last), "latest").alias("recency_days"), "n_orders", "sales",
                         "recency_score", "frequency_score", "sales_score")


# ---------------------------------------------------------------- retention


def cohort_activity(order: DataFrame, details: DataFrame, survivor_of: DataFrame) -> DataFrame:
    """Customers by the month of their first order, with those active and their sales in each later month.

    Sales are summed per order and then per customer record and month before records are
    merged, so each customer has one row a month when the cohorts are formed.
    """
    per_order = details.groupBy(F.col("order_fk").alias("id")).agg(F.sum(F.col("sales").cast("double")).alias("sales"))
    dated = order.select("id", "customer_fk", F.trunc("order_date", "month").alias("month")).where("month is not null")
    records = dated.join(per_order, "id", "left").groupBy("customer_fk", "month").agg(F.sum("sales").alias("sales"))
    months = records.join(survivor_of, records["customer_fk"] == survivor_of["customer_id"])
    months = months.groupBy("survivor_id", "month").agg(F.sum("sales").alias("sales"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("survivor_id")))
    since = F.months_between("month", "cohort").cast("int")
    activity = months.groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("n_active"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
    # All customers of a cohort are active in its first month.
    started = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return activity.select("cohort", "months_since", started.alias("n_customers"), "n_active", "sales")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many new customers of each month order again later, and what they spend."""
    t = read_snapshot(spark, source_dir, ("customer", "country", "order", "order_details"))
    survivor_of = customer_survivors(t["customer"], t["country"]).select("customer_id", "survivor_id")
    return cohort_activity(t["order"], t["order_details"], survivor_of)


# ---------------------------------------------------------------- baskets


def product_associations(details: DataFrame, min_orders: int = 2) -> DataFrame:
    """Association rules between two products found together in at least ``min_orders`` orders.

    Lines without an order or a product are left out and repeated products of an
    order count once. Only products with enough orders of their own are paired,
    and only within an order, each pair in one direction until it is counted.
    """
    baskets = details.select("order_fk", "product_fk").dropna().distinct()
    n_baskets = baskets.agg(F.count_distinct("order_fk")).first()[0]
    frequent = baskets.groupBy("product_fk").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    items = baskets.join(frequent, "product_fk", "left_semi")
    one, other = (items.select("order_fk", F.col("product_fk").alias(name)) for name in ("a", "b"))
    pairs = one.join(other, "order_fk").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n_orders"))
    pairs = pairs.where(F.col("n_orders") >= min_orders)
    for name in ("a", "b"):
        pairs = pairs.join(frequent.select(F.col("product_fk").alias(name), F.col("n").alias(f"n_{name}")), name)

    def rule(first: str, then: str) -> Column:
        return F.struct(F.col(first).alias("if_product"), F.col(then).alias("then_product"), F.col(f"n_{first}").alias("n_if"))

    rules = pairs.select("n_orders", "n_a", "n_b", F.explode(F.array(rule("a", "b"), rule("b", "a"))).alias("rule"))
    return rules.select(
        "rule.if_product", "rule.then_product", "n_orders",
        (F.col("n_orders") / F.lit(n_baskets)).alias("support"),
        (F.col("n_orders") / F.col("rule.n_if")).alias("confidence"),
        # Written so that both directions give the same number.
        (F.col("n_orders").cast("double") * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def mine_product_associations(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Which products are bought together, with support, confidence and lift."""
    return product_associations(read_snapshot(spark, source_dir, ("order_details",))["order_details"], min_orders)


# ---------------------------------------------------------------- customer matching


def customer_matching(lines: DataFrame) -> DataFrame:
    """What the sales fact keeps under each way to match customers to orders and to treat merged ones.

    ``customer_match``: by 'name' alone, the last customer of that name wins; by
    'full' label (name, segment, state and country of the order's first line).
    ``remap_merged``: whether lines of a customer merged into another one stay,
    under the survivor. The first line of a customer serves as its id, since ids
    follow first appearance; nothing is numbered.
    """
    label = ["customer_name", "segment", "state", "country"]
    place = ["_name", "_country", "_state"]
    tuples = lines.dropna(subset=label[:3]).groupBy(*label).agg(F.min("line_no").alias("id"))
    cleaned = tuples.select("*", *[clean_label(c).alias(p) for c, p in zip(["customer_name", "country", "state"], place, strict=True)])
    merged = survivors(cleaned, place, "id").select("id", (F.col("id") == F.col("survivor_id")).alias("survives"))
    known = cleaned.join(merged, "id")
    found = F.struct("id", "survives", F.col("_state").alias("state"), F.col("_country").alias("country"))
    by_name = known.groupBy(F.col("customer_name").alias("_by_name")).agg(F.max(found).alias("name"))
    by_label = known.select(*[F.col(c).alias(f"_of_{c}") for c in label], found.alias("full"))

    orders = first_row_per_key(lines.where(F.col("order_id").isNotNull()), ["order_id"], "line_no",
                               ["order_date", "ship_date", "ship_mode", "order_priority", *label])
    orders = orders.where(parse_day_first("order_date").isNotNull() & parse_day_first("ship_date").isNotNull())
    # The fact holds single-precision sales.
    sales = F.sum(parse_amount("sales").cast("float").cast("double"))
    sold = lines.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("n"), sales.alias("sales"))
    matched = orders.join(sold, "order_id").join(by_name, F.col("customer_name") == F.col("_by_name"), "left")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in label]
    matched = matched.join(by_label, same, "left")

    options = [F.struct(F.lit(match).alias("customer_match"), F.lit(remap).alias("remap_merged"), F.col(match).alias("customer"))
               for match in ("name", "full") for remap in (False, True)]
    rows = matched.select("*", F.explode(F.array(*options)).alias("option"))
    in_fact = (
        F.col("option.customer").isNotNull() & F.col("ship_mode").isNotNull() & F.col("order_priority").isNotNull()
        & (F.col("option.remap_merged") | F.col("option.customer.survives"))
    )
    elsewhere = ~(clean_label("state").eqNullSafe(F.col("option.customer.state"))
                  & clean_label("country").eqNullSafe(F.col("option.customer.country")))

    def lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return rows.groupBy("option.customer_match", "option.remap_merged").agg(
        lines_where(in_fact).alias("n_lines"),
        F.coalesce(F.sum(F.when(in_fact, F.col("sales"))), F.lit(0.0)).alias("sales"),
        lines_where(~in_fact).alias("n_lost"),
        lines_where(in_fact & elsewhere).alias("n_misplaced"),
    )


def compare_customer_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and sales kept, lost and misplaced under each way of matching and merging customers."""
    return customer_matching(read_extract(spark, source_dir))


# ---------------------------------------------------------------- misspelt customers


def match_misspelt_customers(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    """Customers of one place whose names are so close that one of them may be a typing error."""
    t = read_snapshot(spark, source_dir, ("customer", "country"))
    customers = merged_customers(t["customer"], t["country"]).withColumn("lower_name", F.lower("customer_name"))
    pairs = within_edits(customers, "customer_id", "lower_name", ["state", "country"], max_edits)
    name = lambda key, title: customers.select(F.col("customer_id").alias(key), F.col("customer_name").alias(title))
    named = pairs.join(name("a", "customer_name"), "a").join(name("b", "match_name"), "b")
    return named.select(F.col("a").alias("customer_id"), F.col("b").alias("match_id"), "customer_name", "match_name", "edits")
