"""Quality jobs: constraint checks on the snapshot, the fact's join funnel and extract audits."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import parse_amount
from lodestar.model import NORMALISED
from lodestar.operators.checks import check_tables
from lodestar.plans.normalize import kept_order_codes, rejected_lines
from lodestar.plans.star import dimension_members
from lodestar.sources.tables import SNAPSHOT_TABLES, read_extract, read_snapshot

FUNNEL_STEPS = ("lines", "order", "order_date", "ship_date", "customer", "product", "ship_mode", "order_priority",
                "order_dim")


def _stored_names(df: DataFrame, column: str = "table_name") -> DataFrame:
    mapping = F.create_map(*[F.lit(x) for kv in SNAPSHOT_TABLES.items() for x in kv])
    return df.withColumn(column, F.coalesce(mapping[F.col(column)], F.col(column)))


def snapshot_checks(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The declared NOT NULL, length, key and reference rules of the order model, over the snapshot."""
    checks = check_tables(spark, read_snapshot(spark, source_dir), NORMALISED)
    return {k: _stored_names(v) for k, v in checks.items()}


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the declared NOT NULL and maximum-length rules, one row per rule."""
    return snapshot_checks(spark, source_dir)["columns"]


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the declared primary and unique keys, one row per key."""
    return snapshot_checks(spark, source_dir)["unique"]


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and dangling foreign keys, one row per declared reference."""
    return snapshot_checks(spark, source_dir)["references"]


# ---------------------------------------------------------------- join funnel


def join_funnel(details: DataFrame, order: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows left after each cumulative inner join that builds the sales fact.

    Instead of running the eight joins and counting after each one, every join
    is reduced to a match multiplicity: lines are counted per (order_fk,
    product_fk), each header gets the number of matching rows in every
    header-level dimension, each product id the number of matching product
    rows. The count after step k is the sum over (line group, header) pairs of
    the line count times the product of the first k multiplicities, which equals
    the row count of the real joins, fan-out included. All joins are on
    aggregated, de-duplicated keys.
    """
    def multiplicity(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(F.col(key).alias(f"_{name}_key")).agg(F.count(F.lit(1)).alias(f"m_{name}"))

    dd = dims["dim_date"]
    m_date = multiplicity(dd, "date_value", "order_date")
    m_ship = multiplicity(dd, "date_value", "ship_date")
    m_cust = multiplicity(dims["dim_customer"], "customer_id", "customer")
    m_sm = multiplicity(dims["dim_ship_mode"], "ship_mode_id", "ship_mode")
    m_op = multiplicity(dims["dim_order_priority"], "order_priority_id", "order_priority")
    m_od = multiplicity(dims["dim_order"], "order_id", "order_dim")
    m_prod = multiplicity(dims["dim_product"].select(F.col("product_id").cast("bigint").alias("pid")), "pid",
                          "product")

    headers = (
        order.select("id", "order_id", "order_date", "ship_date", "customer_fk", "ship_mode_fk", "order_priority_fk")
        .join(m_date, F.col("order_date") == F.col("_order_date_key"), "left")
        .join(m_ship, F.col("ship_date") == F.col("_ship_date_key"), "left")
        .join(m_cust, F.col("customer_fk") == F.col("_customer_key"), "left")
        .join(m_sm, F.col("ship_mode_fk") == F.col("_ship_mode_key"), "left")
        .join(m_op, F.col("order_priority_fk") == F.col("_order_priority_key"), "left")
        .join(m_od, F.col("order_id") == F.col("_order_dim_key"), "left")
        .select("id", *[F.coalesce(f"m_{s}", F.lit(0)).alias(f"m_{s}") for s in
                        ("order_date", "ship_date", "customer", "ship_mode", "order_priority", "order_dim")])
    )
    groups = details.groupBy("order_fk", "product_fk").agg(F.count(F.lit(1)).alias("n"))
    total = groups.agg(F.sum("n").alias("s0"))
    matched = (
        groups.join(headers, groups["order_fk"] == headers["id"])
        .join(m_prod, F.col("product_fk") == F.col("_product_key"), "left")
        .withColumn("m_product", F.coalesce("m_product", F.lit(0)))
    )
    running = F.col("n").cast("decimal(38,0)")
    sums = []
    for i, step in enumerate(FUNNEL_STEPS[1:], start=1):
        if step != "order":
            running = running * F.col(f"m_{step}")
        sums.append(F.sum(running).alias(f"s{i}"))
    counts = matched.agg(*sums).select(F.lit(1).alias("_k"), "*").join(
        total.select(F.lit(1).alias("_k"), "s0"), "_k"
    )
    rows = [
        F.struct(F.lit(i).cast("int").alias("step_no"), F.lit(step).alias("step"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias("n_rows"))
        for i, step in enumerate(FUNNEL_STEPS)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("v")).select("v.*")


def audit_join_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many order lines survive each join that builds the sales fact."""
    t = read_snapshot(spark, source_dir)
    return join_funnel(t["order_details"], t["order"], dimension_members(t))


# ---------------------------------------------------------------- extract audits


def reconcile_layers(
    lines: DataFrame, order_details: DataFrame | None = None, rejected: DataFrame | None = None
) -> DataFrame:
    """Row counts and money of the extract, of its order lines and of its rejects, each summed from its own rows.

    The first layer equals the sum of the others unless normalisation loses or
    doubles a line. ``order_details`` and ``rejected`` are the results of an earlier
    normalisation; what isn't given is derived from the lines, which needs no numbered keys.
    """
    if order_details is None:
        orders, products = kept_order_codes(lines).select("order_id"), lines.select("product_id").dropna().distinct()
        resolved = lines.join(orders, "order_id").join(products, "product_id")
        order_details = resolved.select(parse_amount("sales").alias("sales"), "profit")
    if rejected is None:
        rejected = rejected_lines(lines, kept_order_codes(lines))
    rejected = rejected.select("line_no").join(lines.select("line_no", "sales", "profit"), "line_no")

    def layer(name: str, rows: DataFrame, sales: Column) -> DataFrame:
        total = lambda value: F.coalesce(F.sum(value.cast("decimal(18,4)")), F.lit(0)).cast("decimal(28,4)")
        return rows.agg(F.count("*").alias("n_rows"), total(sales).alias("sales"), total(F.col("profit")).alias("profit")).select(
            F.lit(name).alias("layer"), "n_rows", "sales", "profit"
        )

    return (
        layer("extract", lines, parse_amount("sales"))
        .union(layer("order_details", order_details, F.col("sales")))
        .union(layer("rejected", rejected, parse_amount("sales")))
    )


def reconcile_extract_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the extract with its normalised order lines and its rejected lines."""
    return reconcile_layers(read_extract(spark, source_dir))


# Attributes that normalisation takes from a key's first line only, per business key.
FIRST_LINE_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "order_id": ("order_date", "ship_date", "ship_mode", "customer_name", "segment", "order_priority", "year"),
    "product_id": ("product_name", "category", "sub_category"),
    "country": ("region", "market"),
}


def key_conflicts(lines: DataFrame, attributes: dict[str, tuple[str, ...]] = FIRST_LINE_ATTRIBUTES) -> DataFrame:
    """Business keys whose lines disagree on an attribute normalisation takes from the first line.

    Every (key column, key value, attribute, text) combination is stacked in one
    pass over the lines and counted per text, then per key: two plain grouped
    aggregations (no distinct-aggregate expansion), both combined map-side, so
    a hot key costs one partial row per text and partition.
    """
    pairs = [
        F.struct(F.lit(key).alias("key_column"), F.col(key).alias("key_value"), F.lit(a).alias("attribute"),
                 F.col(a).cast("string").alias("value"))
        for key, attrs in attributes.items() for a in attrs
    ]
    stacked = lines.select("line_no", F.explode(F.array(*pairs)).alias("kv")).select("line_no", "kv.*").where(
        F.col("key_value").isNotNull())
    group = ["key_column", "key_value", "attribute"]
    per_value = stacked.groupBy(*group, "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first_line"))
    agg = per_value.groupBy(*group).agg(
        F.count("value").alias("n_values"),
        F.sum("_n").alias("n_lines"),
        F.min(F.struct("_first_line", "value")).alias("_first"),
    )
    return agg.where(F.col("n_values") > 1).select(
        *group, "n_values", F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("_first.value").alias("first_value"))


def natural_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys of the extract whose lines disagree on first-line-only attributes."""
    return key_conflicts(read_extract(spark, source_dir))


def name_ambiguity(lines: DataFrame) -> DataFrame:
    """Customer names carried by more than one (segment, state, country) tuple.

    Tuples and orders are counted per name with plain grouped aggregations
    (per tuple and per order first, then per name), which combine map-side;
    the two per-name results meet in one join on the name.
    """
    present = lines.where(
        F.col("customer_name").isNotNull() & F.col("segment").isNotNull() & F.col("state").isNotNull()
    )
    per_tuple = present.groupBy("customer_name", "segment", "state", "country").agg(F.count(F.lit(1)).alias("_n"))
    customers = per_tuple.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("_n").cast("bigint").alias("n_lines"))
    ambiguous = customers.where(F.col("n_customers") > 1)
    orders = present.groupBy(F.col("customer_name").alias("_name"), "order_id").agg(F.count(F.lit(1)).alias("_k"))
    per_name = orders.groupBy("_name").agg(F.count("order_id").alias("n_orders"))
    return ambiguous.join(per_name, ambiguous["customer_name"] == per_name["_name"]).select(
        "customer_name", "n_customers", "n_lines", "n_orders")


def customer_name_ambiguity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names in the extract that belong to several customers."""
    return name_ambiguity(read_extract(spark, source_dir))
