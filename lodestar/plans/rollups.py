"""Roll-ups of the sales fact over the calendar, customer geography and product hierarchies,
and the dashboard measures built on the same joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions import clean_label
from lodestar.model import STAR
from lodestar.operators.rollup import rollup_levels
from lodestar.plans.star import customer_dimension, dimension_members, fact_lines, load_ts_after, product_dimension
from lodestar.sources.tables import read_snapshot


def _fact_totals(fact: DataFrame, key: str) -> DataFrame:
    """Lines, sales and profit per dimension key: the fact shrinks to one row per member first."""
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sales").cast("double")).alias("s"),
        F.sum(F.col("profit").cast("double")).alias("p"),
    )


def _measures() -> tuple:
    return (
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum("s").cast("double").alias("sales"),
        F.sum("p").cast("double").alias("profit"),
    )


def calendar_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales and profit by month, quarter, year and in total, dated by the order date."""
    per_day = _fact_totals(fact, "date_tk")
    dated = per_day.join(dim_date.select("date_tk", "year", "quarter", "month"), "date_tk")
    out = rollup_levels(dated, ["year", "quarter", "month"], ["month", "quarter", "year", "total"], _measures())
    return out.select("level", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
                      F.col("month").cast("int").alias("month"), "n_lines", "sales", "profit")


def geography_rollup(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales and profit by customer, state, region, country and in total."""
    per_customer = _fact_totals(fact, "customer_tk")
    placed = per_customer.join(dim_customer.select("customer_tk", "country", "region", "state"), "customer_tk")
    out = rollup_levels(placed, ["country", "region", "state", "customer_tk"],
                        ["customer", "state", "region", "country", "total"], _measures())
    return out.select("level", "country", "region", "state", F.col("customer_tk").cast("bigint"), "n_lines",
                      "sales", "profit")


def product_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales and profit by product, sub-category, category and in total."""
    per_product = _fact_totals(fact, "product_tk")
    placed = per_product.join(dim_product.select("product_tk", "category", "subcategory"), "product_tk")
    out = rollup_levels(placed, ["category", "subcategory", "product_tk"],
                        ["product", "subcategory", "category", "total"], _measures())
    return out.select("level", "category", "subcategory", F.col("product_tk").cast("bigint"), "n_lines", "sales",
                      "profit")


def _fact_and(tables: dict[str, DataFrame], dim: str) -> tuple[DataFrame, DataFrame]:
    """The fact's rows (without their own surrogate key, which a roll-up does not need) and one dimension.

    Only that dimension is numbered; rows meet the others by their natural keys.
    """
    dims = dimension_members(tables)
    for name, rows in dims.items():
        if name != "dim_date":
            dims[name] = rows.withColumn(STAR[name].primary_key, F.col(rows.columns[0]))
    ts = load_ts_after(None)  # Versions play no part in a roll-up.
    if dim == "dim_customer":
        dims[dim] = customer_dimension(tables["customer"], tables["country"], ts)
    elif dim == "dim_product":
        dims[dim] = product_dimension(tables["product"], tables["subcategory"], tables["category"], ts)
    return fact_lines(tables["order_details"], tables["order"], dims), dims[dim]


def rollup_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact rolled up month > quarter > year > total by order date."""
    return calendar_rollup(*_fact_and(read_snapshot(spark, source_dir), "dim_date"))


def rollup_sales_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact rolled up customer > state > region > country > total."""
    return geography_rollup(*_fact_and(read_snapshot(spark, source_dir), "dim_customer"))


def rollup_sales_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact rolled up product > sub-category > category > total."""
    return product_rollup(*_fact_and(read_snapshot(spark, source_dir), "dim_product"))


def dashboard_measures(order: DataFrame, details: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Monthly sales tiles per customer segment, with year-to-date running totals.

    Lines of existing orders are summed per order first, orders per (month,
    segment) next; the running totals then work on the small monthly table,
    partitioned by (year, segment), twelve rows per partition at most.
    """
    known_products = product.select(F.col("id").alias("_pid"))
    lines = details.join(known_products, details["product_fk"] == known_products["_pid"], "left_semi")
    per_order = lines.groupBy("order_fk").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_qty"),
        F.sum(F.col("sales").cast("double")).alias("_sales"),
        F.sum(F.col("profit").cast("double")).alias("_profit"),
        F.sum(F.when(F.col("profit") < 0, 1).otherwise(0)).alias("_loss_lines"),
    )
    seg = customer.select(F.col("id").alias("_cid"), clean_label("segment").alias("segment"))
    orders = (
        order.select("id", "order_date", "customer_fk")
        .join(per_order, order["id"] == per_order["order_fk"])
        .join(seg, F.col("customer_fk") == F.col("_cid"), "left")
    )
    monthly = orders.groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"), "segment"
    ).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customer_fk").alias("n_customers"),
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.sum("_qty").cast("bigint").alias("quantity"),
        F.sum("_sales").alias("sales"),
        F.sum("_profit").alias("profit"),
        F.sum("_loss_lines").cast("bigint").alias("n_loss_lines"),
    )
    ytd = Window.partitionBy("year", "segment").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "segment", "n_orders", "n_customers", "n_lines", "quantity", "sales", "profit",
        F.when(F.col("sales") != 0, F.col("profit") / F.col("sales")).alias("profit_margin"),
        (F.col("sales") / F.col("n_orders")).alias("avg_order_sales"),
        "n_loss_lines",
        F.sum("sales").over(ytd).alias("sales_ytd"),
        F.sum("profit").over(ytd).alias("profit_ytd"),
    )


def sales_dashboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard measures of sales and profit: monthly tiles per segment with year-to-date totals."""
    t = read_snapshot(spark, source_dir, ("order", "order_details", "customer", "product"))
    return dashboard_measures(t["order"], t["order_details"], t["customer"], t["product"])
