"""Business reports over the operational order model.

The two questions the warehouse was built to answer are "which product made
the most profit?" and "which orders came in last?". The product ranking also
feeds a per-category top ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions import clean_label
from lodestar.operators.keys import dense_keys
from lodestar.sources.tables import read_snapshot


def product_totals(order: DataFrame, details: DataFrame, product: DataFrame) -> DataFrame:
    """Lines and profit per product record, over lines whose order exists.

    The existence test is a semi join, so a line counts once however many
    headers share its id. Lines are summed per ``product_fk`` before the product
    table is joined: the partial aggregation collapses a hot product to one row
    per partition, and the join then sees one row per product.
    """
    lines = details.join(order, details["order_fk"] == order["id"], "left_semi")
    per_product = lines.groupBy("product_fk").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("profit").cast("double")).alias("total_profit"),
    )
    return per_product.join(product, per_product["product_fk"] == product["id"]).select(
        product["id"].alias("product_pk"),
        product["product_id"],
        product["name"].alias("product_name"),
        product["subcategory_fk"],
        per_product["n_lines"],
        per_product["total_profit"],
    )


def _profit_order() -> tuple:
    """Most profitable first; ties by product code, then product id."""
    return F.col("total_profit").desc(), F.col("product_id").asc(), F.col("product_pk").asc()


def ranked_product_totals(order: DataFrame, details: DataFrame, product: DataFrame) -> DataFrame:
    """:func:`product_totals` with ``rank`` 1..n by profit, then product code, then id."""
    return dense_keys(product_totals(order, details, product), _profit_order(), "rank").select(
        "product_pk", "product_id", "product_name", "n_lines", "total_profit", "rank"
    )


def top_products(order: DataFrame, details: DataFrame, product: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most profitable products: ``product_id``, ``product_name``, ``total_profit``.

    A sort with a limit plans as a per-partition top-n followed by a merge.
    """
    return (
        product_totals(order, details, product)
        .orderBy(*_profit_order())
        .limit(n)
        .select("product_id", "product_name", "total_profit")
    )


def latest_orders(order: DataFrame, customer: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` newest order headers with their customer's name, segment and state.

    Headers whose customer is missing are left out. Ties on the date resolve by
    order code, then header id (then customer id, should a customer id repeat);
    ``rank`` is the 1-based position.
    """
    joined = order.join(customer, order["customer_fk"] == customer["id"]).select(
        order["id"].alias("_order_pk"),
        order["order_id"],
        order["order_date"],
        order["ship_date"],
        customer["id"].alias("_customer_pk"),
        customer["name"].alias("customer_name"),
        customer["segment"],
        customer["state"],
    )
    ranking = (F.col("order_date").desc(), F.col("order_id").asc(), F.col("_order_pk").asc(),
               F.col("_customer_pk").asc())
    top = joined.orderBy(*ranking).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"),
        "order_id", "order_date", "ship_date", "customer_name", "segment", "state",
    )


def top_per_category(
    order: DataFrame,
    details: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    category: DataFrame,
    n: int = 10,
) -> DataFrame:
    """The ``n`` most profitable products within each cleaned category name.

    Products whose sub-category or category is missing rank under a NULL
    category. ``row_number`` filtered to ``<= n`` plans a partial group limit
    before the shuffle, so each task ships at most ``n`` rows per category.
    """
    totals = product_totals(order, details, product)
    sub = subcategory.select(F.col("id").alias("_sub_id"), F.col("category_fk").alias("_category_fk"))
    cat = category.select(F.col("id").alias("_cat_id"), F.col("name").alias("_cat_name"))
    placed = (
        totals.join(sub, F.col("subcategory_fk") == F.col("_sub_id"), "left")
        .join(cat, F.col("_category_fk") == F.col("_cat_id"), "left")
        .withColumn("category", clean_label("_cat_name"))
    )
    window = Window.partitionBy("category").orderBy(*_profit_order())
    return (
        placed.withColumn("rank", F.row_number().over(window).cast("int"))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_id", "product_name", "total_profit")
    )


def product_profit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product's line count and total profit, ranked; the ranking behind the top-product report."""
    t = read_snapshot(spark, source_dir, ("order", "order_details", "product"))
    return ranked_product_totals(t["order"], t["order_details"], t["product"])


def report_top_product(spark: SparkSession, source_dir: str, n: int = 1) -> DataFrame:
    """The product with the largest total profit over lines that belong to an existing order."""
    t = read_snapshot(spark, source_dir, ("order", "order_details", "product"))
    return top_products(t["order"], t["order_details"], t["product"], n)


def report_latest_orders(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    """The 30 most recent orders with ship date and the customer's name, segment and state."""
    t = read_snapshot(spark, source_dir, ("order", "customer"))
    return latest_orders(t["order"], t["customer"], n)


def top_products_per_category(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten most profitable products of each cleaned product category."""
    t = read_snapshot(spark, source_dir, ("order", "order_details", "product", "subcategory", "category"))
    return top_per_category(t["order"], t["order_details"], t["product"], t["subcategory"], t["category"], n)
