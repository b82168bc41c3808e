"""Normalisation of the flat order-line extract into the nine tables of the order model.

Each parent table takes, for each business key, the values of the key's first
line in file order (smallest ``line_no``); ids follow first appearance. Lines
whose order was dropped for an unreadable date, or whose product code is
missing, give no order-line row and are reported as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import DAY_FIRST_FORMATS, parse_amount, parse_day_first
from lodestar.operators.keys import dense_keys, first_row_per_key, first_seen_keys, rank_within
from lodestar.sources.tables import read_extract

DateFormats = tuple[tuple[str, str], ...]

NORMALISED_TABLES = (
    "country", "customer", "ship_mode", "order_priority", "category", "subcategory", "product", "order",
    "order_details",
)


def countries(lines: DataFrame) -> DataFrame:
    """One row per country text; id is the line_no of its first line, so ids have gaps."""
    first = first_row_per_key(lines.where(F.col("country").isNotNull()), ["country"], "line_no",
                              ["region", "market"])
    return first.select(F.col("line_no").alias("id"), F.col("country").alias("name"), "region", "market")


def code_tables(lines: DataFrame, columns: tuple[str, ...]) -> dict[str, DataFrame]:
    """For each column, its distinct raw texts (compared exactly) with ids in first-seen order.

    All columns are stacked and numbered in one distributed pass, each column's
    ids starting at 1.
    """
    stacked = lines.select("line_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).alias("name")) for c in columns
    ])).alias("_kv")).select("line_no", "_kv.*").where(F.col("name").isNotNull())
    first = stacked.groupBy("_column", "name").agg(F.min("line_no").alias("_first"))
    ranked = rank_within(first, ["_column"], ["_first", "name"], "id")
    return {c: ranked.where(F.col("_column") == c).select("id", "name") for c in columns}


def code_table(lines: DataFrame, column: str) -> DataFrame:
    """Distinct raw texts of ``column``, compared exactly, with ids in first-seen order."""
    return code_tables(lines, (column,))[column]


def subcategories(lines: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct (sub_category, category) pairs with the category's id; NULL category pairs with NULL."""
    present = lines.where(F.col("sub_category").isNotNull())
    pairs = first_seen_keys(present, ["sub_category", "category"], "line_no")
    cat = category.select(F.col("id").alias("_cat_id"), F.col("name").alias("_cat_name"))
    return pairs.join(cat, pairs["category"] == cat["_cat_name"], "left").select(
        "id", F.col("sub_category").alias("name"), F.col("_cat_id").alias("category_fk")
    )


def _last_id_by_name(table: DataFrame) -> DataFrame:
    """The largest id per name: lookups by name alone let the last of equal names win."""
    return table.groupBy(F.col("name").alias("_lookup_name")).agg(F.max("id").alias("_lookup_id"))


def numbered_products(lines: DataFrame) -> DataFrame:
    """Product codes with their first line's name and sub-category text, ids in first-seen order."""
    first = first_row_per_key(lines.where(F.col("product_id").isNotNull()), ["product_id"], "line_no",
                              ["product_name", "sub_category"])
    return dense_keys(first, ["line_no", "product_id"], "id")


def products(lines: DataFrame, subcategory: DataFrame) -> DataFrame:
    """One row per product code with its first line's name and sub-category.

    The sub-category is looked up by name alone; the largest id of equal names
    wins. The lookup is a left join on a unique name, so it adds no rows and
    the ids can be numbered before it.
    """
    sub = _last_id_by_name(subcategory)
    first = numbered_products(lines)
    resolved = first.join(sub, first["sub_category"] == sub["_lookup_name"], "left")
    return resolved.select("id", "product_id", F.col("product_name").alias("name"),
                           F.col("_lookup_id").alias("subcategory_fk"))


def customers(lines: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct (name, segment, state, country) tuples with the country's id."""
    present = lines.where(
        F.col("customer_name").isNotNull() & F.col("segment").isNotNull() & F.col("state").isNotNull()
    )
    tuples = first_seen_keys(present, ["customer_name", "segment", "state", "country"], "line_no")
    c = country.select(F.col("id").alias("_country_id"), F.col("name").alias("_country_name"))
    return tuples.join(c, tuples["country"] == c["_country_name"], "left").select(
        "id", F.col("customer_name").alias("name"), "segment", "state", F.col("_country_id").alias("country_fk")
    )


def _first_order_lines(lines: DataFrame, formats: DateFormats = DAY_FIRST_FORMATS) -> DataFrame:
    """Each order code's first line with its dates parsed, dropped when either date does not parse."""
    first = first_row_per_key(
        lines.where(F.col("order_id").isNotNull()), ["order_id"], "line_no",
        ["order_date", "ship_date", "year", "customer_name", "ship_mode", "order_priority"],
    )
    return first.select(
        "line_no", "order_id",
        parse_day_first("order_date", formats).alias("order_date"),
        parse_day_first("ship_date", formats).alias("ship_date"),
        F.col("year").cast("int").alias("year"),
        "customer_name", "ship_mode", "order_priority",
    ).where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())


def kept_order_codes(lines: DataFrame, formats: DateFormats = DAY_FIRST_FORMATS) -> DataFrame:
    """The order codes that get an order header (column ``order_id``), without numbering them.

    Whether a line is placed depends only on this set and its product code, so
    rejects and reconciliations need no ids.
    """
    return _first_order_lines(lines, formats).select("order_id")


def numbered_orders(lines: DataFrame, formats: DateFormats = DAY_FIRST_FORMATS) -> DataFrame:
    """Order headers kept from first lines (dates parsed, unreadable ones dropped), ids in first-seen order."""
    return dense_keys(_first_order_lines(lines, formats), ["line_no", "order_id"], "id")


def orders(lines: DataFrame, customer: DataFrame, ship_mode: DataFrame, order_priority: DataFrame,
           formats: DateFormats = DAY_FIRST_FORMATS) -> DataFrame:
    """Order headers from each order code's first line, dropped when that line's dates do not parse.

    Deduplication comes before the date check, so a bad first line removes the
    order even if later lines are valid. The customer is found by name alone
    (largest id wins); ``year`` is copied from the line, not derived. The three
    lookups are left joins on unique keys, so ids are numbered before them.
    """
    dated = numbered_orders(lines, formats)
    cust = _last_id_by_name(customer)
    sm = ship_mode.select(F.col("id").alias("_sm_id"), F.col("name").alias("_sm_name"))
    op = order_priority.select(F.col("id").alias("_op_id"), F.col("name").alias("_op_name"))
    resolved = (
        dated.join(cust, dated["customer_name"] == cust["_lookup_name"], "left")
        .join(sm, dated["ship_mode"] == sm["_sm_name"], "left")
        .join(op, dated["order_priority"] == op["_op_name"], "left")
    )
    return resolved.select("id", "order_id", "order_date", "ship_date", "year",
                           F.col("_lookup_id").alias("customer_fk"), F.col("_sm_id").alias("ship_mode_fk"),
                           F.col("_op_id").alias("order_priority_fk"))


def order_lines(lines: DataFrame, order: DataFrame, product: DataFrame) -> DataFrame:
    """Every line whose order exists and whose product code is present, with both ids.

    Lines with equal content stay separate rows; ids follow ``line_no``.
    """
    o = order.select(F.col("id").alias("order_fk"), F.col("order_id").alias("_order_code"))
    p = product.select(F.col("id").alias("product_fk"), F.col("product_id").alias("_product_code"))
    resolved = (
        lines.join(o, lines["order_id"] == o["_order_code"])
        .join(p, lines["product_id"] == p["_product_code"])
        .select(
            "line_no", "order_fk", "product_fk",
            F.col("quantity").cast("int").alias("quantity"),
            parse_amount("sales").alias("sales"),
            F.col("discount").cast("decimal(18,4)").alias("discount"),
            F.col("profit").cast("decimal(18,4)").alias("profit"),
            F.col("shipping_cost").cast("decimal(18,4)").alias("shipping_cost"),
        )
    )
    keyed = dense_keys(resolved, ["line_no", "order_fk", "product_fk"], "id")
    return keyed.select("id", "order_fk", "product_fk", "quantity", "sales", "discount", "profit", "shipping_cost")


def rejected_lines(lines: DataFrame, order: DataFrame) -> DataFrame:
    """Lines that give no order-line row, with the reason: a missing order before a missing product.

    ``order`` needs only its ``order_id`` column: the order table, or :func:`kept_order_codes`.
    """
    known = order.select(F.col("order_id").alias("_order_code"))
    flagged = lines.join(known, lines["order_id"] == known["_order_code"], "left")
    reason = (
        F.when(F.col("_order_code").isNull(), F.lit("missing_order"))
        .when(F.col("product_id").isNull(), F.lit("missing_product"))
    )
    return flagged.select("line_no", "order_id", "product_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def normalise(lines: DataFrame, formats: DateFormats = DAY_FIRST_FORMATS) -> dict[str, DataFrame]:
    """All nine tables of the order model, parents before children.

    ``formats`` are the accepted date forms; passing only the slash form
    reproduces a parser that knows one format, with the orders it loses.
    """
    country = countries(lines)
    codes = code_tables(lines, ("ship_mode", "order_priority", "category"))
    ship_mode, order_priority, category = codes["ship_mode"], codes["order_priority"], codes["category"]
    subcategory = subcategories(lines, category)
    product = products(lines, subcategory)
    customer = customers(lines, country)
    order = orders(lines, customer, ship_mode, order_priority, formats)
    return {
        "country": country,
        "customer": customer,
        "ship_mode": ship_mode,
        "order_priority": order_priority,
        "category": category,
        "subcategory": subcategory,
        "product": product,
        "order": order,
        "order_details": order_lines(lines, order, product),
    }


# ---------------------------------------------------------------- jobs


def norm_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country table derived from the extract."""
    return countries(read_extract(spark, source_dir))


def norm_ship_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ship-mode code table derived from the extract."""
    return code_table(read_extract(spark, source_dir), "ship_mode")


def norm_order_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-priority code table derived from the extract."""
    return code_table(read_extract(spark, source_dir), "order_priority")


def norm_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category table derived from the extract."""
    return code_table(read_extract(spark, source_dir), "category")


def norm_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sub-category table derived from the extract."""
    lines = read_extract(spark, source_dir)
    return subcategories(lines, code_table(lines, "category"))


def norm_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product table derived from the extract."""
    lines = read_extract(spark, source_dir)
    return products(lines, subcategories(lines, code_table(lines, "category")))


def norm_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table derived from the extract."""
    lines = read_extract(spark, source_dir)
    return customers(lines, countries(lines))


def norm_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order header table derived from the extract."""
    lines = read_extract(spark, source_dir)
    return orders(lines, customers(lines, countries(lines)), code_table(lines, "ship_mode"),
                  code_table(lines, "order_priority"))


def norm_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line table derived from the extract."""
    lines = read_extract(spark, source_dir)
    return order_lines(lines, numbered_orders(lines), numbered_products(lines))


def reject_unresolved_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract lines that normalisation skips, with the reason."""
    lines = read_extract(spark, source_dir)
    return rejected_lines(lines, kept_order_codes(lines))
