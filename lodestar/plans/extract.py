"""Cleaning, lookups and the reproducible 80/20 split of the raw order-line extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import SLASH_ONLY, clean_header_name, clean_label, parse_amount, parse_day_first
from lodestar.operators.sampling import complement, exact_sample, split_flag
from lodestar.session import new_work_dir
from lodestar.sources.tables import EXTRACT_TABLE, read_extract, read_snapshot, read_table

LABEL_COLUMNS = ("ship_mode", "customer_name", "segment", "state", "country", "market", "region", "category",
                 "sub_category", "order_priority")

_MONEY = "decimal(18,4)"


def typed_lines(lines: DataFrame) -> DataFrame:
    """The extract with dates parsed day-first, sales read as a number and measures typed.

    Texts other than the dates and sales pass unchanged; no line is dropped.
    """
    return lines.select(
        "line_no", "order_id",
        parse_day_first("order_date").alias("order_date"),
        parse_day_first("ship_date").alias("ship_date"),
        "ship_mode", "customer_name", "segment", "state", "country", "market", "region", "product_id",
        "category", "sub_category", "product_name",
        parse_amount("sales").alias("sales"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("discount").cast(_MONEY).alias("discount"),
        F.col("profit").cast(_MONEY).alias("profit"),
        F.col("shipping_cost").cast(_MONEY).alias("shipping_cost"),
        "order_priority",
        F.col("year").cast("int").alias("year"),
    )


def header_names(df: DataFrame) -> DataFrame:
    """Position, stored name and cleaned name of each column; fails when two names collide."""
    rows, seen = [], {}
    for position, name in enumerate(df.columns, start=1):
        clean = clean_header_name(name)
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {name!r} both clean to {clean!r}")
        seen[clean] = name
        rows.append((position, name, clean))
    return df.sparkSession.createDataFrame(rows, "position int, original_name string, clean_name string")


def label_map(lines: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Every distinct raw label of the label columns with its cleaned form and line count."""
    stacked = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns
    ])).alias("kv")).select("kv.*").where(F.col("raw_value").isNotNull())
    counted = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.select("column_name", "raw_value", clean_label("raw_value").alias("clean_value"), "n_lines")


# ---------------------------------------------------------------- jobs


def clean_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names of the extract, lower-cased with spaces turned into underscores."""
    return header_names(read_table(spark, source_dir, EXTRACT_TABLE))


def clean_numeric_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales text of each line as a decimal, thousands commas removed; bad text fails the job."""
    lines = read_extract(spark, source_dir)
    return lines.select("line_no", F.col("sales").alias("sales_text"), parse_amount("sales").alias("sales"))


def clean_dates_multi_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and ship dates of each line parsed day-first in the three formats in use."""
    lines = read_extract(spark, source_dir)
    return lines.select("line_no", parse_day_first("order_date").alias("order_date"),
                        parse_day_first("ship_date").alias("ship_date"))


def parse_dates_single_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and ship dates read with the day-first slash format only; other forms become NULL."""
    lines = read_extract(spark, source_dir)
    return lines.select("line_no", parse_day_first("order_date", SLASH_ONLY).alias("order_date"),
                        parse_day_first("ship_date", SLASH_ONLY).alias("ship_date"))


def clean_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw label of the extract's label columns mapped to its cleaned form."""
    return label_map(read_extract(spark, source_dir))


def filter_required_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract lines whose order date and ship date both parse."""
    lines = read_extract(spark, source_dir)
    dated = lines.select("line_no", "order_id", parse_day_first("order_date").alias("order_date"),
                         parse_day_first("ship_date").alias("ship_date"))
    return dated.dropna(subset=["order_date", "ship_date"])


def sample_exact_holdout(spark: SparkSession, source_dir: str, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """line_no of a seeded sample of exactly round-half-even(fraction x lines) extract lines."""
    lines = read_extract(spark, source_dir).select("line_no")
    return exact_sample(lines, "line_no", fraction, seed)


def split_complement(spark: SparkSession, source_dir: str, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """line_no of every extract line outside the seeded sample, matched by line identity."""
    lines = read_extract(spark, source_dir).select("line_no")
    return complement(lines, exact_sample(lines, "line_no", fraction, seed), "line_no")


def split_extract(lines: DataFrame, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """The typed extract with ``split`` = 'holdout' on an exact seeded sample and 'main' elsewhere."""
    return split_flag(typed_lines(lines), "line_no", fraction, seed)


def write_split(split: DataFrame, target: str) -> dict[str, str]:
    """Write the main and held-out sets as two Parquet tables under ``target``; returns their paths."""
    paths = {"main": f"{target}/main", "holdout": f"{target}/holdout"}
    for name, path in paths.items():
        split.where(F.col("split") == name).write.mode("errorifexists").parquet(path)
    return paths


def preprocess_split_extract(spark: SparkSession, source_dir: str, target: str | None = None,
                             fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Clean the raw extract, split it 80/20 reproducibly, write both sets and return all lines.

    The two written tables are read back, so the result shows exactly what was stored.
    """
    out = target or new_work_dir(spark, "preprocess")
    paths = write_split(split_extract(read_extract(spark, source_dir), fraction, seed), out)
    return spark.read.parquet(paths["main"]).unionByName(spark.read.parquet(paths["holdout"]))


def lookup_country_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract line's country replaced by the id of the operational country of that exact name."""
    lines = read_extract(spark, source_dir)
    country = read_snapshot(spark, source_dir, ("country",))["country"]
    ids = country.groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("country_fk"))
    return lines.join(ids, lines["country"] == ids["_name"], "left").select("line_no", "country", "country_fk")


def lookup_customer_last_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract line's customer resolved by name alone; the highest id wins."""
    lines = read_extract(spark, source_dir)
    customer = read_snapshot(spark, source_dir, ("customer",))["customer"]
    by_name = customer.groupBy(F.col("name").alias("_name")).agg(
        F.max("id").alias("customer_fk"), F.count(F.lit(1)).alias("_n")
    )
    return lines.join(by_name, lines["customer_name"] == by_name["_name"], "left").select(
        "line_no", "customer_name", "customer_fk", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_candidates")
    )


def resolved_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract lines matched to operational orders and products by code; both must resolve."""
    lines = read_extract(spark, source_dir)
    t = read_snapshot(spark, source_dir, ("order", "product"))
    orders = t["order"].groupBy(F.col("order_id").alias("_order_code")).agg(F.min("id").alias("order_fk"))
    products = t["product"].groupBy(F.col("product_id").alias("_product_code")).agg(F.min("id").alias("product_fk"))
    return (
        lines.join(orders, lines["order_id"] == orders["_order_code"])
        .join(products, lines["product_id"] == products["_product_code"])
        .select("line_no", "order_fk", "product_fk")
    )
