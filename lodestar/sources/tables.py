"""Reading the order-line extract and the operational snapshot from a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared layout of the raw order-line extract: position of the line in the
# export, then the 21 business columns. Dates and sales stay text until cleaned.
EXTRACT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in (
        "order_id", "order_date", "ship_date", "ship_mode", "customer_name", "segment", "state",
        "country", "market", "region", "product_id", "category", "sub_category", "product_name",
        "sales")]
    + [T.StructField("quantity", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ("discount", "profit", "shipping_cost")]
    + [T.StructField("order_priority", T.StringType()), T.StructField("year", T.LongType())]
)

#: Columns that every line of the extract fills.
EXTRACT_FILLED = ("line_no", "order_id", "sales", "quantity", "discount", "profit", "shipping_cost", "year")

EXTRACT_TABLE = "order_line_extract"

# Model name of each operational table and the name it is stored under.
SNAPSHOT_TABLES: dict[str, str] = {
    "country": "src_country",
    "customer": "src_customer",
    "ship_mode": "src_ship_mode",
    "order_priority": "src_order_priority",
    "category": "src_category",
    "subcategory": "src_subcategory",
    "product": "src_product",
    "order": "src_order",
    "order_details": "src_order_details",
}


def table_path(source_dir: str, stored_name: str) -> str:
    return f"{source_dir.rstrip('/')}/{stored_name}.parquet"


def read_table(spark: SparkSession, source_dir: str, stored_name: str) -> DataFrame:
    """Read one stored Parquet table of a source folder."""
    return spark.read.parquet(table_path(source_dir, stored_name))


def validate_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail, naming the column, when a declared column is missing or has another type."""
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise ValueError(f"{what}: declared column {field.name!r} is missing")
        if by_name[field.name] != field.dataType:
            raise ValueError(
                f"{what}: column {field.name!r} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


#: What a text column holds for the lines of a file that lacks it.
_ABSENT = "column absent from file 6f1d1c0e-2f0b-4c57-9a0e-3f6f0c9b7a52"


def marking_absent_columns(schema: T.StructType) -> T.StructType:
    """The schema with a default for text columns, which Parquet readers give to files without the column.

    Without it, such files read as NULLs and can't be told from files whose column is empty.
    """
    default = {"CURRENT_DEFAULT": f"'{_ABSENT}'", "EXISTS_DEFAULT": f"'{_ABSENT}'"}
    return T.StructType([
        T.StructField(f.name, f.dataType, True, default) if isinstance(f.dataType, T.StringType) else f for f in schema.fields
    ])


def with_filled_columns(extract: DataFrame) -> DataFrame:
    """Extract lines that fail, naming column and file, when a file lacks a column or one that every line fills is NULL.

    The extract must be read with :func:`marking_absent_columns`. The check is part
    of each value, so it needs no pass of its own and holds for streams too.
    """
    def checked(field: T.StructField) -> Column:
        name, value = field.name, F.col(field.name)
        absent = value == _ABSENT if isinstance(field.dataType, T.StringType) else F.lit(False)
        bad = absent | value.isNull() if name in EXTRACT_FILLED else F.coalesce(absent, F.lit(False))
        problem = F.concat(F.lit(f"extract column {name!r} is missing or NULL in "), F.input_file_name())
        return F.when(bad, F.raise_error(problem)).otherwise(value).alias(name)

    return extract.select(*map(checked, extract.schema.fields))


def read_extract_at(spark: SparkSession, path: str, schema: T.StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Read extract files with the declared schema, after checking the schema of one of them.

    The file schema comes from Parquet metadata only; no value is read or
    inferred before the check passes.
    """
    validate_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_whole_extract_at(spark: SparkSession, path: str, schema: T.StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Read extract files with the declared schema, checking every single file.

    A distributed pass over the files' metadata finds columns of another type, and a
    column that only some files lack fails when their lines are read.
    """
    validate_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, schema, path)
    return with_filled_columns(spark.read.schema(marking_absent_columns(schema)).parquet(path))


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line extract of a source folder, with its declared schema."""
    return read_extract_at(spark, table_path(source_dir, EXTRACT_TABLE))


def with_plain_dates(order: DataFrame) -> DataFrame:
    """Order headers with their dates as DATE, also where a database delivers text or timestamps.

    The day is the one written there; a timestamp's day is that of the session's time zone.
    """
    other = [c for c in ("order_date", "ship_date") if order.schema[c].dataType != T.DateType()]
    return order.withColumns({c: F.col(c).cast("date") for c in other}) if other else order


def read_snapshot(spark: SparkSession, source_dir: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The operational tables of a source folder, keyed by model name (``order``, ...)."""
    wanted = names or tuple(SNAPSHOT_TABLES)
    tables = {name: read_table(spark, source_dir, SNAPSHOT_TABLES[name]) for name in wanted}
    return {name: with_plain_dates(table) if name == "order" else table for name, table in tables.items()}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its model name.

    ``order`` is a reserved word, so SQL over the bundle must quote it: ``SELECT * FROM `order```.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
