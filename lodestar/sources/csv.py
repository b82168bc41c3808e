"""Header CSV files that read back exactly what was written.

Quotes inside quoted fields are doubled, as common spreadsheet tools write
them, and edge white space is kept on write (Spark's CSV writer trims it by
default). NULL is written as an empty field and the empty string as ``""``, so
both survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines in a file at most. A file is read by one task, as its quoted fields may hold line breaks.
FILE_LINES = 200_000

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of header CSV files of ``FILE_LINES`` lines at most."""
    (
        df.write.mode(mode)
        .options(**_COMMON, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", maxRecordsPerFile=FILE_LINES)
        .csv(path)
    )


# Read marker for a quoted empty field, so it is not confused with an unquoted empty field (NULL).
_EMPTY_MARK = "\u0000empty\u0000"


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """A reader for such files; pass its text columns through :func:`csv_text`."""
    return spark.read.options(**_COMMON, multiLine="true", mode="FAILFAST", emptyValue=_EMPTY_MARK)


def csv_text(name: str) -> Column:
    """A text column as written, NULL and the empty string apart."""
    return F.when(F.col(f"`{name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{name}`"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV files; with ``schema`` the header must name the declared columns.

    Without a schema the types are inferred from the values, which costs an
    extra pass over the files; production reads should declare the schema.
    ``multiLine`` lets quoted fields hold line breaks; each file is then read by
    one task, which suits the short files of :func:`write_csv`. An unquoted
    empty field reads as NULL and a quoted one (``""``) as the empty string.
    """
    reader = csv_reader(spark)
    if schema is None:
        raw = reader.option("inferSchema", "true").csv(path)
        schema = raw.schema
    else:
        raw = reader.schema(schema).option("enforceSchema", "false").csv(path)
    return raw.select(*[
        csv_text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])
