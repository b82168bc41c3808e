"""Relational database tables over JDBC: partitioned reads and batched appends."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """Where a database lives: JDBC URL plus driver properties (user, password, driver class)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def quoted(table: str, url: str = "") -> str:
    """A table name safe to use in SQL even when it is a reserved word such as ``order``.

    MySQL and MariaDB read double quotes as a string, so their names get backticks.
    """
    mark = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return table if table.startswith(mark) else f"{mark}{table}{mark}"


def read_jdbc(spark: SparkSession, conn: Connection, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a whole table; with a numeric partition column and bounds, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", quoted(table, conn.url))
    for key, value in conn.properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", str(partitions or 1))
        )
    return reader.load()


def write_jdbc(df: DataFrame, conn: Connection, table: str, mode: str = "append", batch: int = 1000,
               drop: tuple[str, ...] = ()) -> None:
    """Append (or write in ``mode``) rows to a table, committing at most ``batch`` rows at a time.

    Each task inserts its partition in batches of ``batch`` rows without a transaction
    around them, so each batch is committed by itself; ``drop`` removes
    columns the database fills itself, such as generated ids.
    """
    writer = df.drop(*drop).write.format("jdbc").mode(mode).option("url", conn.url).option(
        "dbtable", quoted(table, conn.url)
    ).option("batchsize", str(batch)).option("isolationLevel", "NONE")
    for key, value in conn.properties.items():
        writer = writer.option(key, value)
    writer.save()
