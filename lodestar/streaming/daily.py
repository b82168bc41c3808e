"""Daily sales per country, kept up to date while extract files arrive in any order.

Each batch of files leaves its lines summed per day, country and order. The days it
touches are then summed anew over all batches and written as the batch's corrections; a
day's newest row is its current state. Both are written to folders named after the batch,
so a batch that was stopped and runs again replaces its own rows and counts once. No
time limit closes a day: lines count on their day however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.extract import typed_lines
from lodestar.session import new_work_dir
from lodestar.sources.tables import EXTRACT_SCHEMA, EXTRACT_TABLE, marking_absent_columns, with_filled_columns

_KEYS = ("order_date", "country")
_PARTS = "order_date date, country string, order_id string, n_lines bigint, sales decimal(28,4), profit decimal(28,4), batch bigint"
_DAYS = "order_date date, country string, n_lines bigint, n_orders bigint, sales decimal(28,4), profit decimal(28,4), batch bigint"


def _summed(frame: DataFrame, keys: tuple[str, ...], lines: Column, *others: Column) -> DataFrame:
    money = [F.sum(c).cast("decimal(28,4)").alias(c) for c in ("sales", "profit")]
    return frame.groupBy(*keys).agg(lines.alias("n_lines"), *others, *money)


def _correct_days(target: str):
    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        part = _summed(batch, (*_KEYS, "order_id"), F.count(F.lit(1)))
        part.write.mode("overwrite").parquet(f"{target}/orders/batch={number}")
        orders = spark.read.schema(_PARTS).parquet(f"{target}/orders")
        touched = orders.where(F.col("batch") == number).select(F.col("order_date").alias("day")).distinct()
        affected = orders.join(touched, F.col("order_date").eqNullSafe(F.col("day")), "left_semi")
        # Lines of one order may come in different batches; it counts once.
        whole = _summed(affected, (*_KEYS, "order_id"), F.sum("n_lines"))
        days = _summed(whole, _KEYS, F.sum("n_lines"), F.count("order_id").alias("n_orders"))
        days.write.mode("overwrite").parquet(f"{target}/days/batch={number}")

    return run


def update_daily_sales(spark: SparkSession, source: str, target: str, files_per_batch: int = 100) -> DataFrame:
    """Take in every file of ``source`` that ``target`` has not seen yet and return the daily sales.

    source: a folder or glob of extract files. Running it again with the same target
    goes on where it stopped.
    """
    stream = spark.readStream.schema(marking_absent_columns(EXTRACT_SCHEMA)).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        typed_lines(with_filled_columns(stream)).writeStream.foreachBatch(_correct_days(target))
        .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return daily_sales(spark, target)


def daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """The current state of every day and country."""
    values = ("n_lines", "n_orders", "sales", "profit")
    days = spark.read.schema(_DAYS).parquet(f"{target}/days")
    return days.groupBy(*_KEYS).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*_KEYS, *[f"last.{v}" for v in values])


def late_lines(spark: SparkSession, target: str) -> DataFrame:
    """Per day, how many lines arrived after the day was first written (order_date, n_late)."""
    orders = spark.read.schema(_PARTS).parquet(f"{target}/orders")
    batches = orders.groupBy("order_date", "batch").agg(F.sum("n_lines").alias("n"))
    return batches.groupBy("order_date").agg((F.sum("n") - F.min_by("n", "batch")).alias("n_late")).where("n_late > 0")


def stream_daily_sales(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Daily sales per country from the extract files of a source folder, read as a stream."""
    # The streaming source needs a folder or a glob, not a bare file path.
    source = f"{source_dir.rstrip('/')}/{{{EXTRACT_TABLE}.parquet}}"
    return update_daily_sales(spark, source, target or new_work_dir(spark, "daily-sales"))
