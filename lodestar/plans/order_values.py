"""Low, typical and high order values of any period, answered from stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import new_work_dir
from lodestar.sources.tables import read_snapshot

#: Size of a day's sketch. Ranks are off by about 0.3% of the orders; up to so many orders are kept exactly.
SKETCH_SIZE = 1000
PERIODS, PERCENTS = (7, 28, 365), (10, 50, 90)


def daily_summaries(order: DataFrame, details: DataFrame) -> DataFrame:
    """One row per order date: ``n_orders`` and a mergeable sketch of the orders' summed sales.

    Orders without lines are left out. A sketch has at most some ten kilobytes, however many orders it sums up.
    """
    values = details.groupBy("order_fk").agg(F.sum(F.col("sales").cast("double")).alias("value"))
    dated = order.select("order_date", F.col("id").alias("order_fk")).join(values, "order_fk")
    return dated.groupBy("order_date").agg(
        F.count("*").alias("n_orders"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("summary"))


def values_of_periods(daily: DataFrame, periods: Sequence[int] = PERIODS, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """For the periods of so many days that end on each date of ``daily``: the value that each percentage of orders doesn't exceed.

    A day goes to every period that it belongs to, so the work follows the number of
    days and the periods' lengths, not the number of orders.
    """
    ends = daily.select(F.col("order_date").alias("end_date"))
    spans = daily.select("*", F.explode(F.array(*map(F.lit, periods))).alias("days"))
    spans = spans.select("*", F.explode(F.expr("sequence(0, days - 1)")).alias("later"))
    spans = spans.withColumn("end_date", F.date_add("order_date", F.col("later"))).join(ends, "end_date", "left_semi")
    merged = spans.groupBy("end_date", "days").agg(
        F.sum("n_orders").alias("n_orders"), F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("summary"))
    answers = [F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_double("summary", F.lit(p / 100)).alias("order_value")) for p in percents]
    return merged.select("end_date", "days", "n_orders", F.inline(F.array(*answers))).select("end_date", "days", "percent", "n_orders", "order_value")


def trailing_order_values(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Order values over the last week, four weeks and year at every order date; writes the daily summaries to ``target``."""
    t = read_snapshot(spark, source_dir, ("order", "order_details"))
    path = target or new_work_dir(spark, "daily-order-values")
    daily_summaries(t["order"], t["order_details"]).write.parquet(path)
    return values_of_periods(spark.read.parquet(path))
