"""Forecast monthly sales from the trend and the season of earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import clean_label
from lodestar.plans.star import product_hierarchy
from lodestar.sources.tables import read_snapshot

#: Months that trend and season are learnt from, and months forecast ahead.
LEARNT, AHEAD = 36, 12


def monthly_sales(tables: dict[str, DataFrame]) -> DataFrame:
    """Summed sales per cleaned category and month; months are counted from year 0.

    Lines are summed per product before they meet the product table.
    """
    dated = tables["order_details"].join(
        tables["order"].select(F.col("id").alias("order_fk"), (F.year("order_date") * 12 + F.month("order_date") - 1).alias("t")), "order_fk")
    totals = dated.groupBy("product_fk", "t").agg(F.sum(F.col("sales").cast("double")).alias("sales"))
    named = product_hierarchy(tables["product"], tables["subcategory"], tables["category"])
    named = named.select(F.col("product_pk").alias("product_fk"), clean_label("category").alias("category"))
    return totals.join(named, "product_fk", "left").groupBy("category", "t").agg(F.sum("sales").alias("sales"))


def forecast_months(monthly: DataFrame) -> DataFrame:
    """Forecast ``sales`` of every category for the last year of the data and for the year after it.

    monthly: category, month number ``t`` and ``sales``; absent months count as 0. The
    forecast of the last year rests on the months before it only. A category's
    straight trend over the last three years is multiplied by a factor for the
    calendar month, common to all categories. The factor counts as far as the years
    agree on it: where they differ as much within a month as between months, there is
    no season and the factor is 1. Returns category, t, actual (NULL for the year
    to come) and forecast, which is never below 0.
    """
    span = monthly.agg(F.min("t").alias("first"), F.max("t").alias("last"))
    categories = monthly.select("category").distinct()
    # Each category has the same months twice, to learn for the last year and for the next one.
    cuts = span.where("last is not null").select("first", "last", F.explode(F.array(F.col("last") - AHEAD, "last")).alias("cut"))
    months = cuts.withColumn("t", F.explode(F.sequence(F.col("cut") - LEARNT + 1, F.col("cut") + AHEAD)))
    grid = categories.crossJoin(F.broadcast(months))  # A few categories by 96 months.
    sales = monthly.withColumnsRenamed({"category": "of", "t": "at"})
    filled = grid.join(sales, F.col("category").eqNullSafe(F.col("of")) & (F.col("t") == F.col("at")), "left")
    filled = filled.select("category", "cut", "last", "t", F.coalesce("sales", F.lit(0.0)).alias("sales"), (F.col("t") >= F.col("first")).alias("known"))

    learnt = filled.where("known and t <= cut")
    trend = learnt.groupBy("category", "cut").agg(
        F.coalesce(F.regr_slope("sales", "t"), F.lit(0.0)).alias("slope"), F.avg("t").alias("middle"), F.avg("sales").alias("level"))
    trend = trend.withColumnsRenamed({"category": "of", "cut": "until"})
    fit = F.greatest(F.col("level") + F.col("slope") * (F.col("t") - F.col("middle")), F.lit(0.0))
    fitted = filled.join(trend, F.col("category").eqNullSafe(F.col("of")) & (F.col("cut") == F.col("until")), "left")
    fitted = fitted.withColumn("fit", F.coalesce(fit, F.lit(0.0)))

    ratios = fitted.where("known and t <= cut").groupBy("cut", "t").agg((F.sum("sales") / F.nullif(F.sum("fit"), F.lit(0.0))).alias("ratio"))
    season = ratios.groupBy("cut", (F.col("t") % 12).alias("month")).agg(
        F.avg("ratio").alias("factor"), F.var_samp("ratio").alias("spread"), F.count("ratio").alias("years"))
    noise = F.coalesce(F.avg(F.col("spread") / F.col("years")), F.lit(float("inf")))
    trust = F.coalesce(1 - noise / F.nullif(F.var_samp("factor"), F.lit(0.0)), F.lit(0.0))
    trust = season.groupBy("cut").agg(F.greatest(trust, F.lit(0.0)).alias("trust"))
    season = season.join(trust, "cut").select(F.col("cut").alias("until"), "month", (1 + F.col("trust") * (F.col("factor") - 1)).alias("factor"))

    wanted = fitted.where("t > cut").drop("until")
    wanted = wanted.join(season, (F.col("cut") == F.col("until")) & (F.col("t") % 12 == F.col("month")), "left")
    return wanted.select(
        "category", "t", F.when(F.col("t") <= F.col("last"), F.col("sales")).alias("actual"),
        (F.col("fit") * F.greatest(F.coalesce("factor", F.lit(1.0)), F.lit(0.0))).alias("forecast"),
    )


def forecast_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of each category a year ahead, and what the last year's forecast would have been."""
    tables = read_snapshot(spark, source_dir, ("order", "order_details", "product", "subcategory", "category"))
    month = F.make_date(F.floor(F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1))
    return forecast_months(monthly_sales(tables)).select("category", month.alias("month"), "actual", "forecast")
