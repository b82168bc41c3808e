"""Holiday rules and dashboard measures: known dates, calendar membership and totals that add up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lodestar.plans.holidays import country_holidays, easter_sunday, holiday_dates, nth_weekday
from lodestar.plans.rollups import dashboard_measures
from lodestar.plans.star import calendar
from lodestar.sources.tables import read_snapshot


def test_easter_and_weekday_rules(spark):
    years = spark.createDataFrame([(y,) for y in (2011, 2012, 2013, 2014, 2019, 2024)], "y int")
    easter = {r[0]: r[1] for r in years.select("y", easter_sunday(F.col("y"))).collect()}
    d = dt.date
    assert easter == {2011: d(2011, 4, 24), 2012: d(2012, 4, 8), 2013: d(2013, 3, 31), 2014: d(2014, 4, 20),
                      2019: d(2019, 4, 21), 2024: d(2024, 3, 31)}
    row = years.where("y = 2013").select(
        nth_weekday(F.col("y"), F.lit(11), F.lit(5), F.lit(4)).alias("thanksgiving"),
        nth_weekday(F.col("y"), F.lit(5), F.lit(2), F.lit(-1)).alias("memorial"),
        nth_weekday(F.col("y"), F.lit(9), F.lit(2), F.lit(1)).alias("labor"),
    ).first()
    assert tuple(row) == (d(2013, 11, 28), d(2013, 5, 27), d(2013, 9, 2))


def test_rules_expand_to_real_dates(spark):
    dates = holiday_dates(spark, 2011, 2014)
    assert dates.where(F.col("date_value").isNull()).count() == 0
    assert dates.where(F.year("date_value") < 2011).count() == 0


def test_holidays_lie_in_the_calendar_once_per_country(spark, data_root):
    t = read_snapshot(spark, os.path.join(data_root, "sf0.01"), ("order", "country"))
    marked = country_holidays(t["order"], t["country"])
    cal = calendar(t["order"])
    assert marked.join(cal, ["date_tk", "date_value"], "left_anti").count() == 0
    assert marked.groupBy("date_value", "country_id").count().where("count > 1").count() == 0
    christmas = marked.where((F.month("date_value") == 12) & (F.dayofmonth("date_value") == 25))
    assert christmas.where(F.col("country") == "Germany").count() == 4


def test_dashboard_totals_add_up(spark, data_root):
    t = read_snapshot(spark, os.path.join(data_root, "sf0.01"), ("order", "order_details", "customer", "product"))
    tiles = dashboard_measures(t["order"], t["order_details"], t["customer"], t["product"])
    d, o, p = t["order_details"], t["order"], t["product"]
    lines = d.join(o, d["order_fk"] == o["id"], "left_semi").join(p, d["product_fk"] == p["id"], "left_semi")
    expected = lines.agg(F.count(F.lit(1)), F.sum(F.col("sales").cast("double"))).first()
    got = tiles.agg(F.sum("n_lines"), F.sum("sales")).first()
    assert got[0] == expected[0]
    assert abs(got[1] - expected[1]) < 1e-6 * abs(expected[1])
    december = tiles.where(F.col("month") == 12).select("year", "segment", "sales_ytd").collect()
    yearly = {(r.year, r.segment): r.s for r in tiles.groupBy("year", "segment").agg(F.sum("sales").alias("s")).collect()}
    for r in december:
        assert abs(r.sales_ytd - yearly[(r.year, r.segment)]) < 1e-6 * max(1.0, abs(r.sales_ytd))
