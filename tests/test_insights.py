"""Delivery times, customer scores, baskets and customer matching on small tables with known answers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lodestar.plans import insights
from lodestar.plans.normalize import normalise
from lodestar.plans.star import build_star
from lodestar.sources.tables import read_extract, with_plain_dates


def test_shipping_days_count_every_header(spark):
    day = dt.date(2013, 5, 1)
    late = [0, 2, 3, 7, -1]
    rows = [(i, day, day + dt.timedelta(days=n), 1 if i % 2 else 2, 5) for i, n in enumerate(late)] + [(9, day, day, 77, None)]
    order = spark.createDataFrame(rows, "id long, order_date date, ship_date date, ship_mode_fk long, order_priority_fk long")
    modes = spark.createDataFrame([(1, "same day"), (2, " SAME DAY")], "id long, name string")
    priorities = spark.createDataFrame([(5, "high")], "id long, name string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in insights.shipping_days(order, modes, priorities).collect()}
    assert found == {("Same Day", "High"): (5, 1, 3.0, 2.5, 7), (None, None): (1, 0, 0.0, 0.0, 0)}


def test_scores_count_strictly_lower_values(spark):
    values = [3, 3, 3, 1, 8, 9, 9, 2, 0, 5, 5]
    rows = spark.createDataFrame(list(enumerate(values)), "k long, v long")
    for row in insights.score_by_rank(rows, "k", {"up": F.col("v"), "down": -F.col("v")}).collect():
        assert row.up == 1 + 5 * sum(v < row.v for v in values) // len(values)
        assert row.down == 1 + 5 * sum(v > row.v for v in values) // len(values)
    assert insights.score_by_rank(rows.where("false"), "k", {"up": F.col("v")}).collect() == []


def test_associations_follow_from_baskets(spark):
    lines = [(1, 10), (1, 10), (1, 20), (2, 20), (2, 10), (3, 10), (4, 30), (4, 20), (5, None), (None, 10)]
    details = spark.createDataFrame(lines, "order_fk long, product_fk long")
    found = {tuple(r) for r in insights.product_associations(details).collect()}
    lift = 2 * 4 / (3 * 3)
    assert found == {(10, 20, 2, 0.5, 2 / 3, lift), (20, 10, 2, 0.5, 2 / 3, lift)}


def test_matching_by_name_equals_the_built_star(spark, sf_small):
    lines = read_extract(spark, sf_small)
    found = {(r[0], r[1]): r for r in insights.customer_matching(lines).collect()}
    assert len(found) == 4
    assert len({r.n_lines + r.n_lost for r in found.values()}) == 1
    assert all(found["full", remap].n_misplaced == 0 for remap in (False, True))
    tables = normalise(lines)
    for remap in (False, True):
        fact = build_star(tables, remap_merged=remap)["fact_sales"]
        n, sales = fact.agg(F.count("*"), F.sum(F.col("sales").cast("double"))).first()
        assert found["name", remap].n_lines == n
        assert abs(found["name", remap].sales - sales) < 1e-6 * sales


def test_dates_delivered_as_text_or_timestamps_become_days(spark, data_root):
    order = spark.read.parquet(os.path.join(data_root, "sf0.001", "src_order.parquet"))
    text = F.date_format("order_date", "yyyy-MM-dd")
    delivered = order.withColumns({
        "order_date": F.when(F.col("id") % 2 == 0, text).otherwise(F.concat(text, F.lit(" 23:59:59"))),
        "ship_date": F.to_timestamp(F.concat(F.date_format("ship_date", "yyyy-MM-dd"), F.lit(" 23:59:59"))),
    })
    assert with_plain_dates(delivered).exceptAll(order).isEmpty()
