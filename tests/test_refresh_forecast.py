"""Repeated loads of a versioned star, sales by valid version, and the sales forecast."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import duck, same_rows
from lodestar.plans import refresh
from lodestar.plans.forecast import forecast_category_sales, forecast_months, monthly_sales
from lodestar.plans.history import sales_by_valid_version, scd2_product_history
from lodestar.plans.star import build_dimensions, fact_lines
from lodestar.sources.tables import read_snapshot, read_table
from lodestar.sources.versions import read_version, versions


def tables_of(spark, target):
    return {name: sorted(map(str, table.collect())) for name, table in read_version(spark, target, versions(spark, target)[-1]).items()}


def test_second_load_keeps_history_and_survives_a_stop(spark, sf_small, monkeypatch):
    clean, stopped = (tempfile.mkdtemp(prefix="run-test-") for _ in range(2))
    report = {r.table_name: r for r in refresh.refresh_versioned_star(spark, sf_small, clean).collect()}
    first = read_version(spark, clean, versions(spark, clean)[0])
    last = tables_of(spark, clean)

    # Stop the second load after it has written everything but not yet published it.
    real, calls = refresh.publish, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        real(*args)

    monkeypatch.setattr(refresh, "publish", failing)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_versioned_star(spark, sf_small, stopped)
    assert len(versions(spark, stopped)) == 1
    for _ in range(2):
        again = refresh.refresh_versioned_star(spark, sf_small, stopped)
        assert {r.table_name: r for r in again.collect()} == report
        assert tables_of(spark, stopped) == last

    # Loaded facts stay, and exactly the pairs that only the second build has are added.
    assert set(map(str, first["fact_sales"].collect())) <= set(last["fact_sales"])
    tables = read_snapshot(spark, sf_small)
    later = tables | {n: read_table(spark, sf_small, f"src_{n}_later") for n in ("customer", "product")}
    pairs = [set(map(tuple, fact_lines(t["order_details"], t["order"], build_dimensions(t)).select("_detail_id", "order_tk").collect()))
             for t in (tables, later)]
    fact = report["fact_sales"]
    assert (fact.n_loaded, fact.n_added, fact.n_closed) == (len(pairs[0]), len(pairs[1] - pairs[0]), 0)
    for name in ("dim_customer", "dim_product"):
        assert report[name].n_closed > 0 and report[name].n_rows == report[name].n_loaded + report[name].n_added
    assert report["dim_order"].n_added == 0


SALES_BY_VALID_VERSION = """
SELECT v.product_id IS NOT NULL AS version_found, v.subcategory AS subcategory_then, n.subcategory AS subcategory_now,
       count(*) AS n_lines, sum(CAST(d.sales AS DOUBLE)) AS sales
FROM src_order_details d JOIN src_order o ON d.order_fk = o.id
LEFT JOIN history v ON CAST(v.product_id AS BIGINT) = d.product_fk AND v.date_from <= o.order_date AND (v.date_to IS NULL OR o.order_date < v.date_to)
LEFT JOIN history n ON CAST(n.product_id AS BIGINT) = d.product_fk AND n.date_to IS NULL
GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_meet_the_version_of_their_day(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    times = [dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2013, 7, 1, tzinfo=dt.timezone.utc)]
    history = scd2_product_history(spark, path, *times).toPandas()
    con = duck(path)
    con.register("history", history.assign(date_from=history.date_from.astype("datetime64[us]"), date_to=history.date_to.astype("datetime64[us]")))
    found = [tuple(r) for r in sales_by_valid_version(spark, path).collect()]
    assert same_rows(found, con.sql(SALES_BY_VALID_VERSION).fetchall()) is None
    assert sum(r[3] for r in found) == con.sql("SELECT count(*) FROM src_order_details WHERE order_fk IN (SELECT id FROM src_order)").fetchall()[0][0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_years_sales(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = forecast_category_sales(spark, path).collect()
    assert len(rows) == 24 * len({r.category for r in rows}) and all(r.forecast >= 0 for r in rows)
    known = [r for r in rows if r.actual is not None]
    months = sorted({r.month for r in known})
    assert len(known) == len(rows) / 2 and len(months) == 12
    sums = duck(path).sql("""SELECT p.subcategory_fk, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(d.sales) FROM src_order_details d
        JOIN src_order o ON d.order_fk = o.id LEFT JOIN src_product p ON p.id = d.product_fk GROUP BY ALL""").fetchall()
    assert math.isclose(sum(s for _, m, s in sums if m in months), sum(r.actual for r in known), rel_tol=1e-6)
    source = read_snapshot(spark, path)
    before = {(r.category, r.t): r.sales for r in monthly_sales(source).collect()}
    number = lambda r: r.month.year * 12 + r.month.month - 1
    naive = sum(abs(before.get((r.category, number(r) - 12), 0.0) - r.actual) for r in known)
    assert sum(abs(r.forecast - r.actual) for r in known) < naive


def test_forecast_follows_trend_and_season(spark):
    value = lambda t: (100 + 5 * t) * (1.5 if t % 12 == 11 else 0.9)
    rows = [("a", t, value(t)) for t in range(1, 49)] + [("new", 48, 7.0)]
    found = {(r.category, r.t): r for r in forecast_months(spark.createDataFrame(rows, "category string, t int, sales double")).collect()}
    assert all(abs(found["a", t].forecast - value(t)) < 0.12 * value(t) for t in range(37, 61))
    assert found["new", 40].forecast == 0 and found["new", 40].actual == 0 and found["a", 49].actual is None
    assert forecast_months(spark.createDataFrame(rows, "category string, t int, sales double").where(F.lit(False))).count() == 0
    single = forecast_months(spark.createDataFrame([(None, 5, 3.0)], "category string, t int, sales double")).collect()
    assert len(single) == 24 and all(r.forecast is not None for r in single)
