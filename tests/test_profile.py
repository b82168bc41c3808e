"""Profiles: distinct estimates stay within 5% of exact counts; roles and readiness on built rows."""

import os

import pytest

from lodestar.operators import profile


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "order_line_extract.parquet"))
    exact = dict(profile.distinct_counts(df).collect())
    est = dict(profile.approx_distinct_counts(df).collect())
    assert set(exact) == set(est)
    for column, n in exact.items():
        assert abs(est[column] - n) <= 0.05 * n, (column, n, est[column])


def test_estimate_ignores_missing_values_and_an_empty_column_is_zero(spark):
    df = spark.createDataFrame([(None, 1.0), (None, float("nan"))], "t string, x double")
    assert dict(profile.approx_distinct_counts(df).collect()) == {"t": 0.0, "x": 1.0}
    assert dict(profile.distinct_counts(df).collect()) == {"t": 0, "x": 1}


def test_roles_and_readiness_on_built_rows(spark):
    # Made-up columns: dates and amounts stored as text, a label, a number, an all-NULL text.
    rows = [("4/1/2011", "1,204.50", "Consumer", 3, None), ("2011-01-05", "67.5", "Corporate", 4, None),
            ("05-01-2011", "12", "Consumer", None, None), ("n.a.", "8", "Home Office", 5, None)]
    df = spark.createDataFrame(rows, "d string, amount string, segment string, qty bigint, empty string")
    roles = dict(profile.column_roles(df).collect())
    # 3 of 4 dates parse (75% < 90%), so d is not temporal; every amount reads as a number.
    assert roles == {"d": "qualitative", "amount": "quantitative", "segment": "qualitative", "qty": "quantitative",
                     "empty": "qualitative"}
    checks = {r.check: (r.observed, r.passed) for r in profile.readiness(df).collect()}
    assert checks["rows"] == (4.0, False)
    assert checks["columns"] == (5.0, False)
    assert checks["temporal"] == (0.0, False)
    assert checks["kinds"] == (2.0, True)
    assert checks["missing"][0] == pytest.approx(5 / 20)
