"""Plan shape: no Python UDFs, no single-partition exchange for data that grows, filters reach the scan."""

import pytest

from lodestar.operators.checks import dangling_references
from lodestar.plans import extract, quality, reports, star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(text):
    """The plan lines that feed a single-partition exchange."""
    lines = text.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange SinglePartition" in line]


def only_global_aggregates(text):
    """True when every single-partition exchange moves partial results of a global aggregate."""
    return all("HashAggregate(keys=[]" in feed for feed in single_partition_inputs(text))


@pytest.mark.parametrize("job", [reports.report_top_product, reports.top_products_per_category,
                                 reports.report_latest_orders, star.fact_sales, star.dim_customer,
                                 quality.audit_join_funnel, quality.natural_key_conflicts,
                                 extract.clean_labels, extract.lookup_customer_last_wins])
def test_no_python_and_no_single_partition(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)
    if job is not reports.report_latest_orders:
        assert only_global_aggregates(text), single_partition_inputs(text)


def test_projection_and_filters_reach_the_scan(spark, sf_small):
    df = reports.report_top_product(spark, sf_small)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<order_fk:bigint,product_fk:bigint,profit:float>" in text or \
        "order_fk:bigint,product_fk:bigint,profit:float" in text
    assert "IsNotNull(order_fk)" in text


def test_top_ten_per_category_limits_before_the_shuffle(spark, sf_small):
    text = plan(reports.top_products_per_category(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_references_are_checked_in_one_scan_of_the_child(spark, sf_small):
    details, order = (spark.read.parquet(f"{sf_small}/src_{name}.parquet") for name in ("order_details", "order"))
    text = plan(dangling_references(details, "order_details", "order_fk", order, "id"))
    text = text.split("== Initial Plan ==")[-1]
    assert text.count("order_details.parquet") == 1
