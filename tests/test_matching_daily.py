"""Misspelt names against a comparison of all pairs, and daily sales from files in any order."""

import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import duck, same_rows
from lodestar.operators.matching import within_edits
from lodestar.plans.extract import typed_lines
from lodestar.plans.insights import match_misspelt_customers
from lodestar.plans.star import merged_customers
from lodestar.sources.tables import read_extract, read_snapshot
from lodestar.streaming import daily


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(rows, most):
    return {(a[0], b[0], distance(a[1], b[1])) for a in rows for b in rows
            if a[0] < b[0] and a[2] == b[2] and None not in (a[1], b[1]) and distance(a[1], b[1]) <= most}


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_no_pair_of_close_texts_is_missed(spark, most):
    draw = random.Random(most)
    texts = [None, "", "a", "ab", "é", "👩a"] + ["".join(draw.choices("abé", k=draw.randint(0, 9))) for _ in range(150)]
    rows = [(i, t, draw.choice([None, "x"])) for i, t in enumerate(texts)]
    found = within_edits(spark.createDataFrame(rows, "n int, name string, place string"), "n", "name", ["place"], most)
    assert sorted((r.a, r.b, r.edits) for r in found.collect()) == sorted(all_pairs(rows, most))


def test_misspelt_customers(spark, sf_small):
    t = read_snapshot(spark, sf_small, ("customer", "country"))
    rows = [(r.customer_id, r.customer_name.lower(), (r.state, r.country)) for r in merged_customers(t["customer"], t["country"]).collect()]
    found = match_misspelt_customers(spark, sf_small).collect()
    assert sorted((r.customer_id, r.match_id, r.edits) for r in found) == sorted(all_pairs(rows, 2))


DAILY_SALES = """
SELECT order_date, country, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, sum(sales) AS sales, sum(profit) AS profit
FROM lines GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_sales_from_files_in_any_order_and_after_a_stop(spark, data_root, folder, monkeypatch):
    source = os.path.join(data_root, folder)
    lines = read_extract(spark, source)
    con = duck(source)
    con.register("lines", typed_lines(lines).select("order_date", "country", "order_id", "sales", "profit").toArrow())
    expected = con.sql(DAILY_SALES).fetchall()
    assert same_rows([tuple(r) for r in daily.stream_daily_sales(spark, source).collect()], expected) is None

    root = tempfile.mkdtemp(prefix="run-test-")
    incoming, target = f"{root}/incoming", f"{root}/target"
    os.makedirs(incoming)
    lines.repartition(5).write.parquet(f"{root}/files")
    files = sorted(f for f in os.listdir(f"{root}/files") if f.endswith(".parquet"))
    for name in files[3:]:
        shutil.copy(f"{root}/files/{name}", incoming)
    daily.update_daily_sales(spark, incoming, target, files_per_batch=1)
    for name in files[:3]:
        shutil.copy(f"{root}/files/{name}", incoming)

    # Stop in the second of three batches, after it has written its lines but not its days.
    real = daily._correct_days

    def failing(target):
        def run(batch, number):
            real(target)(batch, number)
            if number == 3:
                shutil.rmtree(f"{target}/days/batch={number}")
                raise RuntimeError("stopped by the test")
        return run

    monkeypatch.setattr(daily, "_correct_days", failing)
    with pytest.raises(Exception, match="stopped by the test"):
        daily.update_daily_sales(spark, incoming, target, files_per_batch=1)
    monkeypatch.setattr(daily, "_correct_days", real)
    found = daily.update_daily_sales(spark, incoming, target, files_per_batch=1)
    assert same_rows([tuple(r) for r in found.collect()], expected) is None
    late = daily.late_lines(spark, target).agg(F.sum("n_late")).first()[0]
    assert 0 < late < lines.count()
