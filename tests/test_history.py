"""Type-2 history: changed members close and reopen, new members open, unchanged rows stay."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lodestar.plans.history import customer_history, product_history, scd2_customer_history, scd2_product_history
from lodestar.plans.star import customer_dimension, product_dimension

T1 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)


def test_product_history(spark):
    # Made-up product tables: one renamed product, one moved to another sub-category, one new product.
    category = spark.createDataFrame([(1, "Office"), (2, "Tech")], "id bigint, name string")
    subcategory = spark.createDataFrame([(1, "Paper", 1), (2, "Phones", 2)], "id bigint, name string, category_fk bigint")
    before = spark.createDataFrame([(1, "P-1", "tape", 1), (2, "P-2", "phone", 2), (3, "P-3", "clip", 1)],
                                   "id bigint, product_id string, name string, subcategory_fk bigint")
    after = spark.createDataFrame([(1, "P-1", "blue tape", 1), (2, "P-2", "phone", 1), (3, "P-3", "clip", 1),
                                   (4, "P-4", "pen", None)],
                                  "id bigint, product_id string, name string, subcategory_fk bigint")
    current = product_dimension(before, subcategory, category, T1)
    history = product_history(current, after, subcategory, category, T2)
    rows = {(r.product_id, r.version): r for r in history.collect()}
    assert set(rows) == {("1", 1), ("1", 2), ("2", 1), ("2", 2), ("3", 1), ("4", 1)}
    assert rows[("1", 1)].date_to is not None and rows[("1", 2)].product_name == "Blue Tape"
    assert rows[("2", 2)].category == "Office" and rows[("2", 2)].date_to is None
    assert rows[("3", 1)].date_to is None and rows[("3", 1)].product_tk == 3
    assert rows[("4", 1)].subcategory is None
    keys = sorted(r.product_tk for r in rows.values())
    assert keys == [1, 2, 3, 4, 5, 6]
    assert history.where(F.col("date_to").isNull()).groupBy("product_id").count().where("count > 1").count() == 0


def test_merging_the_same_snapshot_changes_nothing(spark):
    category = spark.createDataFrame([(1, "Office")], "id bigint, name string")
    subcategory = spark.createDataFrame([(1, "Paper", 1)], "id bigint, name string, category_fk bigint")
    products = spark.createDataFrame([(1, "P-1", "tape", 1), (2, "P-2", "clip", 1)],
                                     "id bigint, product_id string, name string, subcategory_fk bigint")
    current = product_dimension(products, subcategory, category, T1)
    again = product_history(current, products, subcategory, category, T2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current.collect()))


def test_customer_who_becomes_another_is_closed_and_may_return(spark):
    # Made-up customers: the second moves to where the first, of the same name, lives, and back again.
    country = spark.createDataFrame([(1, "Spain", "South", "EU")], "id bigint, name string, region string, market string")

    def customers(state):
        return spark.createDataFrame([(3, "Ana Gil", "Consumer", "Madrid", 1), (5, "Ana Gil", "Consumer", state, 1)],
                                     "id bigint, name string, segment string, state string, country_fk bigint")

    current = customer_dimension(customers("Galicia"), country, T1)
    merged = customer_history(current, customers("Madrid"), country, T2)
    assert {(r.customer_id, r.version, r.date_to is None) for r in merged.collect()} == {(3, 1, True), (5, 1, False)}
    back = customer_history(merged, customers("Galicia"), country, T2 + dt.timedelta(days=30))
    found = {(r.customer_id, r.version, r.date_to is None, r.customer_tk) for r in back.collect()}
    assert {f[:3] for f in found} == {(3, 1, True), (5, 1, False), (5, 2, True)}
    assert sorted(f[3] for f in found) == [1, 2, 3]


def test_history_of_the_later_snapshot(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for history, key, table in ((scd2_customer_history, "customer_id", None), (scd2_product_history, "product_id", "product")):
        rows = history(spark, folder).collect()
        still_open = [r[key] for r in rows if r.date_to is None]
        assert len(still_open) == len(set(still_open)) < len(rows)
        assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
        if table:
            later = spark.read.parquet(f"{folder}/src_{table}_later.parquet")
            assert set(still_open) == {str(r.id) for r in later.select("id").collect()}
