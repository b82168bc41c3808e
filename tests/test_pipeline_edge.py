"""Normalisation and star building on a ten-line extract that exercises the tricky rules.

The lines are made up for the test. They cover: conflicting order headers (the
first line wins), a bad date on an order's first line (the whole order goes),
a second date format, a ship date before the order date, two customer records
that clean to one name (one sale is lost in the fact), exact duplicate lines
(both stay), a leap day and label variants.
"""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from lodestar.plans.normalize import normalise, rejected_lines
from lodestar.plans.increment import missing_days
from lodestar.plans.star import calendar_between
from lodestar.sources.jdbc import quoted
from lodestar.plans.quality import join_funnel, reconcile_layers
from lodestar.plans.reports import top_products
from lodestar.plans.star import build_star
from lodestar.sources.tables import EXTRACT_SCHEMA

LOAD_TS = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# Invented order lines: line_no, order_id, order_date, ship_date, ship_mode, customer_name, segment, state,
# country, market, region, product_id, category, sub_category, product_name, sales, quantity, discount,
# profit, shipping_cost, order_priority, year.
LINES = [
    (1, "A-1", "1/2/2011", "5/2/2011", "Standard Class", "Ana Kos", "Consumer", "Texas", "United States", "US",
     "Central", "P-1", "Office", "Paper", 'Tape 1", Blue', "1,200", 2, 0.0, 100.0, 10.0, "High", 2011),
    (2, "A-1", "2/2/2011", "6/2/2011", "First Class", "Ana Kos", "Consumer", "Texas", "United States", "US",
     "Central", "P-2", "Tech", "Phones", "USB phone", "80", 1, 0.5, -20.0, 4.0, "High", 2011),
    (3, "A-2", "3/2/2011", "4/2/2011", "Standard Class", "Ana Kos", "Consumer", "Ohio", "United States", "US",
     "East", "P-1", "Office", "Paper", "Tape renamed", "60", 1, 0.1, 50.0, 2.0, "Low", 2011),
    (4, "A-3", "31/2/2011", "9/2/2011", "Standard Class", "Bo Li", "Corporate", "Wien", "Austria", "EU",
     "Central", "P-3", "Tech", "Copiers", "Copier", "2,000", 1, 0.0, 999.0, 30.0, "Low", 2011),
    (5, "A-3", "7/2/2011", "9/2/2011", "Standard Class", "Bo Li", "Corporate", "Wien", "Austria", "EU",
     "Central", "P-2", "Tech", "Phones", "USB phone", "90", 1, 0.0, 7.0, 3.0, "Low", 2011),
    (6, "A-4", "13-02-2011", "15-02-2011", "First Class", "Bo Li", "Corporate", "Wien", "Austria", "EU",
     "Central", "P-2", "Tech", "Phones", "USB phone", "70", 1, 0.0, 11.0, 3.0, "High", 2011),
    (7, "A-5", "8/2/2011", "30/1/2011", "Standard Class", "cy o'NEIL", "Corporate", "Wien", "Austria", "EU",
     "Central", "P-2", "Tech", "Phones", "USB phone", "40", 1, 0.0, 5.0, 1.0, "Low", 2011),
    (8, "A-6", "9/2/2011", "10/2/2011", "Standard Class", " Cy O'Neil ", "Consumer", "Wien", "Austria", "EU",
     "Central", "P-2", "Tech", "Phones", "USB phone", "30", 1, 0.0, 3.0, 1.0, "Low", 2011),
    (9, "A-2", "3/2/2011", "4/2/2011", "Standard Class", "Ana Kos", "Consumer", "Ohio", "United States", "US",
     "East", "P-1", "Office", "Paper", "Tape renamed", "60", 1, 0.1, 50.0, 2.0, "Low", 2011),
    (10, "A-7", "28/2/2012", "1/3/2012", " Standard Class", "Di Wu", "Consumer", "Budapest", "Hungary", "EMEA",
     "EMEA", "P-2", "Tech", "Phones", "USB phone", "20", 1, 0.0, 1.0, 1.0, "High", 2012),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, EXTRACT_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(lines):
    return normalise(lines)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_parent_tables(tables):
    assert rows(tables["country"], "name", "id") == [("Austria", 4), ("Hungary", 10), ("United States", 1)]
    assert rows(tables["ship_mode"], "id", "name") == [(1, "Standard Class"), (2, "First Class"),
                                                       (3, " Standard Class")]
    assert tables["order_priority"].count() == 2
    assert tables["category"].count() == 2
    assert tables["subcategory"].count() == 3
    assert rows(tables["product"], "product_id", "name") == [("P-1", 'Tape 1", Blue'), ("P-2", "USB phone"),
                                                             ("P-3", "Copier")]
    assert tables["customer"].count() == 6


def test_orders_first_line_wins_and_bad_first_date_drops_order(tables):
    got = rows(tables["order"], "order_id", "id", "customer_fk", "order_date", "ship_date")
    d = dt.date
    assert got == [
        ("A-1", 1, 2, d(2011, 2, 1), d(2011, 2, 5)),
        ("A-2", 2, 2, d(2011, 2, 3), d(2011, 2, 4)),
        ("A-4", 3, 3, d(2011, 2, 13), d(2011, 2, 15)),
        ("A-5", 4, 4, d(2011, 2, 8), d(2011, 1, 30)),
        ("A-6", 5, 5, d(2011, 2, 9), d(2011, 2, 10)),
        ("A-7", 6, 6, d(2012, 2, 28), d(2012, 3, 1)),
    ]


def test_order_lines_and_rejects(lines, tables):
    details = tables["order_details"]
    assert details.count() == 8
    totals = details.agg(F.sum("sales"), F.sum("profit")).first()
    assert totals[0] == decimal.Decimal("1560.0000") and totals[1] == decimal.Decimal("200.0000")
    assert rows(rejected_lines(lines, tables["order"]), "line_no", "reason") == [(4, "missing_order"),
                                                                                 (5, "missing_order")]


def test_reconciliation_law(lines):
    layers = {r["layer"]: r for r in reconcile_layers(lines).collect()}
    for measure in ("n_rows", "sales", "profit"):
        assert layers["extract"][measure] == layers["order_details"][measure] + layers["rejected"][measure]


def test_reconciliation_shows_a_lost_and_a_doubled_line(lines, tables):
    details = tables["order_details"]
    lost = details.where(F.col("id") != details.agg(F.min("id")).first()[0])
    for changed, difference in ((lost, 1), (details.union(details.limit(1)), -1)):
        n = {r["layer"]: r["n_rows"] for r in reconcile_layers(lines, changed).collect()}
        assert n["extract"] - n["order_details"] - n["rejected"] == difference


def test_star_from_normalised_tables(tables):
    star = build_star(tables, LOAD_TS)
    fact = star["fact_sales"]
    assert fact.count() == 7
    sums = fact.agg(F.sum("sales"), F.sum("profit")).first()
    assert sums[0] == pytest.approx(1530) and sums[1] == pytest.approx(197)
    dates = star["dim_date"].agg(F.min("date_value"), F.max("date_value"), F.count(F.lit(1))).first()
    assert tuple(dates) == (dt.date(2011, 1, 30), dt.date(2012, 3, 1), 397)
    assert rows(star["dim_customer"], "customer_id") == [(1,), (2,), (3,), (4,), (6,)]
    assert rows(star["dim_ship_mode"], "ship_mode_tk", "ship_mode_name") == [(1, "First Class"),
                                                                             (2, "Standard Class"),
                                                                             (3, "Standard Class")]
    assert {r[0] for r in star["dim_customer"].select("market").collect()} == {"Us", "Eu", "Emea"}
    keys = [r[0] for r in fact.orderBy("fact_sales_tk").select("fact_sales_tk").collect()]
    assert keys == list(range(1, 8))


def test_funnel_ends_at_the_fact(tables):
    star = build_star(tables, LOAD_TS)
    funnel = rows(join_funnel(tables["order_details"], tables["order"], star), "step_no", "n_rows")
    assert funnel[0] == (0, 8) and funnel[-1] == (8, star["fact_sales"].count())
    assert funnel[4] == (4, 7)


def test_top_product(tables):
    top = top_products(tables["order"], tables["order_details"], tables["product"]).collect()
    assert [(r.product_id, float(r.total_profit)) for r in top] == [("P-1", 200.0)]


def test_empty_extract_gives_empty_typed_tables(spark):
    empty = normalise(spark.createDataFrame([], EXTRACT_SCHEMA))
    assert all(t.count() == 0 for t in empty.values())
    star = build_star(empty, LOAD_TS)
    assert all(t.count() == 0 for t in star.values())
    assert star["fact_sales"].schema["sales"].dataType.simpleString() == "float"


def test_increment_extends_keys_without_touching_loaded_rows(spark, lines):
    from lodestar.plans.increment import normalise_increment, star_increment

    main = lines.where(F.col("line_no") <= 6)
    later = lines.where(F.col("line_no") > 6)
    model = normalise(main)
    star = build_star(model, LOAD_TS)
    new = normalise_increment(model, later)
    extended = {name: model[name].unionByName(new[name]) for name in model}
    added = star_increment(star, extended, new, LOAD_TS)
    full = {name: star[name].unionByName(added[name]) for name in star}
    for name, key in (("dim_customer", "customer_tk"), ("dim_order", "order_tk"), ("fact_sales", "fact_sales_tk")):
        keys = sorted(r[0] for r in full[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
    assert rows(new["customer"], "id", "name") == [(4, "cy o'NEIL"), (5, " Cy O'Neil "), (6, "Di Wu")]
    assert rows(new["order"], "order_id", "id") == [("A-5", 4), ("A-6", 5), ("A-7", 6)]
    # Line 9 repeats line 3 of the loaded order A-2; it is added to that order.
    assert new["order_details"].count() == 4
    assert full["fact_sales"].count() == 7


def test_increment_into_an_empty_calendar_numbers_days_from_the_new_dates(spark, lines):
    from lodestar.plans.increment import normalise_increment, star_increment

    main = lines.where(F.col("line_no") == 4)  # its order has an unreadable date, so nothing is dated
    later = lines.where(F.col("line_no") != 4)
    model = normalise(main)
    star = build_star(model, LOAD_TS)
    assert star["dim_date"].count() == 0
    new = normalise_increment(model, later)
    extended = {name: model[name].unionByName(new[name]) for name in model}
    added = star_increment(star, extended, new, LOAD_TS)
    keys = sorted(r[0] for r in added["dim_date"].select("date_tk").collect())
    assert keys == list(range(1, len(keys) + 1))
    first = added["dim_date"].where(F.col("date_tk") == 1).first().date_value
    assert first == dt.date(2011, 1, 30)


def test_slash_only_dates_lose_the_other_format(lines):
    from lodestar.functions import SLASH_ONLY

    tables = normalise(lines, SLASH_ONLY)
    assert [r.order_id for r in tables["order"].orderBy("id").collect()] == ["A-1", "A-2", "A-5", "A-6", "A-7"]
    details = tables["order_details"].agg(F.count(F.lit(1)), F.sum("sales"), F.sum("profit")).first()
    assert tuple(details) == (7, decimal.Decimal("1490.0000"), decimal.Decimal("189.0000"))
    fact = build_star(tables, LOAD_TS)["fact_sales"].agg(F.count(F.lit(1)), F.sum("sales"), F.sum("profit")).first()
    assert fact[0] == 6 and fact[1] == pytest.approx(1460) and fact[2] == pytest.approx(186)


def test_new_days_leave_no_gap_after_the_loaded_ones(spark):
    loaded = calendar_between(spark, dt.date(2011, 1, 1), dt.date(2011, 1, 5))
    days = missing_days(loaded, dt.date(2011, 3, 1), dt.date(2011, 3, 1))
    assert days.count() == 55
    assert days.agg(F.min("date_value"), F.max("date_value")).first()[:] == (dt.date(2011, 1, 6), dt.date(2011, 3, 1))
    assert missing_days(loaded, None, None).count() == 0


def test_reserved_names_are_quoted_as_the_database_wants():
    assert quoted("order", "jdbc:mysql://host/db") == "`order`"
    assert quoted("order", "jdbc:postgresql://host/db") == '"order"'
