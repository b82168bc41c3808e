"""Column functions: label cleaning, day-first dates, amounts and header names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.functions import clean_header_name, clean_headers, clean_label, parse_amount, parse_day_first
from lodestar.functions.dates import SLASH_ONLY


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_label_cases(spark):
    raw = [" standard class ", "Second Class\t", "o'NEIL", "EMEA", "Home  Office", "côte d'IVOIRE", None, "", "a\tb c"]
    want = ["Standard Class", "Second Class\t", "O'neil", "Emea", "Home  Office", "Côte D'ivoire", None, "", "A\tb C"]
    assert _one_column(spark, raw, clean_label) == want


def test_clean_label_dotted_capital_i_follows_full_unicode_lower_case(spark):
    # Lower case of the dotted capital I is i plus a combining dot; its first letter then upper-cases to I.
    assert _one_column(spark, ["İSTANBUL"], clean_label) == ["İstanbul"]


def test_clean_label_is_idempotent(spark):
    raw = [" standard class ", "SAME DAY", "o'NEIL", "Home  Office", "ß straße", "İzmir"]
    once = _one_column(spark, raw, clean_label)
    assert _one_column(spark, once, clean_label) == once


def test_parse_day_first_formats(spark):
    raw = ["4/1/2011", "04-01-2011", "2011-01-04", "2011-1-4", "31/2/2012", "0/5/2012", "1/13/2011", "005/5/2012",
           " 4/1/2011", "n.a.", "", None, "29/2/2012", "29/2/2011", "4/1/20111"]
    d = dt.date
    want = [d(2011, 1, 4), d(2011, 1, 4), d(2011, 1, 4), d(2011, 1, 4), None, None, None, None, None, None, None,
            None, d(2012, 2, 29), None, None]
    assert _one_column(spark, raw, parse_day_first) == want


def test_slash_only_loses_other_formats(spark):
    got = _one_column(spark, ["4/1/2011", "04-01-2011", "2011-01-04"], lambda c: parse_day_first(c, SLASH_ONLY))
    assert got == [dt.date(2011, 1, 4), None, None]


def test_parse_amount(spark):
    import decimal
    got = _one_column(spark, ["1,204.50", "67.5", " 12 ", None, "1,000,000"], parse_amount)
    assert got == [decimal.Decimal("1204.5000"), decimal.Decimal("67.5000"), decimal.Decimal("12.0000"), None,
                   decimal.Decimal("1000000.0000")]


def test_parse_amount_fails_on_text(spark):
    df = spark.createDataFrame([("12.5",), ("n.a.",)], "x string")
    with pytest.raises(Exception, match="not a number"):
        df.select(parse_amount("x")).collect()


def test_clean_header_names_and_collisions(spark):
    assert clean_header_name("Ship Mode") == "ship_mode"
    assert clean_header_name(clean_header_name("Ship Mode")) == "ship_mode"
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, `Sub-Category` int")
    assert clean_headers(df).columns == ["order_id", "sub-category"]
    clash = spark.createDataFrame([(1, 2)], "`Ship Mode` int, ship_mode int")
    with pytest.raises(ValueError, match="both clean to"):
        clean_headers(clash)
