"""Public holidays per country over the calendar dimension.

The calendar dimension carries a constant ``is_holiday = 0``. This job marks
the days that are public holidays in each country of the snapshot. Holidays
follow three kinds of rule: a fixed day of a month, an offset from Western
Easter Sunday, and the n-th (or last) weekday of a month. The rules are
expanded over the calendar's years on the executors; Easter is computed with
the anonymous Gregorian algorithm in column arithmetic.

Holidays that follow a lunar calendar (Eid, Lunar New Year, Diwali) or that
move by decree are not covered; the output says which rule produced each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import clean_label
from lodestar.plans.star import calendar
from lodestar.sources.tables import read_snapshot

# Fixed-date public holidays: country, month, day, holiday name.
FIXED_HOLIDAYS: tuple[tuple[str, int, int, str], ...] = (
    ("Algeria", 1, 1, "New Year's Day"), ("Algeria", 5, 1, "Labour Day"),
    ("Algeria", 7, 5, "Independence Day"), ("Algeria", 11, 1, "Revolution Day"),
    ("Argentina", 1, 1, "New Year's Day"), ("Argentina", 3, 24, "Day of Remembrance"),
    ("Argentina", 4, 2, "Malvinas Day"), ("Argentina", 5, 1, "Labour Day"),
    ("Argentina", 5, 25, "May Revolution"), ("Argentina", 6, 20, "Flag Day"),
    ("Argentina", 7, 9, "Independence Day"), ("Argentina", 12, 8, "Immaculate Conception"),
    ("Argentina", 12, 25, "Christmas Day"),
    ("Australia", 1, 1, "New Year's Day"), ("Australia", 1, 26, "Australia Day"),
    ("Australia", 4, 25, "Anzac Day"), ("Australia", 12, 25, "Christmas Day"), ("Australia", 12, 26, "Boxing Day"),
    ("Austria", 1, 1, "New Year's Day"), ("Austria", 1, 6, "Epiphany"), ("Austria", 5, 1, "Labour Day"),
    ("Austria", 8, 15, "Assumption Day"), ("Austria", 10, 26, "National Day"), ("Austria", 11, 1, "All Saints' Day"),
    ("Austria", 12, 8, "Immaculate Conception"), ("Austria", 12, 25, "Christmas Day"),
    ("Austria", 12, 26, "St. Stephen's Day"),
    ("Brazil", 1, 1, "New Year's Day"), ("Brazil", 4, 21, "Tiradentes"), ("Brazil", 5, 1, "Labour Day"),
    ("Brazil", 9, 7, "Independence Day"), ("Brazil", 10, 12, "Our Lady of Aparecida"),
    ("Brazil", 11, 2, "All Souls' Day"), ("Brazil", 11, 15, "Republic Day"), ("Brazil", 12, 25, "Christmas Day"),
    ("Canada", 1, 1, "New Year's Day"), ("Canada", 7, 1, "Canada Day"), ("Canada", 12, 25, "Christmas Day"),
    ("Canada", 12, 26, "Boxing Day"),
    ("China", 1, 1, "New Year's Day"), ("China", 5, 1, "Labour Day"), ("China", 10, 1, "National Day"),
    ("China", 10, 2, "National Day"), ("China", 10, 3, "National Day"),
    ("Côte d'Ivoire", 1, 1, "New Year's Day"), ("Côte d'Ivoire", 5, 1, "Labour Day"),
    ("Côte d'Ivoire", 8, 7, "Independence Day"), ("Côte d'Ivoire", 8, 15, "Assumption Day"),
    ("Côte d'Ivoire", 11, 1, "All Saints' Day"), ("Côte d'Ivoire", 11, 15, "National Peace Day"),
    ("Côte d'Ivoire", 12, 25, "Christmas Day"),
    ("Croatia", 1, 1, "New Year's Day"), ("Croatia", 1, 6, "Epiphany"), ("Croatia", 5, 1, "Labour Day"),
    ("Croatia", 6, 22, "Anti-Fascist Struggle Day"), ("Croatia", 6, 25, "Statehood Day"),
    ("Croatia", 8, 5, "Victory Day"), ("Croatia", 8, 15, "Assumption Day"), ("Croatia", 10, 8, "Independence Day"),
    ("Croatia", 11, 1, "All Saints' Day"), ("Croatia", 12, 25, "Christmas Day"),
    ("Croatia", 12, 26, "St. Stephen's Day"),
    ("Cuba", 1, 1, "Liberation Day"), ("Cuba", 1, 2, "Victory of Armed Forces Day"), ("Cuba", 5, 1, "Labour Day"),
    ("Cuba", 7, 25, "Day before the Commemoration of the Assault of the Moncada Garrison"),
    ("Cuba", 7, 26, "Commemoration of the Assault of the Moncada Garrison"),
    ("Cuba", 7, 27, "Day after the Commemoration of the Assault of the Moncada Garrison"),
    ("Cuba", 10, 10, "Independence Day"), ("Cuba", 12, 25, "Christmas Day"), ("Cuba", 12, 31, "New Year's Eve"),
    ("Egypt", 1, 7, "Coptic Christmas"), ("Egypt", 1, 25, "Revolution Day"), ("Egypt", 4, 25, "Sinai Liberation Day"),
    ("Egypt", 5, 1, "Labour Day"), ("Egypt", 7, 23, "Revolution Day"), ("Egypt", 10, 6, "Armed Forces Day"),
    ("France", 1, 1, "New Year's Day"), ("France", 5, 1, "Labour Day"), ("France", 5, 8, "Victory in Europe Day"),
    ("France", 7, 14, "Bastille Day"), ("France", 8, 15, "Assumption Day"), ("France", 11, 1, "All Saints' Day"),
    ("France", 11, 11, "Armistice Day"), ("France", 12, 25, "Christmas Day"),
    ("Germany", 1, 1, "New Year's Day"), ("Germany", 5, 1, "Labour Day"), ("Germany", 10, 3, "German Unity Day"),
    ("Germany", 12, 25, "Christmas Day"), ("Germany", 12, 26, "Second Day of Christmas"),
    ("Hungary", 1, 1, "New Year's Day"), ("Hungary", 3, 15, "National Day"), ("Hungary", 5, 1, "Labour Day"),
    ("Hungary", 8, 20, "State Foundation Day"), ("Hungary", 10, 23, "National Day"),
    ("Hungary", 11, 1, "All Saints' Day"), ("Hungary", 12, 25, "Christmas Day"),
    ("Hungary", 12, 26, "Second Day of Christmas"),
    ("India", 1, 26, "Republic Day"), ("India", 8, 15, "Independence Day"), ("India", 10, 2, "Gandhi Jayanti"),
    ("Indonesia", 1, 1, "New Year's Day"), ("Indonesia", 8, 17, "Independence Day"),
    ("Indonesia", 12, 25, "Christmas Day"),
    ("Japan", 1, 1, "New Year's Day"), ("Japan", 2, 11, "National Foundation Day"), ("Japan", 4, 29, "Showa Day"),
    ("Japan", 5, 3, "Constitution Memorial Day"), ("Japan", 5, 4, "Greenery Day"), ("Japan", 5, 5, "Children's Day"),
    ("Japan", 11, 3, "Culture Day"), ("Japan", 11, 23, "Labour Thanksgiving Day"),
    ("Japan", 12, 23, "Emperor's Birthday"),
    ("Mexico", 1, 1, "New Year's Day"), ("Mexico", 5, 1, "Labour Day"), ("Mexico", 9, 16, "Independence Day"),
    ("Mexico", 12, 25, "Christmas Day"),
    ("New Zealand", 1, 1, "New Year's Day"), ("New Zealand", 1, 2, "Day after New Year's Day"),
    ("New Zealand", 2, 6, "Waitangi Day"), ("New Zealand", 4, 25, "Anzac Day"),
    ("New Zealand", 12, 25, "Christmas Day"), ("New Zealand", 12, 26, "Boxing Day"),
    ("Nigeria", 1, 1, "New Year's Day"), ("Nigeria", 5, 1, "Workers' Day"), ("Nigeria", 5, 29, "Democracy Day"),
    ("Nigeria", 10, 1, "Independence Day"), ("Nigeria", 12, 25, "Christmas Day"), ("Nigeria", 12, 26, "Boxing Day"),
    ("Philippines", 1, 1, "New Year's Day"), ("Philippines", 4, 9, "Day of Valour"),
    ("Philippines", 5, 1, "Labour Day"), ("Philippines", 6, 12, "Independence Day"),
    ("Philippines", 11, 30, "Bonifacio Day"), ("Philippines", 12, 25, "Christmas Day"),
    ("Philippines", 12, 30, "Rizal Day"),
    ("Poland", 1, 1, "New Year's Day"), ("Poland", 1, 6, "Epiphany"), ("Poland", 5, 1, "Labour Day"),
    ("Poland", 5, 3, "Constitution Day"), ("Poland", 8, 15, "Assumption Day"), ("Poland", 11, 1, "All Saints' Day"),
    ("Poland", 11, 11, "Independence Day"), ("Poland", 12, 25, "Christmas Day"),
    ("Poland", 12, 26, "Second Day of Christmas"),
    ("South Africa", 1, 1, "New Year's Day"), ("South Africa", 3, 21, "Human Rights Day"),
    ("South Africa", 4, 27, "Freedom Day"), ("South Africa", 5, 1, "Workers' Day"),
    ("South Africa", 6, 16, "Youth Day"), ("South Africa", 8, 9, "National Women's Day"),
    ("South Africa", 9, 24, "Heritage Day"), ("South Africa", 12, 16, "Day of Reconciliation"),
    ("South Africa", 12, 25, "Christmas Day"), ("South Africa", 12, 26, "Day of Goodwill"),
    ("Sweden", 1, 1, "New Year's Day"), ("Sweden", 1, 6, "Epiphany"), ("Sweden", 5, 1, "May Day"),
    ("Sweden", 6, 6, "National Day"), ("Sweden", 12, 25, "Christmas Day"), ("Sweden", 12, 26, "Boxing Day"),
    ("Turkey", 1, 1, "New Year's Day"), ("Turkey", 4, 23, "National Sovereignty and Children's Day"),
    ("Turkey", 5, 1, "Labour Day"), ("Turkey", 5, 19, "Youth and Sports Day"), ("Turkey", 8, 30, "Victory Day"),
    ("Turkey", 10, 29, "Republic Day"),
    ("United States", 1, 1, "New Year's Day"), ("United States", 7, 4, "Independence Day"),
    ("United States", 11, 11, "Veterans Day"), ("United States", 12, 25, "Christmas Day"),
)

# Holidays at a fixed offset in days from Western Easter Sunday: country, offset, holiday name.
EASTER_HOLIDAYS: tuple[tuple[str, int, str], ...] = (
    ("Argentina", -48, "Carnival Monday"), ("Argentina", -47, "Carnival Tuesday"),
    ("Argentina", -2, "Good Friday"),
    ("Australia", -2, "Good Friday"), ("Australia", 1, "Easter Monday"),
    ("Austria", 1, "Easter Monday"), ("Austria", 39, "Ascension Day"), ("Austria", 50, "Whit Monday"),
    ("Austria", 60, "Corpus Christi"),
    ("Brazil", -47, "Carnival"), ("Brazil", -2, "Good Friday"), ("Brazil", 60, "Corpus Christi"),
    ("Canada", -2, "Good Friday"),
    ("Côte d'Ivoire", 1, "Easter Monday"), ("Côte d'Ivoire", 39, "Ascension Day"),
    ("Côte d'Ivoire", 50, "Whit Monday"),
    ("Croatia", 1, "Easter Monday"), ("Croatia", 60, "Corpus Christi"),
    ("Cuba", -2, "Good Friday"),
    ("France", 1, "Easter Monday"), ("France", 39, "Ascension Day"), ("France", 50, "Whit Monday"),
    ("Germany", -2, "Good Friday"), ("Germany", 1, "Easter Monday"), ("Germany", 39, "Ascension Day"),
    ("Germany", 50, "Whit Monday"),
    ("Hungary", 1, "Easter Monday"), ("Hungary", 50, "Whit Monday"),
    ("Indonesia", -2, "Good Friday"), ("Indonesia", 39, "Ascension Day"),
    ("New Zealand", -2, "Good Friday"), ("New Zealand", 1, "Easter Monday"),
    ("Nigeria", -2, "Good Friday"), ("Nigeria", 1, "Easter Monday"),
    ("Philippines", -3, "Maundy Thursday"), ("Philippines", -2, "Good Friday"),
    ("Poland", 0, "Easter Sunday"), ("Poland", 1, "Easter Monday"), ("Poland", 49, "Pentecost"),
    ("Poland", 60, "Corpus Christi"),
    ("South Africa", -2, "Good Friday"), ("South Africa", 1, "Family Day"),
    ("Sweden", -2, "Good Friday"), ("Sweden", 1, "Easter Monday"), ("Sweden", 39, "Ascension Day"),
)

# Holidays on the n-th weekday of a month (n = -1 for the last one); weekday 1 is Sunday, 7 Saturday:
# country, month, weekday, n, holiday name.
WEEKDAY_HOLIDAYS: tuple[tuple[str, int, int, int, str], ...] = (
    ("Canada", 9, 2, 1, "Labour Day"), ("Canada", 10, 2, 2, "Thanksgiving"),
    ("Japan", 1, 2, 2, "Coming of Age Day"), ("Japan", 7, 2, 3, "Marine Day"),
    ("Japan", 9, 2, 3, "Respect for the Aged Day"), ("Japan", 10, 2, 2, "Health and Sports Day"),
    ("Mexico", 2, 2, 1, "Constitution Day"), ("Mexico", 3, 2, 3, "Benito Juárez's Birthday"),
    ("Mexico", 11, 2, 3, "Revolution Day"),
    ("New Zealand", 6, 2, 1, "Queen's Birthday"), ("New Zealand", 10, 2, 4, "Labour Day"),
    ("Philippines", 8, 2, -1, "National Heroes Day"),
    ("United States", 1, 2, 3, "Martin Luther King Jr. Day"), ("United States", 2, 2, 3, "Washington's Birthday"),
    ("United States", 5, 2, -1, "Memorial Day"), ("United States", 9, 2, 1, "Labor Day"),
    ("United States", 10, 2, 2, "Columbus Day"), ("United States", 11, 5, 4, "Thanksgiving Day"),
)


def easter_sunday(year: Column) -> Column:
    """Western (Gregorian) Easter Sunday of ``year``, by the anonymous Gregorian algorithm."""
    y = year
    a, b, c = y % 19, F.floor(y / 100), y % 100
    d, e = F.floor(b / 4), b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i, k = F.floor(c / 4), c % 4
    ell = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ell) / 451)
    month = F.floor((h + ell - 7 * m + 114) / 31)
    day = (h + ell - 7 * m + 114) % 31 + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def nth_weekday(year: Column, month: Column, weekday: Column, n: Column) -> Column:
    """The n-th given weekday (1 Sunday .. 7 Saturday) of a month; n = -1 gives the last one."""
    first = F.make_date(year, month, F.lit(1))
    last = F.last_day(first)
    from_start = F.date_add(first, ((weekday - F.dayofweek(first) + 7) % 7 + (n - 1) * 7).cast("int"))
    from_end = F.date_sub(last, ((F.dayofweek(last) - weekday + 7) % 7).cast("int"))
    return F.when(n > 0, from_start).otherwise(from_end)


def holiday_dates(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every rule expanded over the years ``first_year``..``last_year``: (country, date_value, holiday_name, rule)."""
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    fixed = spark.createDataFrame(list(FIXED_HOLIDAYS), "country string, month int, day int, name string")
    easter = spark.createDataFrame(list(EASTER_HOLIDAYS), "country string, offset int, name string")
    weekday = spark.createDataFrame(list(WEEKDAY_HOLIDAYS),
                                    "country string, month int, weekday int, n int, name string")
    return (
        fixed.select("*", years).select(
            "country", F.make_date("year", "month", "day").alias("date_value"), F.col("name").alias("holiday_name"),
            F.lit("fixed").alias("rule"))
        .unionByName(easter.select("*", years).select(
            "country", F.date_add(easter_sunday(F.col("year")), F.col("offset")).alias("date_value"),
            F.col("name").alias("holiday_name"), F.lit("easter").alias("rule")))
        .unionByName(weekday.select("*", years).select(
            "country", nth_weekday(F.col("year"), F.col("month"), F.col("weekday"), F.col("n")).alias("date_value"),
            F.col("name").alias("holiday_name"), F.lit("weekday").alias("rule")))
    )


def country_holidays(order: DataFrame, country: DataFrame) -> DataFrame:
    """One row per calendar day and snapshot country on which that country has a public holiday.

    Countries match the rules by cleaned name. Days with two holidays list both
    names, joined by `` / ``. ``is_holiday`` is 1 on every row. A (day, country)
    pair that is absent follows none of the rules; it may still be a holiday of a
    lunar calendar or one moved by decree.
    """
    cal = calendar(order)
    years = cal.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    spark = order.sparkSession
    if years["lo"] is None:
        return spark.createDataFrame(
            [], "date_tk int, date_value date, country_id bigint, country string, holiday_name string, "
                "is_holiday int")
    rules = holiday_dates(spark, years["lo"], years["hi"]).withColumn("_rule_country", clean_label("country"))
    countries = country.select(F.col("id").alias("country_id"), F.col("name").alias("country"),
                               clean_label("name").alias("_clean_country"))
    days = (
        cal.select("date_tk", "date_value")
        .join(rules.select("date_value", "_rule_country", "holiday_name"), "date_value")
        .join(countries, F.col("_rule_country") == F.col("_clean_country"))
    )
    return days.groupBy("date_tk", "date_value", "country_id", "country").agg(
        F.array_join(F.array_sort(F.collect_set("holiday_name")), " / ").alias("holiday_name"),
    ).select("date_tk", "date_value", "country_id", "country", "holiday_name", F.lit(1).alias("is_holiday"))


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public holidays of each snapshot country on the days of the calendar dimension."""
    t = read_snapshot(spark, source_dir, ("order", "country"))
    return country_holidays(t["order"], t["country"])
