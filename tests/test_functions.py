from datetime import datetime as dt

from pyspark.sql import functions as F

from starweave.functions.calendar import calendar_columns
from starweave.functions.measures import age_band, age_in_years
from starweave.functions.text import address_parts, designation_parts
from starweave.operators.dimensions import calendar_dimension


def test_designation_tokens(spark):
    cases = {
        "a.b.c": ("a", "b", "c"),
        "a.b": ("a", "b", None),
        "a": ("a", "a", None),
        "a..b": ("a", "b", "b"),
        "a.": ("a", None, None),
        ".a.b": ("a", "a", "b"),
        "a.b.": ("a", "b", None),
        "a.b.c.d": ("a", "b", "c"),
        "...": (None, None, None),
        "Eau 1.5L.Boissons.Eaux": ("Eau 1", "5L", "Boissons"),
        "Crème brûlée.Desserts.Frais": ("Crème brûlée", "Desserts", "Frais"),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string")
    got = {r[0]: tuple(r[1:]) for r in df.select("d", *designation_parts("d")).collect()}
    assert got.pop(None) == (None, None, None)
    assert got == cases


def test_address_tokens(spark):
    cases = {
        "x,69001,Lyon,France": ("69001", "Lyon", "France", "Fra"),
        "x, 75001, Paris, France": (" 75001", " Paris", " France", " Fr"),
        "x,,Lyon,France": ("Lyon", "France", None, None),
        "no comma": ("no comma", None, None, None),
        "x,Bat 2,69001,Lyon,France": ("Bat 2", "69001", "Lyon", "Lyo"),
        "x,": (None, None, None, None),
        "x,00-950,Łódź,Polska": ("00-950", "Łódź", "Polska", "Pol"),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "a string")
    got = {r[0]: tuple(r[1:]) for r in df.select("a", *address_parts("a")).collect()}
    assert got.pop(None) == (None, None, None, None)
    assert got == cases


def test_age_counts_time_of_day_and_truncates(spark):
    rows = [
        (dt(1980, 6, 15), dt(2010, 6, 15), 29),  # 30th birthday at midnight: still 29
        (dt(1980, 6, 15), dt(2010, 6, 15, 12), 30),  # later that day: 30
        (dt(2010, 1, 2), dt(2009, 1, 1), -1),  # birth 366 days after the invoice: negative
        (dt(2010, 1, 1), dt(2009, 1, 1), 0),  # 365 days after: -0.999 truncates to 0
        (dt(2010, 1, 1), dt(2009, 6, 1), 0),  # less than a year before: truncates to 0
        (None, dt(2009, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "b timestamp_ntz, d timestamp_ntz, want int")
    for r in df.select(age_in_years(F.col("b"), F.col("d")).alias("got"), "want").collect():
        assert r.got == r.want


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [-3, 29, 30, 45, 46, 60, 61, None]], "a int")
    got = [r[0] for r in df.select(age_band(F.col("a"))).collect()]
    assert got == ["<30 ans", "<30 ans", "30-45 ans", "30-45 ans", "46-60 ans", "46-60 ans", ">60 ans", ">60 ans"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt(2009, 12, 31),), (dt(2010, 1, 1),), (dt(2012, 12, 31),)], "d timestamp_ntz")
    rows = df.select(*calendar_columns(F.col("d"))).collect()
    assert tuple(rows[0]) == ("365-2009", 365, 12, 2009, 4, 53, "THURSDAY ")
    assert tuple(rows[1]) == ("1-2010", 1, 1, 2010, 1, 1, "FRIDAY   ")
    assert tuple(rows[2]) == ("366-2012", 366, 12, 2012, 4, 53, "MONDAY   ")


def test_calendar_span_counts_time_of_day(spark):
    inv = spark.createDataFrame(
        [(1, 1, dt(2010, 1, 1, 8), dt(2010, 1, 3)), (2, 1, dt(2010, 1, 2, 9), dt(2010, 1, 3)), (3, 1, None, dt(2010, 1, 3))],
        "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, loaded_at timestamp_ntz",
    )
    days = [r.day_id for r in calendar_dimension(inv).orderBy("day_of_year").collect()]
    assert days == ["1-2010", "2-2010", "3-2010"]
    assert calendar_dimension(inv.where(F.col("invoice_date").isNull())).count() == 0


def test_elapsed_time_ignores_session_time_zone(spark):
    # 10,957.5 days of wall-clock time, exactly 30 years of 365.25 days; in
    # Paris the first date is in winter time and the second in summer time
    rows = [(dt(1980, 6, 15), dt(2010, 6, 15), 29), (dt(1980, 10, 5), dt(2010, 10, 5, 12), 30)]
    df = spark.createDataFrame(rows, "b timestamp_ntz, d timestamp_ntz, want int")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = [r[0] for r in df.select(age_in_years(F.col("b"), F.col("d"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [29, 30]
