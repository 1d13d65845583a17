import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlark.functions.dates import parse_sheet_date, parse_utc, sunday_week_number, sunday_week_start
from ledgerlark.functions.money import parse_amount, round_cents
from ledgerlark.functions.stemmer import stem
from ledgerlark.functions.text import normalise_spacing, title_case


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_sheet_dates(spark):
    assert one(spark, parse_sheet_date, "2024-03-10") == dt.datetime(2024, 3, 10)
    assert one(spark, parse_sheet_date, "10/03/2024") == dt.datetime(2024, 3, 10)
    assert one(spark, parse_sheet_date, "2024-03-10 15:00:00") == dt.datetime(2024, 3, 10, 15)
    for junk in ("junk", "2024-13-45", "2024", "", None):
        assert one(spark, parse_sheet_date, junk) is None


def test_utc_strings(spark):
    assert one(spark, parse_utc, "2020-01-13T12:00:00Z") == dt.datetime(2020, 1, 13, 12)
    assert one(spark, parse_utc, "2020-01-13 12:00:00") is None


def test_amounts(spark):
    assert one(spark, parse_amount, " 1,200.5 ") == Decimal("1200.50")
    assert one(spark, parse_amount, "-3.456") == Decimal("-3.46")
    assert one(spark, parse_amount, "$5") is None
    assert one(spark, parse_amount, "n/a") is None


def test_round_cents_is_half_even_on_binary_value(spark):
    # Scale in binary double, round half to even, unscale: the same steps in plain Python.
    values = [0.125, 0.375, 2.675, 0.145, 1.005, 1234.565, -0.125, 0.0]
    got = [one(spark, round_cents, v, "v double") for v in values]
    assert got == [round(v * 100.0) / 100.0 for v in values]
    assert got[:2] == [0.12, 0.38]


def test_title_case_restarts_after_non_letters(spark):
    assert one(spark, title_case, "O'SHEA 7ELEVEN") == "O'shea 7Eleven"
    assert one(spark, title_case, "JOE'S A&W café") == "Joe's A&W Café"


def test_spacing(spark):
    assert one(spark, normalise_spacing, "  a/b \t  c  ") == "a b c"


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2022, 1, 1),), (dt.date(2022, 1, 2),)], "d date")
    out = df.select(sunday_week_number(F.col("d")).alias("w"), sunday_week_start(F.col("d")).alias("s")).collect()
    # 2023-01-01 is a Sunday (week 1); 2022-01-01 a Saturday before the first Sunday (week 0).
    assert [r["w"] for r in out] == [1, 0, 1]
    assert [r["s"] for r in out] == [dt.date(2023, 1, 1), dt.date(2021, 12, 26), dt.date(2022, 1, 2)]
    for d in (dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 7)):
        got = spark.createDataFrame([(d,)], "d date").select(sunday_week_number(F.col("d"))).first()[0]
        assert got == int(d.strftime("%U"))


def test_porter_examples_from_the_paper():
    cases = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "plastered": "plaster",
             "motoring": "motor", "hopping": "hop", "filing": "file", "happy": "happi",
             "relational": "relat", "generalizations": "gener", "oscillators": "oscil",
             "adoption": "adopt", "controll": "control", "roll": "roll", "groceries": "groceri"}
    assert {w: stem(w) for w in cases} == cases
