import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagestar.functions import dates, text


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　abcÉ", max_size=12))
def test_strip_matches_python(spark, value):
    assert one(spark, text.strip, value) == value.strip()


def test_whitespace_set_is_python_isspace():
    assert len(text.WHITESPACE) == 29
    assert all(c.isspace() for c in text.WHITESPACE)


def test_nth_token(spark):
    assert one(spark, lambda c: text.nth_token(c, 1), "Tall Male") == "Male"
    assert one(spark, lambda c: text.nth_token(c, 1), "Tall  Male") == ""
    assert one(spark, lambda c: text.nth_token(c, 1), "Male") is None


def test_cuts_and_halving(spark):
    assert one(spark, text.cut_before, "Guild (former)") == "Guild "
    assert one(spark, text.cut_before, "Guild") == "Guild"
    assert one(spark, text.cut_after_year, "April 26, 2023Version 1") == "April 26, 2023"
    assert one(spark, text.cut_after_year, "Unknown") is None
    assert one(spark, text.halve_doubled, "Red Fox Red Fox") == "Red Fox"
    assert one(spark, text.halve_doubled, "FoxFox") == "FoxF"
    assert one(spark, text.halve_doubled, "Harbor") == "Harb"


def test_page_url(spark):
    df = spark.createDataFrame([("Sandy and Bo",)], "n string")
    got = df.select(text.page_url(F.lit("b/"), F.col("n"), True).alias("u")).first()["u"]
    assert got == "b/S%26y_%26_Bo"


def test_null_tokens_exact(spark):
    assert one(spark, text.null_if_token, "NA") is None
    assert one(spark, text.null_if_token, " NA") == " NA"
    assert one(spark, text.null_if_token, "Null") == "Null"


DATE_CASES = [
    ("%B %d, %Y", "July 04, 2024", datetime.date(2024, 7, 4)),
    ("%B %d, %Y", "july  4, 2024", datetime.date(2024, 7, 4)),
    ("%B %d, %Y", "Jul 4, 2024", None),
    ("%B %d, %Y", "February 30, 2024", None),
    ("%B %d, %Y", "July 4, 2024 ", None),
    ("%B %d, %Y", "Unknown", None),
    ("%d-%b-%y", "1-Jan-68", datetime.date(2068, 1, 1)),
    ("%d-%b-%y", "1-Jan-69", datetime.date(1969, 1, 1)),
    ("%d-%b-%y", "3-Oct-98", datetime.date(1998, 10, 3)),
    ("%d %B %Y", "19 July 2016", datetime.date(2016, 7, 19)),
    ("%d %B %Y", "19 July 2016", datetime.date(2016, 7, 19)),
]


def test_parse_date_cases(spark):
    df = spark.createDataFrame([(f, t) for f, t, _ in DATE_CASES], "fmt string, t string")
    formats = sorted({f for f, _, _ in DATE_CASES})
    got = [r["d"] for r in df.select(dates.parse_date(F.col("t"), F.col("fmt"), formats).alias("d")).collect()]
    assert got == [d for _, _, d in DATE_CASES]


def test_dates_with_too_many_digits_are_refused(spark):
    texts = [("July 4, 2024",), ("July  04, 2024",), ("July 004, 2024",), ("July 4, +12024",), ("July 4, 12024",)]
    parsed = spark.createDataFrame(texts, "t string").select(dates.parse_with_format(F.col("t"), "%B %d, %Y")).collect()
    assert [r[0] is not None for r in parsed] == [True, True, False, False, False]
