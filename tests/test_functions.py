"""Column functions: tokens, trimming, strict dates and numbers, bands, exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starwright.functions.dates import parse_feed_date, utc_date
from starwright.functions.numbers import bin_values, exact_mean_rounded, parse_int32, parse_money
from starwright.functions.text import clean_text, recode
from starwright.plans.schema import GENDER_CODES, INCOME_BAND_EDGES, INCOME_BAND_LABELS


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_apply_before_trimming(spark):
    got = _one_col(spark, ["NA", " NA ", "", "   ", " x\t", None, "null", "N/A"], clean_text)
    assert got == [None, "NA", None, "", "x", None, None, None]


def test_gender_recode_is_exact(spark):
    got = _one_col(spark, ["Male", "Female", "male", "M", None], lambda c: recode(c, GENDER_CODES))
    assert got == ["M", "F", "male", "M", None]


def test_dates_are_strict(spark):
    values = ["7/1/2023", "07/01/2023", "2024-01-05", "2024-1-5", "2/30/2024", "1/2/2022 00:00:00", "1/2/2022 10:00:00", "13/1/2022", "x", None]
    got = _one_col(spark, values, parse_feed_date)
    assert got == [dt.date(2023, 7, 1), dt.date(2023, 7, 1), dt.date(2024, 1, 5), None, None, dt.date(2022, 1, 2), None, None, None, None]


def test_int32_range_and_leading_zeros(spark):
    values = ["000123", "-5", "2147483647", "2147483648", "-2147483648", "-2147483649", "12-3", "0000000000000000000000042", None]
    got = _one_col(spark, values, parse_int32)
    assert got == [123, -5, 2147483647, None, -2147483648, None, None, 42, None]


def test_money_pattern(spark):
    got = _one_col(spark, ["100", "100.5", "100.55", "100.555", "$100", "-1", "12345678901234567"], parse_money)
    assert got == [Decimal("100.00"), Decimal("100.50"), Decimal("100.55"), None, None, Decimal("-1.00"), None]


def test_income_bands_are_right_closed(spark):
    values = [None if v is None else Decimal(v) for v in (0, 1, 20000, 20001, 80000, 80001, 200000, 500000, 500001, 20000000, 20000001, -1, None)]
    got = _one_col(spark, values, lambda c: bin_values(c, INCOME_BAND_EDGES, INCOME_BAND_LABELS), "decimal(18,2)")
    assert got == [None, "Low", "Low", "Medium", "Medium", "High", "High", "Very High", "Top", "Top", None, None, None]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("100001.00"), 2), (Decimal("0.99"), 2), (Decimal("-100001.00"), 2), (Decimal("4.99"), 10), (Decimal("1.00"), 0)],
        "t decimal(28,2), n long",
    )
    got = [r[0] for r in df.select(exact_mean_rounded("t", "n")).collect()]
    assert got == [50001, 0, -50001, 0, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = df.select(utc_date("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == df.select(utc_date("ts")).first()[0]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starwright.functions.text import MISSING_VALUE_TOKENS

_texts = st.one_of(
    st.sampled_from(list(MISSING_VALUE_TOKENS)),
    st.text(alphabet=st.sampled_from(list("aZé 9-/.\t  　\x1cN/A")), max_size=8),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(_texts, min_size=1, max_size=30))
def test_cleaning_matches_a_plain_python_statement(spark, values):
    def expected(v):
        if v is None or v in MISSING_VALUE_TOKENS:
            return None
        return v.strip()

    assert _one_col(spark, values, clean_text) == [expected(v) for v in values]
