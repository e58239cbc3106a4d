"""Tests for column expressions. All malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from cardloom.functions import bands, dates, money, parsing
from tests.support import columns, spark_settings, collect_values


def evaluate(spark, column_fn, inputs) -> list:
    return collect_values(
        columns(spark, x=list(inputs)).select(column_fn("x").alias("y")), "y"
    )


def assert_parses(spark, parser, valid: dict, invalid: list):
    expected = {**valid, **dict.fromkeys([None, "", " ", *invalid])}
    for ansi in ("true", "false"):
        with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert dict(zip(expected, evaluate(spark, parser, expected))) == expected


def test_parse_money(spark):
    valid = {
        "$14.57": "14.57",
        " $1,234.50\t": "1234.50",
        "$-77.00": "-77",
        "-$77.00": "-77",
        "($77.00)": "-77",
        "1.005": "1.01",
        "(1.005)": "-1.01",
        "0" * 50 + "1." + "4" * 50: "1.44",
        "9999999999.994": "9999999999.99",
    }
    invalid = ["abc", "NaN", "1e3", "+1", "($5.00", "(-5)", "5.", ".5", "1\xa0"]
    invalid.append("9999999999.995")
    assert_parses(
        spark,
        parsing.parse_money,
        {text: Decimal(v) for text, v in valid.items()},
        invalid,
    )


def test_parse_whole_dollars_rounds_to_cents_first(spark):
    valid = {"$12.50": 13, "2.495": 3, "(0.50)": -1, "2147483647.49": 2147483647}
    assert_parses(spark, parsing.parse_whole_dollars, valid, ["2147483647.50"])


def test_parse_whole_number(spark):
    invalid = ["12.5", "+3", "3\n", "\t3", "٣", "2147483648"]
    assert_parses(spark, parsing.parse_whole_number, {"007": 7, " -3 ": -3}, invalid)


def test_parse_zip(spark):
    valid = dict.fromkeys(["2134", "2134.", "2134.0", " 02134 ", "02134-1234"], "02134")
    invalid = ["ABC", "1234567", "4410-2", "2134.00", "２１３４", "2134\n"]
    assert_parses(spark, parsing.parse_zip, valid, invalid)


def test_parse_time_accepts_timestamps_in_session_timezone_dst_gap(spark):
    valid = {" 2020-03-08 02:30:00 ": datetime(2020, 3, 8, 2, 30)}
    invalid = [
        "2020-02-30 10:00:00",
        "2020-01-01",
        "2020-1-1 1:00:00",
        "0000-01-01 00:00:00",
    ]
    assert_parses(spark, parsing.parse_time, valid, invalid)


def test_parse_listed_is_case_insensitive_for_ascii_only(spark):
    def parse_brand(text):
        return parsing.parse_listed(text, ["Visa", "Debit (Prepaid)"])

    valid = {" vISA ": "Visa", "DEBIT (PREPAID)": "Debit (Prepaid)"}
    assert_parses(spark, parse_brand, valid, ["Diners", "Viſa", "VİSA"])


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**12) + 1, 10**12 - 1), min_size=1, max_size=200))
def test_formatted_money_round_trips_exactly(spark, cents):
    def round_trip(column):
        return money.to_cents(
            parsing.parse_money(money.format_dollars(money.to_dollars(column)))
        )

    assert evaluate(spark, round_trip, cents) == cents


def test_format_dollars_rounds_half_away_from_zero(spark):
    amounts = map(Decimal, ["1234.125", "-5.005", "-0.004"])
    assert evaluate(spark, money.format_dollars, amounts) == [
        "$1,234.13",
        "$-5.01",
        "$0.00",
    ]


def test_mean_just_below_half_a_cent_rounds_down(spark):
    amount = when(col("id") < 10_000, 0.01).otherwise(0).cast(money.AMOUNT_TYPE)
    mean_df = spark.range(20_001).select(
        money.exact_mean(amount).cast(money.AMOUNT_TYPE)
    )
    assert mean_df.first()[0] == Decimal("0.00")


def test_percent_change(spark):
    def percent_change_from(base):
        return money.percent_change(lit(Decimal("2001.00")), base)

    bases = [Decimal("2000.00"), Decimal("-2001.00"), Decimal("0.00"), None]
    assert evaluate(spark, percent_change_from, bases) == [
        Decimal("0.1"),
        Decimal("-200.0"),
        None,
        None,
    ]


def test_weeks_start_on_sunday(spark):
    days = [date(1995, 1, 1) + timedelta(n) for n in range(11_000)]
    assert evaluate(spark, dates.sunday_week, days) == [
        int(day.strftime("%U")) for day in days
    ]


def test_null_and_out_of_range_values_default_to_last_band(spark):
    age_groups = evaluate(spark, bands.AGE_GROUPS.of, [None, 17, 18, 25, 26, 59, 60])
    assert age_groups == ["60+", "60+", "18-25", "18-25", "26-39", "40-59", "60+"]
    assert evaluate(spark, bands.CREDIT_TIERS.of, [None, 0]) == [
        "Excellent (800+)",
        "Poor (<580)",
    ]


def test_churn_tier_boundaries(spark):
    tiers = evaluate(spark, bands.CHURN_TIERS.of, [None, 90, 91, 180, 181, 365, 366])
    assert tiers == [
        "Active",
        "Active",
        "Cooling",
        "Cooling",
        "At Risk",
        "At Risk",
        "Churned",
    ]
