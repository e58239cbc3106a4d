"""Check report outputs and column types against hand-calculated results on synthetic data."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from cardloom.plans import (
    audits,
    estimates,
    lifecycle,
    profiles,
    screens,
    spending,
    trends,
)
from tests.support import write_tables

TYPES = {"amount": "decimal(12,2)", "total": "decimal(22,2)", "time": "timestamp_ntz"}
TYPES |= {"whole": "decimal(22,0)", "percent": "decimal(22,1)"}


def rows(column_names: str, *values: tuple) -> list[dict]:
    """Build row dicts from tuples. Omitted trailing values are treated as null."""
    return [dict(zip(column_names.split(), row)) for row in values]


SHOP_TABLES = {
    "users": rows(
        "gender current_age credit_score yearly_income total_debt latitude longitude",
        ("Female", 25, 579, 100, 0, 1, 1),
        ("Female", 26, 580, 100.01, 300, 1),
        ("female", 17, None, 0, 100),
        (None, None, 800),
        ("Male", 59, 799, 300),
        ("Male", 60, 670, 300, 100),
    ),
    "cards": rows(
        "client_id card_brand card_type credit_limit card_on_dark_web",
        (1, "Visa", "Credit", 400),
        (2, "Amex", "Debit", 400, "yes"),
        (2, "visa", "Debit", None, "Yes"),
        (99,),
        (6, "Mastercard", "Credit"),
    ),
    "card_transactions": rows(
        "id card_id date amount merchant_id mcc use_chip",
        (133, 1, "2018-07-12 00:00:00", 100, 1, 1, "Chip"),
        (2, 1, "2018-07-12 00:01:59", 100, 1, 2, "Chip"),
        (3, 1, "2018-07-12 23:59:59", 500, 2, 3, "Chip"),
        (4, 1, "2018-07-13", -0.01, 2, 9),
        (5, 2, "2019-10-01", 699.99, 1, 1, "Swipe"),
        (6, 3, "2019-10-01"),
        (7, 4, "2019-12-31", -5),
        (8, 77, "2019-12-31", 10),
        (9, 5, "2016-01-01", 0.5),
        (10, 5, None, 0),
    ),
    "merchant_categories": rows("mcc_code description", (1, "Food"), (2, "Food"), (3,)),
    "transaction_errors": rows(
        "transaction_id error",
        (133, "PIN"),
        (133, "CVV"),
        (3, "PIN"),
        (6, "PIN"),
        (500, "PIN"),
    ),
    "raw_users": rows(
        "id latitude longitude address gender current_age credit_score yearly_income total_debt",
        (1, "1", "1.0", "Here", "female", " 025", "579", "$100", "N/A"),
        (1, "1.000000", "1", None, "Male"),
    ),
    "raw_transactions": rows(
        "zip merchant_city merchant_id card_id client_id",
        ("611.0", "Town", 1, 1, 1),
        ("00611", "town", 2, 1, 1),
        ("N/A", None, 2, None, 2),
    ),
}

# A baseline of $100 per month in 2013, plus three months of 2014 for year-over-year comparison.
TREND_TABLES = {
    "cards": [{"client_id": 1}, {}],
    "card_transactions": rows(
        "card_id date amount",
        *((1, f"2013-{month:02d}-15", 100) for month in range(1, 13)),
        *[(1, "2014-01-01", 100), (2, "2014-01-31", 50)],
        *[(1, "2014-02-01", 99.95), (2, "2014-03-01")],
    ),
}

# The mean transaction count is 1.5 and the mean of the non-null totals is 10.
# User 3 is the boundary case, with a total equal to the mean rather than below it.
JANUARY_TABLES = {
    "users": [{}] * 6,
    "cards": [{"client_id": user_id} for user_id in range(1, 7)],
    "card_transactions": [
        {"card_id": card_id, "date": "2019-01-31 23:59:59", "amount": amount}
        for card_id, amounts in enumerate(
            ([0.01, None], [None] * 2, [5, 5], [19.99], [10], [10]), 1
        )
        for amount in amounts
    ],
}

TRAVEL_TABLES = {
    "cards": [{"client_id": 1}, {"client_id": 1}],
    "zip_codes": rows(
        "zip state city", ("1", "QA", "X"), ("2", "QB", "X"), ("3", "QC"), ("4",)
    ),
    "card_transactions": rows(
        "card_id date amount zip merchant_id",
        (1, "2019-01-01", 64, "2", 1),
        (2, "2019-01-02", 8, "1", 1),
        (1, "2019-01-03", 63.99, "2", 1),
        (1, "2019-01-04", -64, "1", 1),
        (1, "2019-01-03", 63.99, "3", 1),
        (2, "2019-01-05", 8, "1", 1),
        (1, "2019-01-03", -40, None, 1),
        (1, "2019-01-09", -24, "9", 1),
        (2, "2019-01-04", -1, "4", 1),
        (7, None, -1, "4"),
    ),
}

EXAMPLES = [
    (
        profiles.income_debt_by_gender,
        SHOP_TABLES,
        "string amount amount",
        {
            ("Female", 100.01, 150),
            ("female", 0, 100),
            ("Male", 300, 100),
            (None, None, None),
        },
    ),
    (
        profiles.credit_tier_by_age,
        SHOP_TABLES,
        "string string bigint",
        [
            ("60+", "Excellent (800+)", 2),
            ("18-25", "Poor (<580)", 1),
            ("26-39", "Fair (580-669)", 1),
            ("40-59", "Very Good (740-799)", 1),
            ("60+", "Good (670-739)", 1),
        ],
    ),
    (
        profiles.credit_age_pivot,
        SHOP_TABLES,
        "string bigint bigint bigint bigint",
        [
            ("Poor (<580)", 1, 0, 0, 0),
            ("Fair (580-669)", 0, 1, 0, 0),
            ("Good (670-739)", 0, 0, 0, 1),
            ("Very Good (740-799)", 0, 0, 1, 0),
            ("Excellent (800+)", 0, 0, 0, 2),
        ],
    ),
    (
        profiles.risky_users,
        SHOP_TABLES,
        "bigint amount int amount",
        [(2, 300, 580, 100.01)],
    ),
    (
        profiles.high_income_low_debt,
        SHOP_TABLES,
        "bigint amount amount int",
        [(6, 300, 100, 670)],
    ),
    (
        profiles.top_debt_to_income,
        SHOP_TABLES,
        "bigint string amount amount decimal(22,6)",
        [
            (2, "Female", 100.01, 300, 2.9997),
            (6, "Male", 300, 100, 0.333333),
            (1, "Female", 100, 0, 0),
            (5, "Male", 300, None, None),
        ],
    ),
    (
        profiles.cards_by_brand,
        SHOP_TABLES,
        "string bigint",
        {("Visa", 1), ("visa", 1), ("Amex", 1), ("Mastercard", 1), (None, 1)},
    ),
    (
        spending.txns_in_range,
        SHOP_TABLES,
        "bigint amount time",
        [
            (133, 100, "2018-07-12"),
            (2, 100, "2018-07-12 00:01:59"),
            (3, 500, "2018-07-12 23:59:59"),
        ],
    ),
    (
        spending.frequent_low_spenders,
        JANUARY_TABLES,
        "bigint string int int bigint total amount",
        [(1, None, None, None, 2, 0.01, 0.01)],
    ),
    (
        spending.top_spenders_nested,
        SHOP_TABLES,
        "string string array<struct<spending_rank:int,user_id:bigint,total_spent:decimal(22,2)>>"
        " double",
        {
            ("Female", "18-29", ((1, 1, 699.99), (2, 2, 699.99)), 769.989),
            ("Male", "50+", ((1, 6, 0.5),), 769.989),
            *(("Female", age_group, (), 769.989) for age_group in ("30-49", "50+")),
            *(("Male", age_group, (), 769.989) for age_group in ("18-29", "30-49")),
        },
    ),
    (
        spending.last_large_txn_debt_free,
        SHOP_TABLES,
        "time",
        [("2018-07-12 23:59:59",)],
    ),
    (
        spending.spend_by_age_bracket,
        SHOP_TABLES,
        "string string string",
        [("25-34", "$1,399.98", "$280.00"), ("55-64", "$0.50", "$0.25")],
    ),
    (
        spending.avg_txn_by_brand,
        SHOP_TABLES,
        "string bigint amount",
        [
            *[("Amex", 1, 699.99), ("Visa", 4, 175), ("Mastercard", 2, 0.25)],
            *[(None, 1, -5), ("visa", 1, None)],
        ],
    ),
    (
        spending.spend_by_gender,
        SHOP_TABLES,
        "string bigint total amount",
        [("Female", 6, 1399.98, 280), ("Male", 2, 0.5, 0.25)],
    ),
    (
        spending.brand_spend_rank,
        SHOP_TABLES,
        "string bigint total int",
        [
            *[
                ("Amex", 1, 699.99, 1),
                ("Visa", 4, 699.99, 1),
                ("Mastercard", 2, 0.5, 3),
            ],
            *[(None, 1, -5, 4), ("visa", 1, None, 5)],
        ],
    ),
    (
        spending.txn_tier_by_card_type,
        SHOP_TABLES,
        "string string bigint total amount",
        [
            (None, "Low Value", 1, -5, -5),
            ("Credit", "High Value", 1, 500, 500),
            ("Credit", "Medium Value", 2, 200, 100),
            ("Credit", "Low Value", 3, 0.49, 0.16),
            ("Debit", "High Value", 1, 699.99, 699.99),
            ("Debit", "Low Value", 1, None, None),
        ],
    ),
    (
        spending.top_categories_per_brand,
        SHOP_TABLES,
        "string string bigint total int",
        [
            ("Visa", None, 1, 500, 1),
            ("Visa", "Food", 2, 200, 2),
            ("Amex", "Food", 1, 699.99, 1),
        ],
    ),
    (
        spending.credit_utilization,
        SHOP_TABLES,
        "bigint bigint int total decimal(22,4) bigint",
        [(1, 1, 400, 699.99, 1.75, 1)],
    ),
    (
        spending.spend_by_geography,
        TRAVEL_TABLES,
        "string string string string bigint bigint total",
        {
            ("all", None, None, None, 10, 1, 77.98),
            ("unplaced", None, None, None, 2, 1, -64),
            *(
                (level, *location[:depth], *[None] * (3 - depth), *metrics)
                for depth, level in enumerate(("state", "city", "zip"), start=1)
                for location, metrics in (
                    (("QA", "X", "1"), (3, 1, -48)),
                    (("QB", "X", "2"), (2, 1, 127.99)),
                    (("QC", None, "3"), (1, 1, 63.99)),
                    ((None, None, "4"), (2, 1, -2)),
                )
            ),
        },
    ),
    (
        screens.out_of_state_runs,
        TRAVEL_TABLES,
        "bigint bigint string time time bigint bigint total bigint",
        {
            (1, 1, "QA", "2019-01-01", "2019-01-01", 1, 1, 64, None),
            (3, 1, "QA", "2019-01-03", "2019-01-03", 2, 2, 127.98, 86400),
        },
    ),
    (
        screens.match_refunds,
        TRAVEL_TABLES,
        "bigint bigint bigint amount bigint time amount string",
        {
            (4, 1, 1, 64, 1, "2019-01-01", 64, "full"),
            (7, 1, 1, 40, 5, "2019-01-03", 63.99, "excess"),
            (8, 1, 1, 24, 5, "2019-01-03", 63.99, "excess"),
            (9, 2, 1, 1, 2, "2019-01-02", 8, "partial"),
            (10, 7, None, 1, None, None, None, "unmatched"),
        },
    ),
    (
        screens.duplicate_charges,
        SHOP_TABLES,
        "bigint bigint bigint bigint amount time bigint",
        [(2, 133, 1, 1, 100, "2018-07-12 00:01:59", 119)],
    ),
    (
        screens.unusual_spenders,
        SHOP_TABLES,
        "bigint string bigint amount amount",
        [(1, "Female", 1, 500, 175)],
    ),
    (
        screens.fraud_watchlist,
        SHOP_TABLES,
        "bigint bigint bigint bigint bigint int",
        [(2, 0, 0, 0, 1, 1), (99, 1, 0, 0, 0, 1)],
    ),
    (
        screens.error_rates_by_channel,
        SHOP_TABLES,
        "string string bigint total bigint double",
        {
            ("Chip", "PIN", 2, 600, 3, 0.666667),
            ("Chip", "CVV", 1, 100, 3, 0.333333),
            (None, "PIN", 1, None, 6, 0.166667),
        },
    ),
    (
        trends.monthly_yoy_all,
        TREND_TABLES,
        "string int bigint bigint total amount total percent",
        [
            ("2014-01", 2014, 2, 1, 150, 75, 50, 50),
            ("2014-02", 2014, 1, 1, 99.95, 99.95, -0.05, -0.1),
            ("2014-03", 2014, 1, 0, None, None, None, None),
        ],
    ),
    (
        trends.latest_year_kpis,
        TREND_TABLES,
        "int string percent percent total",
        [(2014, "2014-01", 25, 50, 249.95)],
    ),
    (
        trends.yoy_metric_series,
        TREND_TABLES,
        "string string total percent boolean",
        [
            (month, metric, value, *yoy_change)
            for month, values, yoy_change in (
                ("2014-01", (150, 2, 1), (50, False)),
                ("2014-02", (99.95, 1, 1), (-0.1, True)),
                ("2014-03", (None, 1, 0), (None, False)),
            )
            for metric, value in zip(("spend", "transactions", "customers"), values)
        ],
    ),
    (
        trends.monthly_gross_spend,
        SHOP_TABLES,
        "string total",
        [("2016-01", 0.5), ("2018-07", 700.01), ("2019-10", 699.99), ("2019-12", 15)],
    ),
    (
        trends.available_years,
        SHOP_TABLES,
        "int boolean",
        [(2019, True), (2018, False), (2016, False)],
    ),
    (
        estimates.sample_spend_accuracy,
        SHOP_TABLES,
        "string bigint bigint total total double",
        [
            ("2016-01", 1, 0, 0.5, 0, -1),
            ("2018-07", 4, 1, 699.99, 13300, 18.000271),
            ("2019-10", 2, 0, 699.99, 0, -1),
            ("2019-12", 2, 0, 5, 0, -1),
        ],
    ),
    (
        lifecycle.churn_detail,
        SHOP_TABLES,
        "bigint string int int amount amount time int bigint whole bigint string",
        [
            (6, "Male", 60, 670, 300, 100, "2016-01-01", 1460, 2, 1, 1, "Churned"),
            (1, "Female", 25, 579, 100, 0, "2018-07-13", 536, 4, 700, 1, "Churned"),
            (2, "Female", 26, 580, 100.01, 300, "2019-10-01", 91, 2, 700, 2, "At Risk"),
        ],
    ),
    (lifecycle.churn_kpis, SHOP_TABLES, "whole whole whole bigint", [(701, 700, 0, 3)]),
    (lifecycle.winback_list, SHOP_TABLES, "bigint int int whole", [(2, 26, 91, 700)]),
    (
        lifecycle.churn_transitions,
        SHOP_TABLES,
        "int string string bigint",
        [
            (2016, "New", "At Risk", 1),
            (2017, "At Risk", "Churned", 1),
            (2018, "Churned", "Churned", 1),
            (2018, "New", "At Risk", 1),
            (2019, "At Risk", "Churned", 1),
            (2019, "Churned", "Churned", 1),
            (2019, "New", "At Risk", 1),
        ],
    ),
    (
        lifecycle.cohort_retention,
        SHOP_TABLES,
        "int int bigint double total",
        [
            (2016, 2016, 1, 1, 0.5),
            *((2016, year, 0, 0, None) for year in (2017, 2018, 2019)),
            (2018, 2018, 1, 1, 699.99),
            (2018, 2019, 0, 0, None),
            (2019, 2019, 2, 1, 694.99),
        ],
    ),
    (
        audits.check_foreign_keys,
        SHOP_TABLES,
        "string bigint bigint",
        {
            ("users.location", 1, 1),
            ("cards.client_id", 5, 1),
            ("card_transactions.card_id", 10, 1),
            ("card_transactions.mcc", 5, 1),
            ("card_transactions.zip", 0, 0),
            ("transaction_errors.transaction_id", 5, 1),
        },
    ),
    (
        audits.check_dependencies,
        SHOP_TABLES,
        "string string bigint",
        {
            ("zip_place", "00611", 2),
            ("merchant_place", "2", 2),
            ("location_address", "1.000000,1.000000", 2),
        },
    ),
    (
        audits.reconcile_delivery,
        SHOP_TABLES,
        "string bigint string string string",
        {
            ("users", 1, "gender", "Female", "female"),
            ("users", 1, "total_debt", "0.00", None),
        },
    ),
]


def as_written(value):
    """Normalize a collected value to the format of the expected rows in EXAMPLES."""
    if isinstance(value, Decimal | float):
        return round(float(value), 6)
    if isinstance(value, datetime):
        return str(value).removesuffix(" 00:00:00")
    return tuple(map(as_written, value)) if isinstance(value, tuple | list) else value


@pytest.mark.parametrize(
    ("report", "tables", "types", "expected"),
    EXAMPLES,
    ids=[case[0].__name__ for case in EXAMPLES],
)
def test_report_returns_expected_types_and_rows(
    spark, tmp_path, report, tables, types, expected
):
    """Row order is checked when `expected` is a list and ignored when it is a set."""
    result_df = report(spark, write_tables(tmp_path, **tables))
    assert [dtype for _, dtype in result_df.dtypes] == [
        TYPES.get(name, name) for name in types.split()
    ]
    collection_type = list if isinstance(expected, list) else Counter
    assert collection_type(as_written(result_df.collect())) == collection_type(expected)
