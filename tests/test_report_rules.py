"""Edge-case tests for report business rules, using data small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from cardloom.plans import lifecycle, profiles, screens, spending, trends, views
from tests.support import collect_rows, collect_values, write_tables


@pytest.fixture
def database(tmp_path):
    """Return a factory that writes a test database in which user n owns card n by default."""

    def write_database(transactions=(), users=({},) * 8, **extra_tables) -> str:
        tables = {
            "cards": [{"client_id": n + 1} for n in range(len(users))],
            **extra_tables,
        }
        txn_rows = [{"card_id": 1, "amount": 1, **row} for row in transactions]
        return write_tables(tmp_path, users=users, card_transactions=txn_rows, **tables)

    return write_database


def test_equal_scores_leave_both_credit_groups_empty(spark, database):
    result = profiles.debt_by_credit_group(
        spark, database(users=[{"credit_score": 700}] * 3)
    )
    assert collect_rows(result, "avg_debt", "avg_credit_score") == [
        (None, None),
        (None, None),
    ]


def test_user_without_cards_is_classified_as_high_holdings(spark, database):
    result = profiles.holding_credit_matrix(spark, database(users=[{}], cards=[]))
    assert collect_rows(result) == [("High Holdings", "Fair/Poor", 1, None)]


def test_amount_threshold_is_exclusive_for_large_txns_and_inclusive_for_brands(
    spark, database
):
    source = database([{"amount": 100}])
    assert spending.large_txns_with_card(spark, source).isEmpty()
    assert collect_values(
        spending.brand_spend_over(spark, source), "total_transactions"
    ) == [1]


def test_tied_spenders_share_rank_but_top_k_breaks_ties(spark, database):
    source = database(
        [{"card_id": card, "amount": n} for card, n in ((3, 50), (2, 50), (1, 40))]
    )
    ranked_df = spending.spend_rank_by_age(spark, source)
    assert collect_rows(ranked_df, "id", "spending_rank") == [(2, 1), (3, 1), (1, 3)]
    top_df = spending.top_spenders_by_segment(spark, source, k=2)
    assert collect_rows(top_df, "user_id", "spending_rank") == [(2, 1), (3, 2)]


def test_zip_with_refunds_ranks_above_zip_without_transactions(spark, database):
    source = database(
        [{"zip": "2", "amount": -5}], zip_codes=[{"zip": "1"}, {"zip": "2"}]
    )
    assert collect_values(spending.top_zips(spark, source), "total_amount") == [
        "$-5.00",
        None,
    ]


def test_spike_alert_requires_amount_above_threshold_and_known_zip(spark, database):
    def make_transactions(card_id, last_amount, zip_code):
        baseline = [{"card_id": card_id, "amount": 1}] * 9
        return [*baseline, {"card_id": card_id, "amount": last_amount, "zip": zip_code}]

    # A $9 transaction after nine $1 transactions is exactly five times the mean.
    transactions = (
        make_transactions(1, 9, "1")
        + make_transactions(2, "9.01", "1")
        + make_transactions(3, 50, None)
    )
    source = database(transactions, zip_codes=[{"zip": "1"}])
    assert collect_values(screens.amount_spike_alerts(spark, source), "client_id") == [
        2
    ]


def test_rapid_alerts_require_short_gap_and_different_amount_and_merchant(
    spark, database
):
    start = datetime(2019, 5, 1, 10, 59)

    def make_pair(card_id, gap_seconds, **overrides):
        first = {"card_id": card_id, "date": start, "amount": 1, "merchant_id": 1}
        second = {
            "date": start + timedelta(seconds=gap_seconds),
            "amount": 2,
            "merchant_id": 2,
        }
        return [first, {**first, **second, **overrides}]

    flagged = make_pair(1, 119) + make_pair(None, 0)
    unflagged = (
        make_pair(2, 120) + make_pair(3, 9, amount=1) + make_pair(4, 9, merchant_id=1)
    )
    unflagged += make_pair(5, 9, merchant_id=None) + make_pair(6, 9, amount=-2)
    alerts_df = screens.rapid_txn_alerts(spark, database(flagged + unflagged))
    assert sorted(collect_values(alerts_df, "id")) == [2, 4]


def test_week_at_exactly_three_standard_deviations_is_not_an_outlier(spark, database):
    def make_transactions(card_id, baseline_weeks, peak_count):
        weeks = [*range(1, baseline_weeks + 1), *[0] * peak_count]
        return [
            {"card_id": card_id, "date": datetime(2019, 1, 6) + timedelta(7 * w)}
            for w in weeks
        ]

    source = database(
        make_transactions(1, 10, 5)
        + make_transactions(2, 9, 5)
        + make_transactions(3, 0, 5)
    )
    outliers_df = screens.weekly_count_outliers(spark, source)
    assert collect_rows(outliers_df, "client_id", "week_number", "z_score") == [
        (1, 1, 3.16)
    ]


def test_yoy_change_is_computed_before_year_filter(spark, database):
    source = database(
        {"date": datetime(year, month, 1), "amount": amount}
        for year, amount in ((2017, 100), (2018, 110))
        for month in range(1, 13)
    )
    assert (
        collect_values(trends.monthly_yoy_year(spark, source), "yoy_pct_change")
        == [10] * 12
    )
    prefiltered_df = trends.monthly_yoy_year(spark, source, filter_first=True)
    assert collect_values(prefiltered_df, "yoy_pct_change") == [None] * 12
    assert collect_rows(trends.yoy_kpis(spark, source)) == [("2018-01", 10, 10)]


def test_rolling_averages_and_running_totals_skip_missing_months(spark, database):
    monthly_spend = {1: 10, 2: 20, 6: 30, 7: 40}
    source = database(
        {"date": datetime(2019, m, 1), "amount": n} for m, n in monthly_spend.items()
    )
    result = trends.monthly_rolling_cumulative(spark, source)
    expected = [(10, 10), (15, 30), (20, 60), (30, 100)]
    assert collect_rows(result, "rolling_3mo_avg", "cumulative_spend") == expected


def test_rfm_assigns_remainder_rows_to_first_quintiles(spark, database):
    source = database(
        {"card_id": n, "date": datetime(2019, 12, 31 - n)} for n in range(1, 8)
    )

    def get_recency_scores(**options):
        segments_df = lifecycle.rfm_segments(spark, source, **options)
        return collect_values(segments_df.orderBy("client_id"), "r_score")

    assert get_recency_scores() == [1, 1, 2, 2, 3, 4, 5]
    assert get_recency_scores(recent_is_best=True) == [5, 4, 3, 2, 2, 1, 1]


def test_days_inactive_uses_current_date_when_as_of_is_none(spark, database):
    source = database([{"date": "2019-12-31 23:59:59"}])
    (days,) = collect_values(
        lifecycle.churn_four_tier(spark, source, as_of=None), "days_inactive"
    )
    assert abs(days - (date.today() - date(2019, 12, 31)).days) <= 1


def test_churn_summary_rounds_half_up_and_segment_plan_rounds_half_even(
    spark, database
):
    source = database(
        [{"card_id": card_id, "amount": "10.50"} for card_id in (1, 2)],
        users=[{"credit_score": 700}, {"credit_score": 701}],
    )
    assert collect_rows(lifecycle.churn_summary(spark, source)) == [
        ("Active", 2, 701, 22)
    ]
    segment_plan_df = lifecycle.churn_segment_plan(spark, source)
    assert collect_rows(
        segment_plan_df, "activity_status", "avg_credit", "customer_pct"
    ) == [
        ("Churned", 0, 0),
        ("At Risk", 0, 0),
        ("Active", 700, 100),
    ]


def test_run_sql_binds_parameters_and_propagates_errors(spark, database):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    source = database(
        [{"date": "2019-01-31 23:59:59"}], users=[{"gender": payload}, {}]
    )
    named_df = views.run_sql(
        spark, source, "SELECT id FROM users WHERE gender = :g", {"g": payload}
    )
    assert collect_rows(named_df) == [(1,)]
    positional_df = views.run_sql(
        spark, source, "SELECT total_spent + ? FROM user_period_summary", [1]
    )
    assert collect_rows(positional_df) == [(Decimal(2),)]
    with pytest.raises(AnalysisException):
        views.run_sql(spark, source, "SELECT nothing FROM rapid_txn_alerts")
