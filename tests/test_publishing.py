"""Tests for the tables and views that publishing jobs create and overwrite on rerun."""

from decimal import Decimal

import pytest

from cardloom.jobs import dashboards, dashboards_sql
from cardloom.jobs.publishing import publish_analysis_reports
from cardloom.jobs.publishing_sql import REPORT_STATEMENTS
from cardloom.plans import screens, spending, trends
from cardloom.plans.estimates import SAMPLE_TABLE
from cardloom.plans.estimates_sql import SYSTEMATIC_SAMPLE
from cardloom.sources.database import Database
from tests.support import assert_matches_sql, same_rows, collect_values, write_tables

STATEMENTS = {
    **REPORT_STATEMENTS,
    SAMPLE_TABLE: SYSTEMATIC_SAMPLE,
    "headline": dashboards_sql.INSIGHTS_DASHBOARD,
}


@pytest.mark.parametrize(
    ("job", "file_format", "tables"),
    [
        (publish_analysis_reports, "parquet", 31),
        (dashboards.combined_dashboard, "json", 11),
        (dashboards.insights_dashboard, "json", 6),
        (dashboards.spenders_dashboard, "json", 2),
    ],
)
def test_rerun_overwrites_all_tables(
    spark, small_tables, odd_tables, tmp_path, job, file_format, tables
):
    job(spark, small_tables, str(tmp_path))
    job(spark, odd_tables, str(tmp_path))
    table_names = [path.name for path in tmp_path.iterdir()]
    assert len(table_names) == tables
    for name in table_names:
        published_df = Database(spark, str(tmp_path)).table(name, file_format).read()
        assert_matches_sql(published_df, STATEMENTS[name], odd_tables)


def test_negative_mean_flags_spikes_below_unusually_high_threshold(spark, tmp_path):
    # The mean is -10, so the spike threshold is -50 and the unusually-high threshold is -20.
    source = write_tables(
        tmp_path / "source",
        users=[{"id": 1}],
        cards=[{"id": 1, "client_id": 1}],
        zip_codes=[{"zip": "00001"}],
        card_transactions=[
            {"id": txn_id, "card_id": 1, "amount": Decimal(amount), "zip": "00001"}
            for txn_id, amount in enumerate((60, -30, -60), start=1)
        ],
    )
    output = Database(spark, f"{tmp_path}/reports")
    publish_analysis_reports(spark, source, output.path)
    assert sorted(
        collect_values(output.table("amount_spike_alerts").read(), "trans_id")
    ) == [1, 2]
    assert collect_values(
        output.table("unusual_spenders").read(), "unusually_high_transactions"
    ) == [1]


@pytest.mark.usefixtures("as_if_huge")
def test_shared_scans_match_standalone_reports_with_nulls_and_duplicate_ids(
    spark, tmp_path
):
    # Synthetic data: card 1 is duplicated with different owners, 2 has no owner, and 3 is missing.
    cards = [
        {"id": 1, "client_id": 1, "card_brand": "Visa", "card_type": "Debit"},
        {"id": 1, "client_id": 2},
        {"id": 2, "card_brand": "Amex"},
    ]
    baseline_weeks = [(f"2018-{month:02d}-15 12:00:00", 900) for month in range(1, 13)]
    peak_week = [(f"2019-06-01 12:00:0{n}", 98 + n) for n in range(6)]
    payments = [
        *baseline_weeks,
        *peak_week,
        (None, 5000),
        ("2019-12-31 23:59:59", None),
    ]
    transactions = [
        {
            "id": n,
            "card_id": card_id,
            "date": ts,
            "amount": amount,
            "merchant_id": n,
            "mcc": n % 2,
        }
        for card_id in (1, 2, 3, None)
        for n, (ts, amount) in enumerate(payments)
    ]
    source = write_tables(
        tmp_path / "source",
        users=[{"id": 1, "total_debt": 0}],
        cards=cards,
        merchant_categories=[{"mcc_code": 1}],
        card_transactions=[*transactions, transactions[0], {"card_id": 1}],
    )
    output = Database(spark, f"{tmp_path}/reports")
    publish_analysis_reports(spark, source, output.path)
    for report in (
        screens.rapid_txn_alerts,
        screens.weekly_count_outliers,
        spending.brand_spend_over,
        spending.large_txns_with_card,
        spending.last_large_txn_debt_free,
        spending.top_categories_per_brand,
        spending.txn_tier_by_card_type,
        trends.monthly_mom,
    ):
        published_df = output.table(report.__name__).read()
        assert not published_df.isEmpty()
        assert same_rows(published_df, report(spark, source))


def test_publishing_registers_both_views(spark, odd_tables):
    session = spark.newSession()
    publish_analysis_reports(session, odd_tables)
    for view in ("user_period_summary", "rapid_txn_alerts"):
        assert_matches_sql(session.table(view), STATEMENTS[view], odd_tables)
