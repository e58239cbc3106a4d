"""Batch jobs that publish multiple reports in one run."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.functions.dates import timestamp_literal
from cardloom.jobs import report
from cardloom.operators.frames import literal_rows
from cardloom.operators.joins import HotKeys, select_card_columns
from cardloom.operators.sampling import is_sampled, systematic_sample
from cardloom.operators.screens import (
    RAPID_END,
    RAPID_START,
    find_high_value_transactions,
)
from cardloom.operators.spending import (
    CARD_DETAIL_COLUMNS,
    LIST_END,
    LIST_START,
    SIZE_TIER_THRESHOLDS,
    SUMMARY_END,
    SUMMARY_START,
)
from cardloom.operators.totals import (
    card_and_zip_totals,
    week_month_and_category_totals,
)
from cardloom.plans import lifecycle, profiles, screens, spending, trends
from cardloom.plans.estimates import SAMPLE_TABLE
from cardloom.plans.warehouse import Source, Warehouse
from cardloom.session import run_concurrently
from cardloom.sources.database import Database
from cardloom.sources.scratch import materialize

Report = Callable[[SparkSession, Source], DataFrame]

ANALYSIS_REPORTS: tuple[Report, ...] = (
    profiles.income_debt_by_gender,
    profiles.debt_by_credit_group,
    profiles.credit_tier_by_age,
    profiles.risky_users,
    profiles.top_debt_to_income,
    profiles.high_income_low_debt,
    profiles.cards_by_brand,
    profiles.holding_credit_matrix,
    lifecycle.rfm_segments,
    lifecycle.churn_four_tier,
    screens.amount_spike_alerts,
    screens.rapid_txn_alerts,
    screens.weekly_count_outliers,
    screens.unusual_spenders,
    trends.monthly_mom,
    spending.txns_in_range,
    spending.large_txns_with_card,
    spending.spend_rank_by_age,
    spending.user_period_summary,
    spending.frequent_low_spenders,
    spending.top_spenders_by_segment,
    spending.top_zips,
    spending.last_large_txn_debt_free,
    spending.spend_by_age_bracket,
    spending.avg_txn_by_brand,
    spending.spend_by_gender,
    spending.brand_spend_rank,
    spending.txn_tier_by_card_type,
    spending.top_categories_per_brand,
    spending.brand_spend_over,
)
_AMOUNT_THRESHOLD_REPORTS = (
    spending.last_large_txn_debt_free,
    spending.txn_tier_by_card_type,
    spending.brand_spend_over,
)


def bind_reports(
    data: Warehouse, *reports: Report
) -> dict[str, Callable[[], DataFrame]]:
    """Bind report functions to a warehouse, keyed by name, for use with `export_reports`."""
    return {
        report_fn.__name__: partial(report_fn, data.spark, data)
        for report_fn in reports
    }


def export_reports(
    reports: Mapping[str, Callable[[], DataFrame]],
    target: Database,
    file_format: str = "parquet",
) -> dict[str, int]:
    """Run reports concurrently, overwrite the table named after each, and return row counts."""

    def export_report(name: str) -> int:
        row_count = target.table(name, file_format).replace(reports[name]())
        report(name, rows=row_count)
        return row_count

    return dict(zip(reports, run_concurrently(target.spark, export_report, reports)))


def publish_analysis_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the transaction sample and all `ANALYSIS_REPORTS`, and return each report's row count.

    `user_period_summary` and `rapid_txn_alerts` are also registered as views.
    """
    data = Warehouse.of(spark, source)
    reports = bind_reports(data, *ANALYSIS_REPORTS)
    for bound_reports in run_concurrently(
        spark, lambda bind: bind(data), (_from_totals, _from_excerpt)
    ):
        reports |= bound_reports
    row_counts = export_reports(reports, Database.at(spark, output))
    del row_counts[SAMPLE_TABLE]
    counts_df = literal_rows(spark, ["report", "row_count"], row_counts.items())
    return counts_df.withColumn("row_count", col("row_count").cast("bigint"))


def _from_totals(data: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Aggregate transactions once, set the totals on `data`, and bind reports needing other inputs.

    The totals also identify the hot keys. The high-value reports share a single join to the cards.
    """
    card_totals, zip_totals = card_and_zip_totals(
        data.transactions, SIZE_TIER_THRESHOLDS
    )
    enriched_totals = card_totals.join(
        select_card_columns(data.cards, *CARD_DETAIL_COLUMNS), "card_id"
    ).drop("card_id")
    card_totals_data = data.with_transactions(
        materialize(enriched_totals, "owned_totals")
    )
    card_totals_data.precompute("client_totals", "brand_totals")
    data.client_totals, data.brand_totals = (
        card_totals_data.client_totals,
        card_totals_data.brand_totals,
    )
    data.hot_cards = HotKeys(card_totals, ["card_id"], weight="transactions")

    high_value_df = find_high_value_transactions(
        data.transactions, data.cards, data.client_totals, data.hot_cards
    )
    high_value_df = materialize(high_value_df, "high")
    above_mean_data = data.with_transactions(
        high_value_df.filter("is_above_mean").drop(*CARD_DETAIL_COLUMNS)
    )
    above_mean_data.client_totals, above_mean_data.hot_cards = (
        data.client_totals,
        data.hot_cards,
    )
    above_mean_data.hot_zips = HotKeys(zip_totals, ["zip"], weight="transactions")
    return (
        bind_reports(card_totals_data, *_AMOUNT_THRESHOLD_REPORTS)
        | bind_reports(data.with_transactions(zip_totals), spending.top_zips)
        | bind_reports(
            data.with_transactions(high_value_df), spending.large_txns_with_card
        )
        | bind_reports(
            above_mean_data, screens.amount_spike_alerts, screens.unusual_spenders
        )
        | _bind_breakdown_reports(data)
    )


def _bind_breakdown_reports(data: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Bind the weekly, monthly and category reports, which share one scan and one join."""
    weekly_totals, monthly_totals, category_totals = week_month_and_category_totals(
        data.transactions, data.cards, data.hot_cards
    )
    return (
        bind_reports(
            data.with_transactions(weekly_totals), screens.weekly_count_outliers
        )
        | bind_reports(data.with_transactions(monthly_totals), trends.monthly_mom)
        | bind_reports(
            data.with_transactions(category_totals), spending.top_categories_per_brand
        )
    )


def _from_excerpt(data: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Bind the sample and the date-range reports, selecting their input rows in a single scan.

    Most of those rows are only needed for the one-year rapid transaction alert period, so the much
    smaller subset used by the other reports is materialized separately.
    """
    event_time = col("date")
    is_in_subset = (
        is_sampled()
        | event_time.between(timestamp_literal(LIST_START), timestamp_literal(LIST_END))
        | event_time.between(
            timestamp_literal(SUMMARY_START), timestamp_literal(SUMMARY_END)
        )
    )
    is_in_alert_period = event_time.between(
        timestamp_literal(RAPID_START), timestamp_literal(RAPID_END)
    )
    prefiltered_df = materialize(
        data.transactions.filter(is_in_subset | is_in_alert_period), "year"
    )
    subset_df = materialize(prefiltered_df.filter(is_in_subset), "excerpt")
    subset_data = data.with_transactions(subset_df).precompute("period_summary")
    reports = (
        spending.txns_in_range,
        spending.user_period_summary,
        spending.frequent_low_spenders,
    )
    return (
        {SAMPLE_TABLE: partial(systematic_sample, subset_df)}
        | bind_reports(subset_data, *reports)
        | bind_reports(data.with_transactions(prefiltered_df), screens.rapid_txn_alerts)
    )
