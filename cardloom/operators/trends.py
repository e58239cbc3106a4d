"""Monthly time series.

The inputs are `monthly_totals` and `monthly_activity` from `cardloom.operators.totals`, so the
unpartitioned windows hold one row per calendar month regardless of transaction volume. Lags and
frames are row-based, so a month without transactions shifts the comparison.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from cardloom.functions.dates import month_label, truncate_to_month
from cardloom.functions.money import TOTAL_TYPE, percent_change, safe_divide, sum_money
from cardloom.operators.totals import mean_amount, net_spend, aggregate_totals
from cardloom.sources.layouts import filter_by_period

REPORT_YEAR = 2018
FIRST_COMPARED_YEAR = 2014


def _by_month() -> WindowSpec:
    return Window.orderBy("month")


def monthly_figures(monthly_activity: DataFrame) -> DataFrame:
    """Select the month label and the metrics shared by the monthly reports."""
    return monthly_activity.select(
        month_label("month_start").alias("month"),
        F.year("month_start").alias("year"),
        col("transactions").alias("total_transactions"),
        "active_customers",
        net_spend().alias("total_spend"),
        mean_amount().alias("avg_transaction_size"),
    )


def monthly_spend(monthly_totals: DataFrame) -> DataFrame:
    """Return spending per month without requiring a distinct client count."""
    return monthly_totals.select(
        month_label("month_start").alias("month"),
        F.year("month_start").alias("year"),
        net_spend().alias("total_spend"),
    )


def get_active_years(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each `year` that has a transaction on a known card."""
    return aggregate_totals(
        transactions.withColumn("year", F.year("date")), cards, "year"
    ).select("year")


def filter_yoy_period(transactions: DataFrame, year: int) -> DataFrame:
    """Filter to `year` and the prior year, using a range predicate that allows scan pruning."""
    return filter_by_period(
        transactions, f"{year - 1:04d}-01-01", f"{year + 1:04d}-01-01"
    )


def with_yoy_change(metrics: DataFrame) -> DataFrame:
    """Add the year-over-year change in `total_spend` (12-row lag), in dollars and percent."""
    prior_year_spend = lag("total_spend", 12).over(_by_month())
    return metrics.select(
        "*",
        (col("total_spend") - prior_year_spend)
        .cast(TOTAL_TYPE)
        .alias("yoy_spend_change"),
        percent_change("total_spend", prior_year_spend).alias("yoy_pct_change"),
    )


def monthly_mom(monthly_activity: DataFrame) -> DataFrame:
    """Return monthly metrics with the month-over-month percent change in spending."""
    pct_change = percent_change("total_spend", lag("total_spend").over(_by_month()))
    metrics = monthly_figures(monthly_activity).drop("year")
    return metrics.withColumn("mom_pct_change", pct_change).orderBy("month")


def monthly_yoy_all(
    monthly_activity: DataFrame,
    from_year: int = FIRST_COMPARED_YEAR,
    filter_first: bool = False,
) -> DataFrame:
    """Return monthly metrics with year-over-year changes from `from_year` onward.

    With `filter_first`, earlier months are dropped before the lag, so the changes are null for the
    first twelve rows.
    """
    metrics = monthly_figures(monthly_activity)
    is_in_range = col("year") >= from_year
    yoy_metrics = with_yoy_change(
        metrics.filter(is_in_range) if filter_first else metrics
    )
    return yoy_metrics.filter(is_in_range).orderBy("month")


def monthly_yoy_year(
    monthly_activity: DataFrame, year: int = REPORT_YEAR, filter_first: bool = False
) -> DataFrame:
    """Return monthly metrics with year-over-year changes for a single year."""
    both_years = monthly_activity.filter(F.year("month_start").between(year - 1, year))
    return monthly_yoy_all(both_years, year, filter_first).drop("year")


def monthly_rolling_cumulative(monthly_totals: DataFrame) -> DataFrame:
    """Return monthly spending with its three-month rolling average and running total."""
    rolling_window = _by_month().rowsBetween(-2, Window.currentRow)
    cumulative_window = _by_month().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spend_sum = F.sum("total_spend")
    month_count = count("total_spend")
    rolling_mean = safe_divide(
        spend_sum.over(rolling_window), month_count.over(rolling_window)
    )
    return (
        monthly_spend(monthly_totals)
        .select(
            "month",
            "total_spend",
            rolling_mean.cast(TOTAL_TYPE).alias("rolling_3mo_avg"),
            spend_sum.over(cumulative_window)
            .cast(TOTAL_TYPE)
            .alias("cumulative_spend"),
        )
        .orderBy("month")
    )


def monthly_gross_spend(transactions: DataFrame) -> DataFrame:
    """Return gross spend per month, including unknown cards and counting refunds as positive."""
    return (
        transactions.filter(col("date").isNotNull() & (col("amount") != 0))
        .groupBy(truncate_to_month("date").alias("month_start"))
        .agg(sum_money(F.abs("amount")).alias("total_spending"))
        .select(month_label("month_start").alias("month"), "total_spending")
        .orderBy("month")
    )
