"""Month-over-month (MoM) and year-over-year (YoY) spending trend reports."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import panels, totals, trends
from cardloom.operators.trends import REPORT_YEAR
from cardloom.plans.warehouse import Source, Warehouse


def monthly_mom(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly transaction count, active customers and spend, with the MoM spend change."""
    return trends.monthly_mom(Warehouse.of(spark, source).monthly_activity)


def monthly_yoy_year(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR, **options
) -> DataFrame:
    """Return monthly YoY changes for `year`, reading only that year and the previous one."""
    warehouse = Warehouse.of(spark, source)
    yoy_txns = trends.filter_yoy_period(warehouse.transactions_by_day, year)
    return trends.monthly_yoy_year(
        totals.monthly_activity(yoy_txns, warehouse.cards), year, **options
    )


def monthly_yoy_all(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return monthly YoY changes for all reporting years."""
    return trends.monthly_yoy_all(
        Warehouse.of(spark, source).monthly_activity, **options
    )


def monthly_rolling_cumulative(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly spend with its rolling average and cumulative total."""
    return trends.monthly_rolling_cumulative(Warehouse.of(spark, source).monthly_totals)


def monthly_gross_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross spend (sum of absolute amounts) by month."""
    return trends.monthly_gross_spend(Warehouse.of(spark, source).transactions)


def yoy_kpis(spark: SparkSession, source: Source, year: int = REPORT_YEAR) -> DataFrame:
    """Return the peak spend month and YoY growth KPIs for `year`."""
    warehouse = Warehouse.of(spark, source)
    yoy_txns = trends.filter_yoy_period(warehouse.transactions_by_day, year)
    monthly_spend = trends.monthly_spend(
        totals.monthly_totals(yoy_txns, warehouse.cards)
    )
    return panels.yoy_kpis(trends.with_yoy_change(monthly_spend), year)


def available_years(
    spark: SparkSession, source: Source, from_year: int = trends.FIRST_COMPARED_YEAR
) -> DataFrame:
    """Return the years available for YoY comparison."""
    warehouse = Warehouse.of(spark, source)
    years = trends.get_active_years(warehouse.transactions, warehouse.cards)
    return panels.available_years(years.filter(years["year"] >= from_year))


def latest_year_kpis(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return the peak spend month, YoY growth and total spend for the latest year."""
    return panels.latest_year_kpis(monthly_yoy_all(spark, source, **options))


def yoy_metric_series(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Return a year's monthly spend, transaction count and customer count as chart series."""
    return panels.yoy_metric_series(monthly_yoy_all(spark, source), year)
