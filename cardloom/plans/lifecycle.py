"""Reports on client value and churn."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import lifecycle, panels
from cardloom.operators.lifecycle import AS_OF
from cardloom.plans.warehouse import Source, Warehouse


def _load_client_statuses(
    spark: SparkSession, source: Source, as_of: str | None
) -> DataFrame:
    warehouse = Warehouse.of(spark, source)
    return lifecycle.client_statuses(warehouse.client_totals, warehouse.users, as_of)


def rfm_segments(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Every client's recency, frequency and monetary scores, and the segment they add up to."""
    warehouse = Warehouse.of(spark, source)
    return lifecycle.rfm_segments(warehouse.client_totals, warehouse.users, **options)


def churn_four_tier(
    spark: SparkSession, source: Source, as_of: str | None = AS_OF
) -> DataFrame:
    """Classify each client into one of four tiers, from active to churned."""
    warehouse = Warehouse.of(spark, source)
    return lifecycle.churn_four_tier(warehouse.client_totals, warehouse.users, as_of)


def churn_detail(
    spark: SparkSession, source: Source, as_of: str | None = AS_OF
) -> DataFrame:
    """Return each client's churn status, profile attributes and lifetime metrics."""
    warehouse = Warehouse.of(spark, source)
    return lifecycle.churn_detail(warehouse.client_card_usage, warehouse.users, as_of)


def churn_summary(
    spark: SparkSession, source: Source, as_of: str | None = AS_OF
) -> DataFrame:
    """Aggregate clients by churn status, omitting statuses with no clients."""
    return lifecycle.churn_summary(_load_client_statuses(spark, source, as_of))


def churn_segment_stats(
    spark: SparkSession, source: Source, as_of: str | None = AS_OF
) -> DataFrame:
    """Return client counts and spending metrics for each of the three churn segments."""
    return panels.churn_segment_stats(_load_client_statuses(spark, source, as_of))


def churn_segment_plan(
    spark: SparkSession, source: Source, as_of: str | None = AS_OF
) -> DataFrame:
    """Return the churn segments with a recommended action for each."""
    return panels.churn_segment_plan(churn_segment_stats(spark, source, as_of))


def churn_kpis(
    spark: SparkSession, source: Source, as_of: str | None = AS_OF
) -> DataFrame:
    """Return churn KPIs: revenue lost, at risk and retained."""
    return panels.churn_kpis(churn_segment_stats(spark, source, as_of))


def winback_list(
    spark: SparkSession, source: Source, as_of: str | None = AS_OF, k: int = 10
) -> DataFrame:
    """Return the top `k` at-risk clients by lifetime spend for win-back outreach."""
    return lifecycle.winback_list(_load_client_statuses(spark, source, as_of), k)


def churn_transitions(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Count client transitions between churn statuses per year."""
    warehouse = Warehouse.of(spark, source)
    return lifecycle.churn_transitions(
        warehouse.yearly_totals, warehouse.users, **options
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly retention per cohort, grouping clients by their first transaction year."""
    return lifecycle.cohort_retention(Warehouse.of(spark, source).yearly_totals)
