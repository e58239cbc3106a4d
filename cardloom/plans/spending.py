"""Spending reports."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import geography, panels, spending
from cardloom.plans.warehouse import Source, Warehouse


def txns_in_range(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return all transactions within a time range."""
    return spending.txns_in_range(
        Warehouse.of(spark, source).transactions_by_day, **options
    )


def large_txns_with_card(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return large transactions enriched with card brand, type and owner."""
    warehouse = Warehouse.of(spark, source)
    return spending.large_txns_with_card(
        warehouse.transactions,
        warehouse.cards,
        hot_cards=warehouse.hot_cards,
        **options
    )


def spend_rank_by_age(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Rank users by total spend within each age group."""
    warehouse = Warehouse.of(spark, source)
    return spending.spend_rank_by_age(
        warehouse.client_totals, warehouse.users, **options
    )


def user_period_summary(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Summarize spend per user for a period and register the `user_period_summary` temp view."""
    summary = Warehouse.of(spark, source).summary_of(**options)
    summary.createOrReplaceTempView("user_period_summary")
    return summary


def frequent_low_spenders(
    spark: SparkSession, source: Source, k: int = 10, **period
) -> DataFrame:
    """Return a period's top `k` users with above-average frequency and below-average spend."""
    return spending.frequent_low_spenders(
        Warehouse.of(spark, source).summary_of(**period), k
    )


def top_spenders_by_segment(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Return the top spenders for each gender and age group."""
    warehouse = Warehouse.of(spark, source)
    return spending.top_spenders_by_segment(
        warehouse.client_totals, warehouse.users, **options
    )


def top_spenders_nested(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` spenders as one ranked array per gender and age group."""
    return panels.top_spenders_nested(top_spenders_by_segment(spark, source, k=k))


def top_zips(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return the ZIP codes with the highest total spend."""
    warehouse = Warehouse.of(spark, source)
    return spending.top_zips(warehouse.transactions, warehouse.zip_codes, **options)


def spend_by_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up spend and customer counts by state, city and ZIP code, with a grand total."""
    warehouse = Warehouse.of(spark, source)
    return geography.spend_by_geography(
        warehouse.transactions, warehouse.cards, warehouse.zip_codes
    )


def last_large_txn_debt_free(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Return the timestamp of the latest large transaction by a debt-free user."""
    warehouse = Warehouse.of(spark, source)
    return spending.last_large_txn_debt_free(
        warehouse.transactions, warehouse.cards, warehouse.users, **options
    )


def spend_by_age_bracket(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return total spend and average transaction amount by age bracket."""
    warehouse = Warehouse.of(spark, source)
    return spending.spend_by_age_bracket(
        warehouse.client_totals, warehouse.users, **options
    )


def spend_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction count, total spend and average amount by gender."""
    warehouse = Warehouse.of(spark, source)
    return spending.spend_by_gender(warehouse.client_totals, warehouse.users)


def avg_txn_by_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average transaction amount by card brand."""
    return spending.avg_txn_by_brand(Warehouse.of(spark, source).brand_totals)


def brand_spend_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank card brands by total spend."""
    return spending.brand_spend_rank(Warehouse.of(spark, source).brand_totals)


def brand_spend_over(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Aggregate large transactions by card brand."""
    warehouse = Warehouse.of(spark, source)
    return spending.brand_spend_over(warehouse.transactions, warehouse.cards, **options)


def txn_tier_by_card_type(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Aggregate transactions by card type and value tier (low, medium or high)."""
    warehouse = Warehouse.of(spark, source)
    return spending.txn_tier_by_card_type(
        warehouse.transactions, warehouse.cards, **options
    )


def credit_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return each credit card's peak monthly credit utilization."""
    warehouse = Warehouse.of(spark, source)
    return spending.credit_utilization(warehouse.transactions, warehouse.cards)


def top_categories_per_brand(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Return the top merchant categories by spend for each card brand."""
    warehouse = Warehouse.of(spark, source)
    return spending.top_categories_per_brand(
        warehouse.transactions, warehouse.cards, warehouse.categories, **options
    )


def top_categories_gross(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return the top merchant categories by gross spend (sum of absolute amounts)."""
    warehouse = Warehouse.of(spark, source)
    return spending.top_categories_gross(
        warehouse.transactions, warehouse.categories, **options
    )
