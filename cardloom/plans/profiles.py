"""Client and card profile reports."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import panels, profiles
from cardloom.plans.warehouse import Source, Warehouse


def income_debt_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Return average income and debt by gender."""
    return profiles.income_debt_by_gender(Warehouse.of(spark, source).users)


def debt_by_credit_group(spark: SparkSession, source: Source) -> DataFrame:
    """Return average debt for users above and below the average credit score."""
    return profiles.debt_by_credit_group(Warehouse.of(spark, source).users)


def credit_tier_by_age(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Count users by age group and credit tier."""
    return profiles.credit_tier_by_age(Warehouse.of(spark, source).users, **options)


def credit_age_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot credit tier counts by age group into a zero-filled matrix for a stacked chart."""
    return panels.credit_age_pivot(credit_tier_by_age(spark, source))


def risky_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with above-average debt and a below-average credit score."""
    return profiles.risky_users(Warehouse.of(spark, source).users)


def top_debt_to_income(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return the users with the highest debt-to-income ratio."""
    return profiles.top_debt_to_income(Warehouse.of(spark, source).users, **options)


def high_income_low_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with above-average income and below-average debt."""
    return profiles.high_income_low_debt(Warehouse.of(spark, source).users)


def cards_by_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Count cards by brand."""
    return profiles.cards_by_brand(Warehouse.of(spark, source).cards)


def holding_credit_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer count and average debt by card-count tier and credit tier."""
    warehouse = Warehouse.of(spark, source)
    return profiles.holding_credit_matrix(warehouse.users, warehouse.cards)
