"""Client profile reports: income, debt, credit scores and card holdings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from cardloom.functions.bands import (
    AGE_GROUPS,
    CREDIT_GRADES,
    CREDIT_TIERS,
    HOLDING_TIERS,
    Bands,
    list_position,
)
from cardloom.functions.money import AMOUNT_TYPE, exact_mean, safe_divide


def _overall_mean(users: DataFrame, column: str) -> Column:
    """Return the mean as a scalar subquery. Spark computes all of a plan's means in one scan."""
    return users.select(exact_mean(column)).scalar()


def income_debt_by_gender(users: DataFrame) -> DataFrame:
    """Compute mean yearly income and mean debt per gender. Gender values are not normalized."""
    return users.groupBy("gender").agg(
        exact_mean("yearly_income").cast(AMOUNT_TYPE).alias("avg_income"),
        exact_mean("total_debt").cast(AMOUNT_TYPE).alias("avg_debt"),
    )


def debt_by_credit_group(users: DataFrame) -> DataFrame:
    """Compute mean debt and score for users strictly above and strictly below the mean score.

    Both groups are always returned. An empty group has null aggregates.
    """
    score = col("credit_score")
    mean_score = col("mean_score")
    group_conditions = {
        "Above average credit score": score > mean_score,
        "Below average credit score": score < mean_score,
    }
    group_structs = [
        struct(
            lit(label).alias("credit_score_group"),
            exact_mean(when(in_group, col("total_debt")))
            .cast(AMOUNT_TYPE)
            .alias("avg_debt"),
            F.round(exact_mean(when(in_group, score)))
            .cast("int")
            .alias("avg_credit_score"),
        )
        for label, in_group in group_conditions.items()
    ]
    return (
        users.withColumn("mean_score", _overall_mean(users, "credit_score"))
        .agg(array(*group_structs).alias("groups"))
        .select(inline("groups"))
    )


def credit_tier_by_age(
    users: DataFrame, age_bands: Bands = AGE_GROUPS, credit_bands: Bands = CREDIT_TIERS
) -> DataFrame:
    """Count users per age group and credit tier, ordered by each combination's minimum age."""
    return (
        users.groupBy(
            age_bands.of("current_age").alias("age_group"),
            credit_bands.of("credit_score").alias("credit_tier"),
        )
        .agg(count("*").alias("num_users"), F.min("current_age").alias("youngest"))
        .orderBy("youngest", "credit_tier")
        .drop("youngest")
    )


def risky_users(users: DataFrame) -> DataFrame:
    """Return users with above-average debt and a below-average credit score, highest debt first."""
    return (
        users.filter(col("total_debt") > _overall_mean(users, "total_debt"))
        .filter(col("credit_score") < _overall_mean(users, "credit_score"))
        .select("id", "total_debt", "credit_score", "yearly_income")
        .orderBy(desc("total_debt"), "id")
    )


def top_debt_to_income(users: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` users by debt-to-income ratio, among those with positive income."""
    ratio = safe_divide("total_debt", "yearly_income").cast("decimal(22,6)")
    return (
        users.filter(col("yearly_income") > 0)
        .select(
            "id",
            "gender",
            "yearly_income",
            "total_debt",
            ratio.alias("debt_to_income_ratio"),
        )
        .orderBy(desc("debt_to_income_ratio"), "id")
        .limit(k)
    )


def high_income_low_debt(users: DataFrame) -> DataFrame:
    """Return users with above-average income and below-average debt, highest income first."""
    return (
        users.filter(col("yearly_income") > _overall_mean(users, "yearly_income"))
        .filter(col("total_debt") < _overall_mean(users, "total_debt"))
        .select("id", "yearly_income", "total_debt", "credit_score")
        .orderBy(desc("yearly_income"), "id")
    )


def cards_by_brand(cards: DataFrame) -> DataFrame:
    """Count cards per brand."""
    return cards.groupBy("card_brand").agg(count("*").alias("total_cards"))


def holding_credit_matrix(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute user count and mean debt per card holding tier and credit grade.

    Users without cards match no explicit range, so they fall through to `High Holdings`.
    """
    card_counts = cards.groupBy(col("client_id").alias("id")).agg(
        count("*").alias("cards_held")
    )
    return (
        users.join(card_counts, "id", "left")
        .groupBy(
            HOLDING_TIERS.of("cards_held").alias("holding_tier"),
            CREDIT_GRADES.of("credit_score").alias("credit_tier"),
        )
        .agg(
            count("*").alias("customer_count"),
            exact_mean("total_debt").cast("decimal(16,6)").alias("avg_debt_level"),
        )
        .orderBy(
            list_position("holding_tier", HOLDING_TIERS.labels).desc(),
            list_position("credit_tier", CREDIT_GRADES.labels),
        )
    )
