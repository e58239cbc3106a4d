"""Customer lifecycle metrics: RFM segmentation, churn and cohort retention.

Inputs named `*_totals` come from the matching functions in `cardloom.operators.totals`. `as_of` is
the reference date for measuring inactivity; None means today.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from cardloom.functions.bands import (
    CHURN_STATUSES,
    CHURN_TIERS,
    RFM_SEGMENTS,
    Bands,
    list_position,
)
from cardloom.functions.dates import days_since
from cardloom.functions.money import WHOLE_DOLLARS_TYPE, exact_mean, safe_divide
from cardloom.operators.joins import join_users
from cardloom.operators.ranking import with_ntiles
from cardloom.operators.totals import net_spend

AS_OF = "2019-12-31"
RFM_TILES = 5

_MAX_DAY_SENTINEL = 2**31


def rfm_measures(client_totals: DataFrame, as_of: str | None = AS_OF) -> DataFrame:
    """Return each client's recency (negative before `as_of`), frequency and monetary value."""
    return client_totals.select(
        "client_id",
        (-days_since("last_date", as_of)).alias("recency_days"),
        col("transactions").alias("frequency"),
        net_spend().alias("monetary"),
    )


def rfm_segments(
    client_totals: DataFrame,
    users: DataFrame,
    as_of: str | None = AS_OF,
    recent_is_best: bool = False,
) -> DataFrame:
    """Score clients from 1 to 5 by exact quintile of each RFM measure and assign a segment.

    The top frequency and spend quintiles score 5. The most recent quintile scores 1, unless
    `recent_is_best` is set. Clients missing from `users` are included in scoring, then dropped.
    """
    recency = col("recency_days")
    rank_exprs = {
        "r_score": (
            recency if recent_is_best else coalesce(-recency, lit(_MAX_DAY_SENTINEL))
        ),
        "f_score": col("frequency"),
        "m_score": col("monetary") * 100,
    }
    scored = with_ntiles(
        rfm_measures(client_totals, as_of), rank_exprs, "client_id", RFM_TILES
    )
    score_sum = sum(col(score) for score in rank_exprs)
    return (
        join_users(scored, users)
        .select(
            "*",
            safe_divide(score_sum, lit(len(rank_exprs)))
            .cast("decimal(3,2)")
            .alias("rfm_composite"),
            RFM_SEGMENTS.of(score_sum).alias("customer_segment"),
        )
        .orderBy(desc("rfm_composite"), "client_id")
    )


def client_statuses(
    client_totals: DataFrame,
    users: DataFrame,
    as_of: str | None = AS_OF,
    status_bands: Bands = CHURN_STATUSES,
) -> DataFrame:
    """Return the profile, lifetime metrics and `activity_status` of each user with transactions.

    `lifetime_spend` is in whole dollars. A user with no dated transactions is treated as active.
    """
    profile_cols = (
        "gender",
        "current_age",
        "credit_score",
        "yearly_income",
        "total_debt",
    )
    days_inactive = days_since("last_date", as_of)
    return join_users(client_totals, users, *profile_cols).withColumns(
        {
            "last_transaction_date": col("last_date"),
            "days_inactive": days_inactive,
            "lifetime_transactions": col("transactions"),
            "lifetime_spend": net_spend().cast(WHOLE_DOLLARS_TYPE),
            "activity_status": status_bands.of(days_inactive),
        }
    )


def churn_four_tier(
    client_totals: DataFrame, users: DataFrame, as_of: str | None = AS_OF
) -> DataFrame:
    """Classify users as active, cooling, at risk or churned, with top spenders first per tier."""
    return (
        client_statuses(client_totals, users, as_of, CHURN_TIERS)
        .select(
            "client_id",
            "credit_score",
            "yearly_income",
            "days_inactive",
            "lifetime_transactions",
            "lifetime_spend",
            "activity_status",
        )
        .orderBy("activity_status", desc("lifetime_spend"), "client_id")
    )


def churn_detail(
    client_card_usage: DataFrame, users: DataFrame, as_of: str | None = AS_OF
) -> DataFrame:
    """Return each user's profile, lifetime activity and churn status, longest inactive first."""
    return (
        client_statuses(client_card_usage, users, as_of)
        .select(
            "client_id",
            "gender",
            "current_age",
            "credit_score",
            "yearly_income",
            "total_debt",
            "last_transaction_date",
            "days_inactive",
            "lifetime_transactions",
            "lifetime_spend",
            "cards_used",
            "activity_status",
        )
        .orderBy(desc("days_inactive"), "client_id")
    )


def churn_summary(statuses: DataFrame) -> DataFrame:
    """Aggregate `client_statuses` by status: client count, mean credit score and lifetime spend."""
    return (
        statuses.groupBy("activity_status")
        .agg(
            count("*").alias("customer_count"),
            F.round(exact_mean("credit_score")).cast("int").alias("avg_credit_score"),
            F.sum("lifetime_spend").cast(WHOLE_DOLLARS_TYPE).alias("total_spend"),
        )
        .orderBy(list_position("activity_status", CHURN_STATUSES.labels).desc())
    )


def winback_list(statuses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` at-risk clients in `client_statuses` by spend, for win-back outreach."""
    lifetime_spend = coalesce("lifetime_spend", lit(0))
    return (
        statuses.filter(col("activity_status") == "At Risk")
        .select("client_id", "current_age", "days_inactive", "lifetime_spend")
        .orderBy(lifetime_spend.desc(), desc("days_inactive"), "client_id")
        .limit(k)
    )


def churn_transitions(
    yearly_totals: DataFrame,
    users: DataFrame,
    first_year: int = 2013,
    last_year: int = 2019,
) -> DataFrame:
    """Count users by churn status transition between consecutive year ends.

    Each status uses only activity up to that year end. Users with no prior status start as `New`.
    """
    years = range(first_year - 1, last_year + 1)
    last_seen = yearly_totals.groupBy("client_id").agg(
        *(
            F.max(when(col("year") <= year, col("last_date"))).alias(f"by_{year}")
            for year in years
        )
    )

    def get_year_end_status(year: int) -> Column:
        days_inactive = days_since(f"by_{year}", f"{year:04d}-12-31")
        return when(days_inactive.isNotNull(), CHURN_STATUSES.of(days_inactive))

    status_by_year = {year: get_year_end_status(year) for year in years}
    transitions = [
        struct(
            lit(year).alias("year"),
            coalesce(status_by_year[year - 1], lit("New")).alias("from_status"),
            status_by_year[year].alias("to_status"),
        )
        for year in years[1:]
    ]
    return (
        join_users(last_seen, users)
        .select(inline(array(*transitions)))
        .filter(col("to_status").isNotNull())
        .groupBy("year", "from_status", "to_status")
        .agg(count("*").alias("customer_count"))
        .orderBy("year", "from_status", "to_status")
    )


def cohort_retention(yearly_totals: DataFrame) -> DataFrame:
    """Compute yearly retention by first-transaction cohort, including years with no activity."""
    first_year = F.min("year").over(Window.partitionBy("client_id"))
    activity = (
        yearly_totals.filter(col("client_id").isNotNull())
        .withColumn("first_year", first_year)
        .groupBy("first_year", "year")
        .agg(count("*").alias("customers"), F.sum("cents").alias("cents"))
    )
    # Fill gaps: extend each row until the cohort's next active year, or through the final year.
    window = Window.partitionBy("first_year").orderBy("year")
    end_year = coalesce(
        lead("year").over(window) - 1, F.max("year").over(Window.partitionBy())
    )
    spans = activity.withColumns(
        {"until": end_year, "members": first("customers").over(window)}
    )
    customers = when(col("idle") == 0, col("customers")).otherwise(0)
    return (
        spans.withColumn("idle", explode(sequence(lit(0), col("until") - col("year"))))
        .select(
            "first_year",
            (col("year") + col("idle")).alias("year"),
            customers.alias("active_customers"),
            (customers / col("members")).alias("retention"),
            when(col("idle") == 0, net_spend()).alias("total_spend"),
        )
        .orderBy("first_year", "year")
    )
