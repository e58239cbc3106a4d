"""Churn prediction: identify active clients who will make no transactions the following year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lead,
    lit,
    log,
    log1p,
    make_date,
    month,
    when,
)

from cardloom.learning.risk_model import RiskModel, build_feature_columns
from cardloom.operators.joins import join_users
from cardloom.operators.totals import monthly_totals, rollup_measures
from cardloom.sources.scratch import materialize

# A missing age or credit score is imputed with a typical value.
DEFAULT_AGE = 45
DEFAULT_CREDIT_SCORE = 700

_NON_FEATURE_COLUMNS = ("client_id", "year", "days_inactive", "churned")


def client_years(
    transactions: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Build one example per user for each year in which they were active.

    Features are computed as of year end. Only the `churned` label uses the following year's data.
    """
    year = col("year")
    yearly_totals = (
        monthly_totals(transactions, cards, "client_id")
        .groupBy("client_id", F.year("month_start").alias("year"))
        .agg(
            *rollup_measures(),
            F.min("month_start").alias("first_month"),
            count("*").alias("active_months"),
            F.sum(when(month("month_start") > 9, col("transactions"))).alias(
                "last_quarter"
            ),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy(year)
    year_end = make_date(year, lit(12), lit(31))
    enriched_df = join_users(
        yearly_totals, users, "current_age", "credit_score"
    ).withColumns(
        {
            "days_inactive": datediff(year_end, "last_date"),
            "days_known": datediff(
                "last_date", F.min("first_month").over(client_window)
            )
            + 1,
            "lifetime": F.sum("transactions").over(client_window),
            "year_before": F.sum("transactions").over(
                client_window.rangeBetween(-1, -1)
            ),
            "churned": ~lead(year).over(client_window).eqNullSafe(year + 1),
        }
    )

    daily_rate = col("lifetime") / (col("days_known") + 30)
    features = {
        "idle_share": col("days_inactive") / 365,
        "log_idle_days": log1p("days_inactive"),
        "log_missed_transactions": log1p(daily_rate * col("days_inactive")),
        "log_daily_rate": log(daily_rate),
        "log_transactions": log1p("transactions"),
        "log_last_quarter": log1p("last_quarter"),
        "log_year_before": log1p("year_before"),
        "log_spend": log1p(greatest(col("cents") / 100, lit(0))),
        "log_tenure": log("days_known"),
        "active_share": col("active_months") / 12,
        "relative_age": col("current_age") / DEFAULT_AGE - 1,
        "relative_credit_score": col("credit_score") / DEFAULT_CREDIT_SCORE - 1,
    }
    return enriched_df.select(*_NON_FEATURE_COLUMNS, *build_feature_columns(features))


def train(examples: DataFrame, year: int) -> RiskModel:
    """Train on the `client_years` examples whose label was known by the end of `year`."""
    feature_names = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    return RiskModel.fit(examples.filter(col("year") < year), feature_names, "churned")


def score(examples: DataFrame, model: RiskModel, year: int) -> DataFrame:
    """Return the `churn_score` of each client who was active in `year`."""
    return examples.filter(col("year") == year).select(
        "client_id", "days_inactive", "churned", model.score().alias("churn_score")
    )


def backtest(
    transactions: DataFrame, cards: DataFrame, users: DataFrame, year: int
) -> tuple[RiskModel, DataFrame]:
    """Train a model as of the end of `year` and return it with its scores for that year."""
    examples = materialize(client_years(transactions, cards, users), "client_years")
    model = train(examples, year)
    return model, score(examples, model, year)
