"""Machine learning reports: risk scoring, segmentation and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.learning import churn, clusters, forecast, fraud, habits
from cardloom.model import FRAUD_LABELS
from cardloom.plans.warehouse import Source, Warehouse
from cardloom.sources.scratch import new_scratch_path


def churn_prediction(
    spark: SparkSession, source: Source, model_path: str | None = None, year: int = 2018
) -> DataFrame:
    """Return each active client's predicted churn risk for the next year and the actual outcome.

    The model is saved to `model_path`, which must not already exist.
    """
    warehouse = Warehouse.of(spark, source)
    model, scores = churn.backtest(
        warehouse.transactions, warehouse.cards, warehouse.users, year
    )
    model.save(spark, model_path or new_scratch_path(spark, "churn_model"))
    return scores


def fraud_prediction(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    cutoff: str = "2019-01-01",
) -> DataFrame:
    """Score transactions from `cutoff` onward with a fraud model trained on earlier labels.

    The model is saved to `model_path`, which must not already exist.
    """
    warehouse = Warehouse.of(spark, source)
    model, scores = fraud.backtest(
        warehouse.transactions,
        warehouse.cards,
        warehouse.errors,
        warehouse.read(FRAUD_LABELS),
        cutoff,
    )
    model.save(spark, model_path or new_scratch_path(spark, "fraud_model"))
    return scores


def rfm_clusters(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Segment clients by clustering their RFM metrics instead of using fixed score bands."""
    warehouse = Warehouse.of(spark, source)
    return clusters.rfm_clusters(
        warehouse.transactions, warehouse.cards, warehouse.users, **options
    )


def category_spend_forecast(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Forecast one year of monthly spend per merchant category from prior years."""
    return forecast.category_spend_forecast(
        Warehouse.of(spark, source).transactions, **options
    )


def learned_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score how anomalous each transaction is for its client and report the reason."""
    warehouse = Warehouse.of(spark, source)
    return habits.anomaly_scores(
        warehouse.transactions, warehouse.cards, warehouse.zip_codes
    )
