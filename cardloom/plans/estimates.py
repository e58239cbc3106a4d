"""Reports that trade a documented error for speed: samples, sketches and approximate quantiles."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import estimates, sampling
from cardloom.plans.warehouse import Source, Warehouse
from cardloom.sources.database import Database

SAMPLE_TABLE = "card_transactions_sample"
SKETCH_TABLE = "monthly_customer_sketches"


def systematic_sample(
    spark: SparkSession, source: Source, output: str | None = None, **options
) -> DataFrame:
    """Write a systematic sample of transactions to `output` for exploration and return it."""
    sample = sampling.systematic_sample(
        Warehouse.of(spark, source).transactions, **options
    )
    return Database.at(spark, output).store(SAMPLE_TABLE, sample)


def sample_spend_accuracy(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Measure the error in monthly spending estimated from the sample."""
    return sampling.sample_spend_accuracy(
        Warehouse.of(spark, source).transactions, **options
    )


def approx_active_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct clients per month, per year and overall.

    The underlying monthly sketches are written to `output`.
    """
    warehouse = Warehouse.of(spark, source)
    sketches = estimates.monthly_customer_sketches(
        warehouse.transactions, warehouse.cards
    )
    return estimates.approx_active_customers(
        Database.at(spark, output).store(SKETCH_TABLE, sketches)
    )


def approx_rfm_scores(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores using approximate quintiles."""
    return estimates.approx_rfm_scores(
        Warehouse.of(spark, source).client_totals, **options
    )


def approx_amount_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate transaction amount percentiles per merchant category."""
    return estimates.approx_amount_percentiles(Warehouse.of(spark, source).transactions)
