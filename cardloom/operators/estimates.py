"""Approximate aggregates from mergeable, bounded-size sketches with documented error rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
)

from cardloom.functions.dates import month_label, truncate_to_month
from cardloom.functions.money import AMOUNT_TYPE, to_cents, to_dollars
from cardloom.operators.joins import join_cards
from cardloom.operators.lifecycle import AS_OF, RFM_TILES, rfm_measures

# 2^15 HyperLogLog registers: at most 32 kB per month, with a standard error of 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
AMOUNT_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_customer_sketches(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the monthly count of transactions with a client and an HLL sketch of those clients."""
    dated_txns = transactions.filter(col("date").isNotNull())
    return (
        join_cards(dated_txns, cards.filter(col("client_id").isNotNull()), "client_id")
        .groupBy(truncate_to_month("date").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("client_id", SKETCH_BITS).alias("clients"),
        )
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients by month, year and `all` by merging `monthly_customer_sketches`."""
    month = col("month_start")
    periods = array(month_label(month), date_format(month, "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("transactions").alias("total_transactions"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("active_customers"),
        )
    )


def approx_rfm_scores(client_totals: DataFrame, as_of: str | None = AS_OF) -> DataFrame:
    """Score clients from 1 to 5 using approximate quintile boundaries, avoiding a global sort.

    Ties get the same score, a null measure gets a null score, and the most recent clients score 1.
    """
    clients = rfm_measures(client_totals.filter(col("client_id").isNotNull()), as_of)
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": to_cents("monetary"),
    }
    percentiles = [tile / RFM_TILES for tile in range(1, RFM_TILES)]
    quintiles = [
        percentile_approx(value, percentiles, QUANTILE_ACCURACY).alias(name)
        for name, value in rank_exprs.items()
    ]

    def score(name: str, value: Column) -> Column:
        bounds = col("bounds")[name]
        return 1 + sum(
            (value > bounds[index]).cast("int") for index in range(len(percentiles))
        )

    return clients.withColumn(
        "bounds", clients.select(struct(*quintiles)).scalar()
    ).select(
        *clients.columns,
        *(score(name, value).alias(name) for name, value in rank_exprs.items()),
    )


def approx_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive amounts per merchant category."""
    percentiles = list(AMOUNT_PERCENTILES.values())
    return (
        transactions.filter(col("amount") > 0)
        .groupBy("mcc")
        .agg(
            count("*").alias("total_transactions"),
            percentile_approx(to_cents("amount"), percentiles, QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
        .select(
            "mcc",
            "total_transactions",
            *(
                to_dollars(col("cents")[index]).cast(AMOUNT_TYPE).alias(name)
                for index, name in enumerate(AMOUNT_PERCENTILES)
            ),
        )
    )
