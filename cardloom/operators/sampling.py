"""Deterministic transaction sampling and the accuracy of sample-based estimates."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from cardloom.functions.dates import month_label, truncate_to_month
from cardloom.functions.money import TOTAL_TYPE, sum_money

# Sample one in 133 transactions, capped at 100,000 rows.
SAMPLE_STEP = 133
SAMPLE_SIZE = 100_000

_QUANTILE_ACCURACY = 10_000


def is_sampled(step: int = SAMPLE_STEP) -> Column:
    return col("id") % step == 0


def sample_by_id_modulo(transactions: DataFrame, step: int = SAMPLE_STEP) -> DataFrame:
    """Return transactions whose id is a multiple of `step`."""
    return transactions.filter(is_sampled(step))


def systematic_sample(
    transactions: DataFrame, step: int = SAMPLE_STEP, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return transactions whose id is a multiple of `step`, limited to the `size` lowest ids.

    A sorted limit sends up to `size` rows from every task to a single task. To reduce that cost,
    candidates are first filtered by a conservative upper bound on the largest id needed.
    """
    candidates = sample_by_id_modulo(transactions, step)
    count, previous_count = candidates.count(), None
    while count > 2 * size and count != previous_count:
        quantile = size / count + 2 / _QUANTILE_ACCURACY
        (upper_bound,) = candidates.approxQuantile(
            "id", [quantile], 1 / _QUANTILE_ACCURACY
        )
        # approxQuantile returns a double, which can round a very large id down.
        candidates = candidates.filter(
            col("id") <= math.ceil(math.nextafter(upper_bound, math.inf))
        )
        count, previous_count = candidates.count(), count
    return candidates if count <= size else candidates.orderBy("id").limit(size)


def sample_spend_accuracy(
    transactions: DataFrame, step: int = SAMPLE_STEP
) -> DataFrame:
    """Compare actual monthly spend with the estimate from every `step`-th id, in one scan."""
    amount = coalesce("amount", lit(0))
    sampled_spend = sum_money(when(is_sampled(step), amount).otherwise(0))
    monthly_totals = (
        transactions.filter(col("date").isNotNull())
        .groupBy(truncate_to_month("date").alias("month"))
        .agg(
            F.count("*").alias("total_transactions"),
            count_if(is_sampled(step)).alias("sample_transactions"),
            sum_money(amount).alias("total_spend"),
            (sampled_spend * step).cast(TOTAL_TYPE).alias("estimated_spend"),
        )
    )
    error = (col("estimated_spend") - col("total_spend")).cast("double")
    return monthly_totals.withColumns(
        {
            "month": month_label("month"),
            "relative_error": try_divide(error, F.abs("total_spend")),
        }
    ).orderBy("month")
