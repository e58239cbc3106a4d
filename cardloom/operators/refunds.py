"""Match each refund to the latest purchase of at least its amount with the same card and merchant.

Joining every refund to every purchase would be quadratic for a high-volume card. Instead, amounts
are bucketed by binary prefix: x > y if and only if x has a 1 at the highest differing bit. A
purchase gets a bucket (`lane`) for each set bit, keyed by that bit and those above it, and a refund
probes the buckets of its unset bits. All purchases there are large enough, so only time is compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    getbit,
    length,
    lit,
    sequence,
    struct,
    when,
)

from cardloom.functions.money import to_cents
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import forward_fill
from cardloom.sources.scratch import materialize

_ACCOUNT_KEYS = ["card_id", "merchant_id"]


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the latest eligible purchase at or before it (highest id on ties).

    `status` compares the purchase's total refunds to its amount: `partial`, `full` or `excess`. A
    refund with no eligible purchase, or with a null card, merchant or date, is `unmatched`.
    """
    matches = materialize(_match_latest_purchases(transactions), "matches")
    refund_totals = matches.groupBy("purchase_id").agg(
        F.sum("refund_amount").alias("refunded")
    )
    matches_with_totals = lookup_join(
        matches, refund_totals, ["purchase_id"], "refund_id", bounded_by=matches
    )
    status = (
        when(col("purchase_id").isNull(), "unmatched")
        .when(col("refunded") < col("purchase_amount"), "partial")
        .when(col("refunded") == col("purchase_amount"), "full")
        .otherwise("excess")
    )
    return (
        transactions.filter(col("amount") < 0)
        .select(
            col("id").alias("refund_id"),
            *_ACCOUNT_KEYS,
            F.abs("amount").alias("refund_amount"),
        )
        .join(matches_with_totals.drop("refund_amount"), "refund_id", "left")
        .withColumn("status", status)
        .drop("refunded")
    )


def _match_latest_purchases(transactions: DataFrame) -> DataFrame:
    is_refund = col("amount") < 0
    purchase = when(~is_refund, struct("date", "id", "amount"))
    candidates = _bucket_match_candidates(transactions).withColumn(
        "is_refund", is_refund
    )
    filled = forward_fill(
        candidates,
        "purchase",
        purchase,
        group=[*_ACCOUNT_KEYS, "lane"],
        order=["date", "is_refund", "id"],
    )
    return (
        filled.filter(is_refund & col("purchase").isNotNull())
        .groupBy(col("id").alias("refund_id"), F.abs("amount").alias("refund_amount"))
        .agg(
            *(
                F.max("purchase")[field].alias(f"purchase_{field}")
                for field in ("id", "date", "amount")
            )
        )
    )


def _bucket_match_candidates(transactions: DataFrame) -> DataFrame:
    """Explode refunds and their candidate purchases into one row per amount bucket (`lane`)."""
    amount = col("amount")
    cents = to_cents("amount")
    valid_txns = transactions.dropna(subset=[*_ACCOUNT_KEYS, "date"])
    account_stats = valid_txns.groupBy(*_ACCOUNT_KEYS).agg(
        F.max(when(amount < 0, col("date"))).alias("last_refund"),
        F.min(when(amount < 0, -cents)).alias("least_refund"),
        F.max(cents).alias("largest"),
    )
    account_stats = materialize(
        account_stats.filter(col("largest") >= col("least_refund")), "accounts"
    )
    is_eligible = (cents >= col("least_refund")) & (col("date") <= col("last_refund"))
    candidates = lookup_join(valid_txns, account_stats, _ACCOUNT_KEYS, "id").filter(
        (amount < 0) | is_eligible
    )

    # The bitwise comparison is strict, so test purchase >= refund as purchase > refund - 1 cent.
    value = when(amount < 0, -cents - 1).otherwise(cents)
    bit = col("bit")
    bit_positions = sequence(lit(0), length(F.bin("largest")) - 1)
    bucket = call_function(
        "shiftleft", call_function("shiftright", value, bit).bitwiseOR(1), bit
    )
    return (
        candidates.withColumn("bit", explode(bit_positions))
        .filter((getbit(value, bit) == 1) == (amount > 0))
        .select("id", *_ACCOUNT_KEYS, "date", "amount", bucket.alias("lane"))
    )
