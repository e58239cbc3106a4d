"""Base aggregates shared by most reports.

*Totals* are rows of grouping keys with four measures that can be rolled up to a coarser grain:

    transactions   transaction count
    amounts        count of non-null amounts
    cents          signed sum of the amounts in cents, null if all amounts are null
    last_date      latest timestamp, null if all dates are null
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, signum, struct, when, year

from cardloom.functions import ColumnOrName
from cardloom.functions.dates import truncate_to_day, truncate_to_month, sunday_week
from cardloom.functions.money import AMOUNT_TYPE, safe_divide, to_cents, to_dollars
from cardloom.operators.joins import (
    HotKeys,
    select_card_columns,
    fits_broadcast,
    join_cards,
)
from cardloom.sources.scratch import materialize, materialize_partitioned


def rollup_measures() -> list[Column]:
    return [
        F.sum("transactions").alias("transactions"),
        F.sum("amounts").alias("amounts"),
        F.sum("cents").alias("cents"),
        F.max("last_date").alias("last_date"),
    ]


def roll_up(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return totals.groupBy(*keys).agg(*rollup_measures())


def net_spend() -> Column:
    """Return the net spend of a totals row in dollars."""
    return to_dollars("cents")


def mean_amount() -> Column:
    """Return the mean amount of a totals row, rounded to the cent."""
    return safe_divide(net_spend(), "amounts").cast(AMOUNT_TYPE)


def as_totals(transactions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Project each transaction to `keys` and the totals measures, preserving existing measures."""
    if "cents" in transactions.columns:
        return transactions.select(
            *keys, "transactions", "amounts", "cents", "last_date"
        )
    return transactions.select(
        *keys,
        lit(1).alias("transactions"),
        col("amount").isNotNull().cast("int").alias("amounts"),
        to_cents("amount").alias("cents"),
        col("date").alias("last_date"),
    )


def card_and_zip_totals(
    transactions: DataFrame, thresholds: Iterable[int]
) -> tuple[DataFrame, DataFrame]:
    """Materialize totals per `card_id` and amount bucket, and totals per `zip`, in a single scan.

    Amounts are bucketed as below, equal to or above each threshold, and each row keeps its minimum
    `amount`. A report that compares amounts only against these thresholds gets the same result from
    the card totals as from individual transactions.
    """
    signs = (signum(col("amount") - threshold) for threshold in thresholds)
    bucketed = as_totals(
        transactions, "card_id", "zip", "amount", struct(*signs).alias("sides")
    )
    grouped = bucketed.groupingSets(
        [["card_id", "sides"], ["zip"]], "card_id", "sides", "zip"
    )
    is_zip_total = (grouping("zip") == 0).alias("is_of_zip")
    totals = grouped.agg(
        is_zip_total, F.min("amount").alias("amount"), *rollup_measures()
    )
    totals = materialize(totals.drop("sides"), "totals")
    return (
        totals.filter(~col("is_of_zip")).drop("is_of_zip", "zip"),
        totals.filter(col("is_of_zip")).drop("is_of_zip", "card_id"),
    )


def week_month_and_category_totals(
    transactions: DataFrame, cards: DataFrame, hot_cards: HotKeys
) -> list[DataFrame]:
    """Materialize totals for transactions on known cards at three grains, in one scan and one join.

    The grains are `client_id` and week number, `client_id` and month, and `card_brand` and `mcc`.
    Timestamps are truncated to the day, and `date` holds each group's latest day. A report grouped
    by those weeks or months gets the same result from these totals as from individual transactions.
    """
    truncated = transactions.withColumn("date", truncate_to_day("date"))
    joined = join_cards(
        truncated, cards, "client_id", "card_brand", hot_cards=hot_cards
    )
    enriched = joined.withColumns(
        {"week": sunday_week("date"), "month": truncate_to_month("date")}
    )
    keys = ("client_id", "week", "month", "card_brand", "mcc")
    grouping_sets = [
        ["client_id", "week"],
        ["client_id", "month"],
        ["card_brand", "mcc"],
    ]
    grouped = as_totals(enriched, *keys).groupingSets(grouping_sets, *keys)
    set_index = (
        when(grouping("week") == 0, 0).when(grouping("month") == 0, 1).otherwise(2)
    )
    aggregated = grouped.agg(set_index.alias("kind"), *rollup_measures()).drop(
        "week", "month"
    )
    # Co-locate each client's rows in one file so downstream aggregations by client use less memory.
    totals = materialize_partitioned(
        aggregated.repartition("client_id"), "kind", "breakdowns"
    )
    totals = totals.withColumn("date", col("last_date"))
    return [
        totals.filter(col("kind") == i).drop("kind") for i in range(len(grouping_sets))
    ]


def aggregate_totals(
    transactions: DataFrame, cards: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate transactions on known cards by `keys`, which may be columns of either table.

    If the cards table is too large to broadcast, transactions are pre-aggregated per card before
    the join, which avoids skew from hot cards. `transactions` may also be per-card totals, or
    totals without a `card_id`, which are treated as already joined to their cards.
    """
    return roll_up(partial_totals(transactions, cards, *keys), *keys)


def partial_totals(transactions: DataFrame, cards: DataFrame, *keys: str) -> DataFrame:
    """Return the partial totals that `aggregate_totals` rolls up, for custom grouping."""
    txn_cols = transactions.columns
    if "cents" in txn_cols and "card_id" not in txn_cols:
        return as_totals(transactions, *keys)
    txn_keys = [
        "card_id",
        *(key for key in keys if key in txn_cols and key != "card_id"),
    ]
    known_cards = select_card_columns(
        cards, *(key for key in keys if key not in txn_cols)
    )
    partials = as_totals(transactions, *txn_keys)
    if not fits_broadcast(known_cards):
        partials = roll_up(partials, *txn_keys)
    return partials.join(known_cards, "card_id")


def client_totals(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return totals per `client_id`. Cards without an owner are grouped under a null id."""
    return aggregate_totals(transactions, cards, "client_id")


def client_card_usage(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return `client_totals` plus `cards_used`, the number of distinct cards each client used."""
    per_card = aggregate_totals(transactions, cards, "client_id", "card_id")
    return per_card.groupBy("client_id").agg(
        *rollup_measures(), count("*").alias("cards_used")
    )


def yearly_totals(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return totals per `client_id` and `year`, excluding null dates."""
    dated = transactions.filter(col("date").isNotNull())
    return aggregate_totals(
        dated.withColumn("year", year("date")), cards, "client_id", "year"
    )


def monthly_totals(transactions: DataFrame, cards: DataFrame, *keys: str) -> DataFrame:
    """Return totals per `month_start` and any additional `keys`, excluding null dates."""
    dated = transactions.filter(col("date").isNotNull())
    return aggregate_totals(
        dated.withColumn("month_start", truncate_to_month("date")),
        cards,
        "month_start",
        *keys,
    )


def monthly_activity(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return `monthly_totals` plus `active_customers`, the exact distinct client count."""
    per_client = monthly_totals(transactions, cards, "client_id")
    return per_client.groupBy("month_start").agg(
        *rollup_measures(), count("client_id").alias("active_customers")
    )
