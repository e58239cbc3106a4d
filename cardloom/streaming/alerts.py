"""Streaming fraud detection jobs for incoming transactions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    inline,
    sequence,
    struct,
    unix_date,
    when,
)

from cardloom.functions.dates import truncate_to_day
from cardloom.functions.money import AMOUNT_TYPE, TOTAL_TYPE, to_cents, to_dollars
from cardloom.jobs.merging import filter_new_rows
from cardloom.model import TRANSACTION_FEED, TRANSACTIONS
from cardloom.operators import screens
from cardloom.operators.joins import build_key_prefilter
from cardloom.operators.normalize import build_transactions, conform
from cardloom.operators.sequences import with_previous_transaction
from cardloom.operators.totals import client_totals
from cardloom.streaming.job import StreamJob
from cardloom.streaming.state import HistoryTable, UpsertTable

# Target number of (card, day) aggregate rows per task in the window aggregation.
CARD_DAYS_PER_TASK = 200_000


class RapidAlerts(StreamJob):
    """Maintains alerts for payments made within two minutes of the previous one on the same card.

    Late-arriving payments are ordered by event time. They can raise an alert for themselves or for
    the next payment, and they can retract the next payment's alert.
    """

    reads = TRANSACTIONS
    look_back = screens.RAPID_MINUTES * 60

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.payments = HistoryTable(self.database.table("payments"), dated_by="date")
        self.alerts = UpsertTable(
            self.database.table("rapid_alerts"),
            "id bigint, card_id bigint, current_merchant_id bigint, "
            "current_trans_time timestamp_ntz, prev_trans_time timestamp_ntz, "
            f"current_amount {AMOUNT_TYPE}, prev_amount {AMOUNT_TYPE}, amount_diff {AMOUNT_TYPE}",
            key=["id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = (
            batch_df.dropna(subset=["date", "card_id"])
            .filter(col("amount") > 0)
            .select("id", "card_id", "date", "amount", "merchant_id")
        )
        new_df = self.payments.add(payments_df, batch_id)
        history_df = self.payments.near(new_df, "card_id", days=1)
        flagged_df = history_df.withColumn("is_new", col("batch") == batch_id)
        lagged_df = with_previous_transaction(
            flagged_df, self.look_back, "amount", "merchant_id", "is_new"
        )

        is_alert = screens.is_rapid_alert().eqNullSafe(True)
        may_have_changed = when(col("is_new"), is_alert).otherwise(col("prev_is_new"))
        updates_df = lagged_df.filter(may_have_changed).select(
            *screens.rapid_alert_columns(), is_alert.alias("is_alert")
        )
        self.alerts.upsert(updates_df, batch_id, remove=~col("is_alert"))

    def result(self) -> DataFrame:
        return self.alerts.read()


class SpikeAlerts(StreamJob):
    """Emits one alert per incoming transaction that is far above its client's baseline mean.

    Baselines are computed from `transactions` on the first run and reused on later runs.
    """

    reads = TRANSACTION_FEED

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transactions: DataFrame,
        cards: DataFrame,
        factor: float = screens.SPIKE_FACTOR,
    ):
        super().__init__(spark, folder)
        thresholds = self.database.table("card_thresholds")
        if not thresholds.exists():
            totals_df = client_totals(transactions, cards)
            thresholds.replace(screens.card_thresholds(cards, totals_df, factor))
        self.thresholds = thresholds.read()
        self.seen = self.database.table("seen_transactions")
        self.alerts = self._table(
            "spike_alerts",
            f"id bigint, card_id bigint, client_id bigint, amount {AMOUNT_TYPE}, client_mean {AMOUNT_TYPE}",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = build_transactions(conform(batch_df)).select(
            "id", "card_id", "amount"
        )
        unseen_df = filter_new_rows(incoming_df, self.seen, ["id"], keys_from=batch_df)
        self.seen.append(unseen_df.sortWithinPartitions("id"), batch_id)
        new_df = self.seen.read(batch_id)
        spikes_df = screens.filter_above_threshold(
            new_df, self.thresholds.filter(build_key_prefilter(new_df, "card_id"))
        )
        self.alerts.append(spikes_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class CardVelocity(StreamJob):
    """Maintains the sliding windows in which a card has more than `above` transactions.

    A window starts at every midnight. Transactions are pre-aggregated by card and day before they
    are fanned out to their windows, so even a hot card adds only a few rows per day.
    """

    reads = TRANSACTIONS
    ignores = ("id", "use_chip", "merchant_id", "zip", "mcc")
    rereads_batch = False

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = 7, above: int = 2
    ):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.above = above
        self.card_days = HistoryTable(self.database.table("card_days"), dated_by="day")
        self.busy_windows = UpsertTable(
            self.database.table("busy_windows"),
            f"card_id bigint, window_start date, transaction_count bigint, total_amount {TOTAL_TYPE}",
            key=["card_id", "window_start"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = (
            batch_df.dropna(subset=["date", "card_id"])
            .groupBy("card_id", truncate_to_day("date").alias("day"))
            .agg(
                count("*").alias("transactions"),
                F.sum(to_cents("amount")).alias("cents"),
            )
        )
        has_history = self.card_days.table.exists()
        new_df, stats = self.card_days.add_measured(daily_df, batch_id, "card_id")
        combined_df, row_count = new_df, stats.rows
        if has_history:
            history_df = self.card_days.near(
                new_df, "card_id", 2 * self.window_days, stats
            )
            prior_df = self._for_this_batch(history_df.filter(col("batch") != batch_id))
            combined_df = new_df.unionByName(prior_df)
            row_count = stats.rows + prior_df.count()
        changed_df = self._blocks(combined_df, row_count).filter(
            col("last_batch") == batch_id
        )
        windows_df = changed_df.select("card_id", inline("windows"))
        self.busy_windows.upsert(
            windows_df.filter(col("transaction_count") > self.above), batch_id
        )

    def result(self) -> DataFrame:
        return self.busy_windows.read()

    def _blocks(self, daily_df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Aggregate, per card, the `windows` that start in each block of `window_days` days.

        Each daily row is replicated to at most two blocks instead of to each of its windows. Blocks
        use far more memory than their input rows use on disk, so the input is repartitioned by size
        before aggregation. `row_count` is the number of rows in `daily_df`, if already known.
        """
        window_days = self.window_days
        epoch_day = unix_date("day")
        block_ids = sequence(
            floor((epoch_day - window_days + 1) / window_days),
            floor(epoch_day / window_days),
        )
        block_start = date_from_unix_date((col("block") * window_days).cast("int"))
        row_count = daily_df.count() if row_count is None else row_count
        num_partitions = max(1, math.ceil(row_count / CARD_DAYS_PER_TASK))

        def aggregate_window(start_offset: int) -> Column:
            in_window = col("offset").between(
                start_offset, start_offset + window_days - 1
            )
            return struct(
                date_add(block_start, start_offset).alias("window_start"),
                F.sum(when(in_window, col("transactions"))).alias("transaction_count"),
                to_dollars(F.sum(when(in_window, col("cents")))).alias("total_amount"),
            )

        return (
            daily_df.withColumn("block", explode(block_ids))
            .repartition(num_partitions, "card_id", "block")
            .withColumn("offset", datediff("day", block_start))
            .groupBy("card_id", "block")
            .agg(
                F.max("batch").alias("last_batch"),
                F.sum("transactions").alias("transactions"),
                array(*map(aggregate_window, range(window_days))).alias("windows"),
            )
            .filter(col("transactions") > self.above)
        )
