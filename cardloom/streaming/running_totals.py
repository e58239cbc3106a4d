"""Dashboard aggregates, updated incrementally as transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardloom.functions.bands import CHURN_STATUSES
from cardloom.functions.dates import days_since
from cardloom.model import TRANSACTIONS
from cardloom.operators import totals
from cardloom.operators.joins import build_key_prefilter
from cardloom.operators.lifecycle import AS_OF
from cardloom.operators.trends import monthly_figures
from cardloom.streaming.job import StreamJob
from cardloom.streaming.state import HistoryTable, UpsertTable

_MEASURES_SCHEMA = (
    "transactions bigint, amounts bigint, cents bigint, last_date timestamp_ntz"
)


def _prefilter_cards(batch_df: DataFrame, cards: DataFrame) -> DataFrame:
    return cards.filter(build_key_prefilter(batch_df, "card_id", named=["id"]))


class MonthlyTotals(StreamJob):
    """Maintains monthly transaction counts, spend and exact active customer counts."""

    reads = TRANSACTIONS

    def __init__(self, spark: SparkSession, folder: str, cards: DataFrame):
        super().__init__(spark, folder)
        self.cards = cards
        self.visits = HistoryTable(
            self.database.table("client_visits"), dated_by="month_start"
        )
        self.months = UpsertTable(
            self.database.table("monthly_totals"),
            f"month_start date, {_MEASURES_SCHEMA}, active_customers bigint",
            key=["month_start"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.visits.add(self._client_months(batch_df), batch_id)
        stored_df = self.months.read()
        combined_df = new_df.select(*stored_df.columns, "batch").unionByName(
            stored_df, allowMissingColumns=True
        )
        monthly_df = combined_df.groupBy("month_start").agg(
            *totals.rollup_measures(),
            F.sum("active_customers").alias("active_customers"),
            F.max("batch").alias("last_batch"),
        )
        self.months.upsert(monthly_df.filter(col("last_batch") == batch_id), batch_id)

    def _client_months(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate by month and client. `active_customers` is 1 if no earlier batch has the pair."""
        totals_df = totals.monthly_totals(
            batch_df, _prefilter_cards(batch_df, self.cards), "client_id"
        )
        is_first_occurrence = col("client_id").isNotNull()
        if self.visits.table.exists():
            totals_df = self._for_this_batch(totals_df)
            history_df = self.visits.near(totals_df, "client_id")
            counted_df = history_df.filter(col("active_customers") == 1).select(
                "month_start", "client_id", lit(True).alias("was_counted")
            )
            totals_df = totals_df.join(counted_df, ["month_start", "client_id"], "left")
            is_first_occurrence &= col("was_counted").isNull()
        return totals_df.withColumn(
            "active_customers", is_first_occurrence.cast("bigint")
        ).drop("was_counted")

    def result(self) -> DataFrame:
        return monthly_figures(self.months.read()).drop("year")


class ClientActivity(StreamJob):
    """Maintains each client's last transaction date and lifetime totals.

    Churn status can change over time without new transactions, so it is derived at read time.
    """

    reads = TRANSACTIONS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cards: DataFrame,
        as_of: str | None = AS_OF,
    ):
        super().__init__(spark, folder)
        self.cards = cards.filter(col("client_id").isNotNull())
        self.as_of = as_of
        self.clients = UpsertTable(
            self.database.table("client_activity"),
            f"client_id bigint, {_MEASURES_SCHEMA}",
            key=["client_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._for_this_batch(
            totals.client_totals(batch_df, _prefilter_cards(batch_df, self.cards))
        )
        combined_df = new_df.unionByName(self.clients.read(keys_of=new_df))
        self.clients.upsert(totals.roll_up(combined_df, "client_id"), batch_id)

    def result(self) -> DataFrame:
        return self.clients.read().select(
            "client_id",
            col("last_date").alias("last_transaction_date"),
            col("transactions").alias("lifetime_transactions"),
            totals.net_spend().alias("lifetime_spend"),
            CHURN_STATUSES.of(days_since("last_date", self.as_of)).alias(
                "activity_status"
            ),
        )
