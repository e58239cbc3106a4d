"""Streaming ingestion of the transaction feed into the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.jobs.merging import append_new_transactions
from cardloom.model import LINE_NO, TRANSACTION_FEED, TRANSACTIONS
from cardloom.sources.tables import Table
from cardloom.streaming.job import StreamJob


class TransactionIngest(StreamJob):
    """Cleans and stores the first record for each id, and quarantines records with a null id.

    Records are deduplicated against the fact table itself, so duplicates are detected however late
    they arrive. Pass the `card_transactions` table of an existing database to append to it.
    """

    reads = TRANSACTION_FEED

    def __init__(
        self, spark: SparkSession, folder: str, transactions: Table | None = None
    ):
        super().__init__(spark, folder)
        self.transactions = transactions or self.database.table_to_extend(TRANSACTIONS)
        self.lines_without_id = self._table("lines_without_id", TRANSACTION_FEED.ddl)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantined_df = batch_df.filter(col("id").isNull())
        if dict(batch_df.dtypes)[LINE_NO] != "bigint":
            quarantined_df = quarantined_df.drop(
                LINE_NO
            )  # The source files had no line numbers.
        self.lines_without_id.append(quarantined_df, batch_id)
        append_new_transactions(batch_df, self.transactions)

    def result(self) -> DataFrame:
        return self.transactions.read()
