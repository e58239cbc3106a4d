"""Monthly user summaries, refreshed incrementally for the months affected by a delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, create_map, lit, zeroifnull

from cardloom.functions.dates import month_label, truncate_to_month
from cardloom.jobs import report
from cardloom.jobs.merging import append_new_transactions
from cardloom.model import CARDS, TRANSACTION_FEED, TRANSACTIONS, USERS
from cardloom.operators.joins import join_users
from cardloom.operators.totals import monthly_totals, net_spend
from cardloom.session import run_concurrently
from cardloom.sources.database import Database
from cardloom.sources.delivery import read_delivered_feed
from cardloom.sources.layouts import filter_by_months


class MonthlySummaries:
    """Transaction count and spend per user and month, stored alongside the database's tables.

    A refresh appends a new version (`edition`) of the stale months, and reads use only the latest
    version of each month. Metadata committed with the rows records which transaction batches were
    processed, so a refresh is idempotent and can run at any time after a merge or ingest.
    Changes to users or cards do not mark any month as stale; call `rebuild` after those.
    """

    def __init__(self, database: Database):
        self.database = database
        self.transactions = database.table_to_extend(TRANSACTIONS)
        self.table = database.table("monthly_summaries")

    def rebuild(self) -> None:
        metadata = {
            "base": self._base(),
            "additions": self.transactions.additions(),
            "months": [],
        }
        self.table.replace(
            self._summary(self.transactions.read(), 0), note=lambda _: metadata
        )

    def refresh(self) -> list[date]:
        """Recompute the summaries for stale months and return those months.

        Falls back to `rebuild` if no summaries exist or the transactions table was overwritten.
        """
        commits = self.table.notes()
        if not commits or commits[0]["base"] != self._base():
            self.rebuild()
            return []
        processed_batches = {name for commit in commits for name in commit["additions"]}
        if not (
            new_batches := [
                name
                for name in self.transactions.additions()
                if name not in processed_batches
            ]
        ):
            return []
        new_transactions = self.transactions.read_additions(new_batches)
        stale_months = sorted(
            new_transactions.agg(collect_set(truncate_to_month("date"))).first()[0]
        )

        def build_metadata(row_count: int) -> dict:
            metrics = report(
                self.table.name, rows=row_count, months=list(map(str, stale_months))
            )
            return {**metrics, "additions": new_batches}

        affected_transactions = filter_by_months(
            self.transactions.read_with_days(), stale_months
        )
        self.table.append(
            self._summary(affected_transactions, len(commits)),
            len(commits),
            build_metadata,
        )
        return stale_months

    def read(self) -> DataFrame:
        """Return each month's latest version; `refreshed` flags those updated since `rebuild`."""
        commits = enumerate(self.table.notes())
        latest_versions = {
            month: version for version, commit in commits for month in commit["months"]
        }
        version_map = create_map(
            *(lit(part) for entry in latest_versions.items() for part in entry)
        )
        current_version = version_map.cast("map<string,int>")[
            col("month_start").cast("string")
        ]
        current_df = self.table.read().filter(
            col("edition") == zeroifnull(current_version)
        )
        return current_df.select(
            "id",
            month_label("month_start").alias("month"),
            "total_transactions",
            "total_spent",
            (col("edition") > 0).alias("refreshed"),
        )

    def _base(self) -> str:
        return self.transactions.location().name

    def _summary(self, transactions: DataFrame, version: int) -> DataFrame:
        totals = monthly_totals(transactions, self.database.read(CARDS), "client_id")
        return join_users(totals, self.database.read(USERS)).select(
            col("client_id").alias("id"),
            "month_start",
            col("transactions").alias("total_transactions"),
            net_spend().alias("total_spent"),
            lit(version).alias("edition"),
        )


def refresh_monthly_summaries(
    spark: SparkSession,
    database: str,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append a delivery's new transactions and return the refreshed monthly summaries.

    The job runs in `output`, first copying any missing input tables from `database`. Set `output`
    to the same path as `database` to update it in place.
    """
    source = Database(spark, database)
    target = Database.at(spark, output)
    missing_tables = [
        table for table in (TRANSACTIONS, CARDS, USERS) if not target.has(table)
    ]
    run_concurrently(
        spark,
        lambda table: target.table(table.name).replace(source.read(table)),
        missing_tables,
    )

    summaries = MonthlySummaries(target)
    summaries.refresh()
    feed = read_delivered_feed(spark, delivery or database, TRANSACTION_FEED)
    append_new_transactions(feed, summaries.transactions)
    summaries.refresh()
    return summaries.read()
