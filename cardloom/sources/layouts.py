"""File layouts that speed up lookups through data skipping, in place of database indexes.

Rows are range-partitioned and sorted on the lookup columns, so Parquet statistics let a lookup
skip nearly every row group. Every sort key ends with the unique `id`, so a skewed card, amount or
timestamp can be spread across many adjacent files.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import DateType, StructField

from cardloom.functions import is_in_literals
from cardloom.functions.dates import (
    truncate_to_day,
    truncate_to_month,
    timestamp_literal,
)
from cardloom.model import TRANSACTIONS
from cardloom.operators.joins import fits_broadcast
from cardloom.sources.files import StoragePath
from cardloom.sources.tables import MetadataFactory, Table

# Spark pushes date filters down to Parquet, but not filters on timestamps without a time zone.
MONTH_COLUMN = "txn_month"
DAY_COLUMN = "txn_day"


class TransactionTable(Table):
    """The fact table. Every write clusters rows by a day column that `read` omits."""

    def read_with_days(self) -> DataFrame:
        """Read the table with `DAY_COLUMN`, which `filter_by_period` and `filter_by_months` prune on."""
        return self._load(None, StructField(DAY_COLUMN, DateType()))

    def _write(
        self,
        rows: DataFrame,
        output_dir: StoragePath,
        partition_by: Sequence[str],
        note: MetadataFactory | None,
    ) -> int:
        # A raw import uses the same table name but stores its dates as strings.
        if ("date", TRANSACTIONS.columns["date"]) in rows.dtypes:
            rows = rows.withColumn(DAY_COLUMN, truncate_to_day("date"))
            if not fits_broadcast(rows):
                rows = rows.repartitionByRange(DAY_COLUMN, "id")
            rows = rows.sortWithinPartitions(DAY_COLUMN, "id")
        return super()._write(rows, output_dir, partition_by, note)


def write_clustered(
    rows: DataFrame,
    table: Table,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> int:
    """Overwrite `table` with `rows`, partitioned by `partition_by` and sorted by `sort_by`."""
    sort_columns = [*partition_by, *sort_by]
    return table.replace(
        rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        partition_by,
    )


def write_by_date(transactions: DataFrame, table: Table) -> int:
    """Write transactions partitioned by month and sorted by time, so `filter_by_period` can prune."""
    dated_df = transactions.withColumns(
        {DAY_COLUMN: truncate_to_day("date"), MONTH_COLUMN: truncate_to_month("date")}
    )
    return write_clustered(dated_df, table, ["date", "id"], [MONTH_COLUMN])


def write_bucketed(
    rows: DataFrame,
    table_name: str,
    path: str,
    bucket_by: str,
    num_buckets: int,
    sort_by: Sequence[str] = (),
) -> None:
    """Create a bucketed catalog table for shuffle-free joins and aggregations on `bucket_by`.

    Each bucket is read by one task, so this suits evenly distributed keys, such as the id of `cards`.
    """
    writer = rows.repartition(num_buckets, bucket_by).write.bucketBy(
        num_buckets, bucket_by
    )
    writer.sortBy(bucket_by, *sort_by).saveAsTable(table_name, "parquet", path=path)


def filter_by_period(
    transactions: DataFrame, start: str, end: str, end_included: bool = False
) -> DataFrame:
    """Return transactions from `start` up to `end`, pruning on the day and month columns if present."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    txn_ts = col("date")
    predicate = (txn_ts >= start_ts) & (
        txn_ts <= end_ts if end_included else txn_ts < end_ts
    )
    if MONTH_COLUMN in transactions.columns:
        predicate &= col(MONTH_COLUMN).between(
            truncate_to_month(start_ts), truncate_to_month(end_ts)
        )
    day_predicate = col(DAY_COLUMN).between(
        truncate_to_day(start_ts), truncate_to_day(end_ts)
    )
    return _prune_by_day(transactions, day_predicate).filter(predicate)


def filter_by_months(transactions: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return transactions in `months`, each given by its first day, pruning by day if possible."""
    day_literals = (
        f"DATE'{month.replace(day=day + 1)}'"
        for month in months
        for day in range(monthrange(month.year, month.month)[1])
    )
    day_predicate = is_in_literals(DAY_COLUMN, day_literals)
    # Compare as strings: a date object with a placeholder year such as 1 can't be passed to the JVM.
    predicate = truncate_to_month("date").cast("string").isin(list(map(str, months)))
    return _prune_by_day(transactions, day_predicate).filter(predicate)


def _prune_by_day(transactions: DataFrame, day_predicate: Column) -> DataFrame:
    """Filter on the day column if present. Externally written files lack it and are never skipped."""
    if DAY_COLUMN not in transactions.columns:
        return transactions
    return transactions.filter(day_predicate | isnull(DAY_COLUMN))
