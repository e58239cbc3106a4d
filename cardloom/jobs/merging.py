"""Idempotent jobs that merge a new delivery into existing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from cardloom.jobs import report
from cardloom.jobs.loading import KeyRange, control_totals, stage_feed
from cardloom.model import (
    CARDS,
    FEEDS,
    TRANSACTION_ERRORS,
    TRANSACTIONS,
    USERS,
    ZIP_CODES,
    Relation,
)
from cardloom.operators import normalize
from cardloom.operators.frames import literal_rows
from cardloom.operators.joins import build_key_prefilter
from cardloom.operators.normalize import TABLE_SPECS, TableSpec
from cardloom.session import run_concurrently
from cardloom.sources.database import Database
from cardloom.sources.delivery import read_delivered_feed
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import MetadataFactory, Table


def filter_new_rows(
    df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    keys_from: DataFrame | None = None,
    key_range: KeyRange | None = None,
) -> DataFrame:
    """Return the rows whose key is not already in the table.

    `keys_from` is a cheap-to-compute DataFrame containing every integer value of the first key
    column in `df`. It limits the table scan to that key range, which skips most of the table if
    keys increase over time, and filters out most other keys before the shuffle. Passing
    `key_range` avoids an extra pass over `keys_from`.
    """
    if not table.exists():
        return df
    existing_keys = table.read().select(*key_columns)
    if keys_from is not None:
        count, min_key, max_key = (
            key_range or keys_from.agg(KeyRange.measure(key_columns[0])).first()[0]
        )
        is_in_range = col(key_columns[0]).between(min_key, max_key)
        existing_keys = existing_keys.filter(
            is_in_range & build_key_prefilter(keys_from, key_columns[0], count=count)
        )
    return df.join(existing_keys, list(key_columns), "left_anti")


def insert_missing(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    keys_from: DataFrame | None = None,
    note: MetadataFactory | None = None,
    key_range: KeyRange | None = None,
) -> int:
    """Append the rows selected by `filter_new_rows` and return the inserted row count."""
    return table.append(
        filter_new_rows(df, table, key_columns, keys_from, key_range),
        note=note or (lambda added_count: report(table.name, added=added_count)),
    )


def append_new_transactions(feed: DataFrame, table: Table) -> int:
    """Append the feed's transactions with new ids and return the inserted row count."""
    return insert_missing(
        table,
        normalize.build_transactions(normalize.conform(feed)),
        TRANSACTIONS.key,
        keys_from=feed,
        note=lambda added_count: report(
            table.name, added=added_count, lines_skipped=feed.count() - added_count
        ),
    )


def merge_zip_codes(feed: DataFrame, table: Table) -> int:
    """Insert new zip codes from a transaction feed and return the inserted row count."""
    return insert_missing(
        table, normalize.build_zip_codes(normalize.conform(feed)), ZIP_CODES.key
    )


def upsert(
    table: Table, df: DataFrame, ids: DataFrame, note: MetadataFactory | None = None
) -> int:
    """Replace the existing rows matching `ids` with `df` and return the table's new row count."""
    if table.exists():
        unchanged_df = table.read().join(ids.select("id").distinct(), "id", "left_anti")
        df = unchanged_df.unionByName(df)
    return table.replace(
        df, note=note or (lambda row_count: report(table.name, rows=row_count))
    )


def upsert_users(feed: DataFrame, table: Table) -> int:
    """Upsert users from the feed and return the table's new row count."""
    return upsert(table, normalize.build_users(normalize.conform(feed)), feed)


def merge_delivery(
    spark: SparkSession,
    delivery: str,
    database: str,
    namespace: str = "cardloom",
    multiline: bool | None = None,
) -> DataFrame:
    """Merge all three feeds into a loaded database, reading each CSV file by its own header.

    Users and cards are upserted. All other tables only insert rows with new keys, so an
    interrupted merge is safe to rerun. Returns the updated `control_totals` with each table's
    `added_rows` and `replaced_rows`.
    """
    target = Database(spark, database)

    def read_and_stage_feed(feed: Relation) -> tuple[str, tuple]:
        feed_df = read_delivered_feed(spark, delivery, feed, multiline, by_header=True)
        return feed.name, stage_feed(feed_df, feed.name)

    def merge_table(spec: TableSpec) -> tuple[str, int, int]:
        table = target.table_to_extend(spec.table)
        return table.name, *_merge_feed_records(
            table, spec, *staged_feeds[spec.feed.name]
        )

    staged_feeds = dict(run_concurrently(spark, read_and_stage_feed, FEEDS))
    count_columns = ("added_rows", "replaced_rows")
    changes = literal_rows(
        spark,
        ["table_name", *count_columns],
        run_concurrently(spark, merge_table, TABLE_SPECS.values()),
    )
    target.create_tables(namespace)
    totals = control_totals(target).join(changes, "table_name", "left")
    count_exprs = (
        zeroifnull(name).cast("bigint").alias(name) for name in count_columns
    )
    return totals.select("table_name", "row_count", *count_exprs, "money_total")


def _merge_feed_records(
    table: Table,
    spec: TableSpec,
    staged_df: DataFrame,
    key_range: KeyRange,
    issue_counts: dict[str, int],
) -> tuple[int, int]:
    """Merge conformed feed records into a table and return the (added, replaced) row counts."""
    df = spec.build(staged_df)
    key_columns = spec.table.key

    def build_metadata(accepted_count: int) -> dict:
        # A record can produce any number of error rows, so that table has no skipped-line count.
        tracks_skipped_lines = spec.table is not TRANSACTION_ERRORS
        skip_metrics = (
            {"lines_skipped": key_range.rows - accepted_count}
            if tracks_skipped_lines
            else {}
        )
        return report(
            table.name, taken=accepted_count, **skip_metrics, problems=issue_counts
        )

    if spec.table in (USERS, CARDS):
        count_before = table.read().count()
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("taken"))
        added_count = (
            upsert(
                table, df, staged_df, lambda _: build_metadata(observation.get["taken"])
            )
            - count_before
        )
        return added_count, observation.get["taken"] - added_count
    if spec.table is TRANSACTIONS:
        return (
            insert_missing(
                table,
                df,
                key_columns,
                keys_from=staged_df,
                note=build_metadata,
                key_range=key_range,
            ),
            0,
        )
    if spec.table is TRANSACTION_ERRORS:
        # Materialize the errors so they can supply the lookup ids without rescanning the feed.
        df = materialize(df, "errors")
        return (
            insert_missing(table, df, key_columns, keys_from=df, note=build_metadata),
            0,
        )
    return insert_missing(table, df, key_columns, note=build_metadata), 0
