"""Dry runs that merge a delivery into a copy of each table and report the changes.

Feeds are read from `delivery`, which defaults to the database directory. The merged copy is
written to `output`, and the source database is not modified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from cardloom.functions.dates import month_label, truncate_to_month
from cardloom.functions.money import sum_money
from cardloom.jobs import merging
from cardloom.model import (
    TRANSACTION_FEED,
    TRANSACTIONS,
    USER_FEED,
    USERS,
    ZIP_CODES,
    Relation,
)
from cardloom.sources.database import Database
from cardloom.sources.delivery import read_delivered_feed
from cardloom.sources.tables import Table


def _dry_run_merge(
    merge_fn: Callable[[DataFrame, Table], int],
    feed: DataFrame,
    relation: Relation,
    database: str,
    output: str | None,
) -> tuple[DataFrame, DataFrame]:
    before_df = Database(feed.sparkSession, database).read(relation)
    table_copy = Database.at(feed.sparkSession, output).table(relation.name)
    table_copy.replace(before_df)
    merge_fn(feed, table_copy)
    return before_df, table_copy.read()


def append_new_transactions(
    spark: SparkSession,
    database: str,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the row count, added row count and total amount per month after the append."""
    feed = read_delivered_feed(spark, delivery or database, TRANSACTION_FEED)
    before_df, after_df = _dry_run_merge(
        merging.append_new_transactions, feed, TRANSACTIONS, database, output
    )
    # The merge is append-only, so a month's added rows are its count after minus its count before.
    combined_df = after_df.select(
        "date", "amount", lit(True).alias("is_after")
    ).unionByName(
        before_df.select("date", lit(False).alias("is_after")), allowMissingColumns=True
    )
    count_after = count_if("is_after")
    count_before = count_if(~col("is_after"))
    return (
        combined_df.groupBy(truncate_to_month("date").alias("month"))
        .agg(
            count_after.alias("row_count"),
            (count_after - count_before).alias("added_rows"),
            sum_money("amount").alias("total_amount"),
        )
        .withColumn("month", month_label("month"))
    )


def merge_zip_codes(
    spark: SparkSession,
    database: str,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the merged zip code table, with inserted rows flagged by `is_new`."""
    feed = read_delivered_feed(spark, delivery or database, TRANSACTION_FEED)
    before_df, after_df = _dry_run_merge(
        merging.merge_zip_codes, feed, ZIP_CODES, database, output
    )
    existing_zips = before_df.select("zip", lit(False).alias("is_new"))
    return after_df.join(existing_zips, "zip", "left").fillna({"is_new": True})


def upsert_users(
    spark: SparkSession,
    database: str,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return each user's main attributes after the upsert, with the `action` applied to the row."""
    feed = read_delivered_feed(spark, delivery or database, USER_FEED)
    before_df, after_df = _dry_run_merge(
        merging.upsert_users, feed, USERS, database, output
    )
    existing_ids = before_df.select("id", lit(True).alias("was_stored"))
    incoming_ids = feed.select("id").distinct().withColumn("in_feed", lit(True))
    action = (
        when(col("in_feed").isNull(), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        after_df.join(existing_ids, "id", "left")
        .join(incoming_ids, "id", "left")
        .withColumn("action", action)
        .select(
            "id", "current_age", "yearly_income", "total_debt", "credit_score", "action"
        )
    )
