"""Readers for a delivery: the landing directory for the three feeds and the category files."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.model import (
    CARD_FEED,
    CATEGORY_FILES,
    TRANSACTION_FEED,
    USER_FEED,
    Relation,
)
from cardloom.sources.category_files import read_category_files
from cardloom.sources.csv_files import read_feed
from cardloom.sources.database import Database
from cardloom.sources.files import StoragePath

# File or directory name prefixes that identify each feed in a delivery.
FILE_PREFIXES = {
    USER_FEED.name: ("users",),
    CARD_FEED.name: ("cards",),
    TRANSACTION_FEED.name: ("transactions",),
    CATEGORY_FILES.name: ("mcc", "categories"),
}


def read_delivered_feed(
    spark: SparkSession,
    delivery_path: str,
    feed: Relation,
    multiline: bool | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Read a raw feed from its staging table if the delivery has one, otherwise from its files."""
    staging_db = Database(spark, delivery_path)
    if staging_db.has(feed):
        return staging_db.read(feed)
    files = list_delivered_files(spark, delivery_path, feed)
    if feed is CATEGORY_FILES:
        return read_category_files(spark, [file.as_pattern() for file in files])
    return read_feed(spark, files, feed, multiline, by_header)


def list_delivered_files(
    spark: SparkSession, delivery_path: str, feed: Relation
) -> list[StoragePath]:
    prefixes = FILE_PREFIXES[feed.name]
    entries = [
        path
        for path in StoragePath(spark, delivery_path).children()
        if path.name.startswith(prefixes) and not path.name.endswith(".parquet")
    ]
    if not entries:
        raise FileNotFoundError(
            f"No file in {delivery_path} starts with {' or '.join(prefixes)}"
        )
    return [file for entry in entries for file in entry.files()]
