"""Data quality reports for deliveries and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardloom.model import (
    CARDS,
    FEEDS,
    LINE_NO,
    TABLES,
    TRANSACTION_FEED,
    TRANSACTIONS,
    USER_FEED,
    USERS,
    Relation,
)
from cardloom.operators import audits, normalize
from cardloom.operators.frames import union_all
from cardloom.operators.joins import build_key_prefilter
from cardloom.plans.warehouse import Source, Warehouse
from cardloom.session import run_concurrently
from cardloom.sources.database import Database
from cardloom.sources.delivery import read_delivered_feed


def _select_raw_and_parsed(spark: SparkSession, delivery: str, field: str) -> DataFrame:
    feed_df = read_delivered_feed(spark, delivery, TRANSACTION_FEED)
    return feed_df.select(LINE_NO, col(field).alias(f"raw_{field}"), field)


def _with_feed_name(findings: DataFrame, feed: Relation) -> DataFrame:
    return findings.select(lit(feed.name).alias("feed"), "*")


def clean_money(spark: SparkSession, delivery: str) -> DataFrame:
    """Return each raw amount alongside its parsed decimal value."""
    return normalize.clean_money(
        _select_raw_and_parsed(spark, delivery, "amount"), ["amount"]
    )


def clean_zip(spark: SparkSession, delivery: str) -> DataFrame:
    """Return each raw ZIP code alongside its normalized five-digit value."""
    return normalize.clean_zip(_select_raw_and_parsed(spark, delivery, "zip"))


def validate_feeds(
    spark: SparkSession, delivery: str, output: str | None = None
) -> DataFrame:
    """Report field validation errors and quarantine invalid rows in `output` as `<feed>_faulty`."""
    quarantine_db = Database.at(spark, output)

    def validate_feed(feed: Relation) -> DataFrame:
        invalid_df = audits.find_invalid_rows(
            read_delivered_feed(spark, delivery, feed)
        )
        quarantined_df = quarantine_db.store(f"{feed.name}_faulty", invalid_df)
        return _with_feed_name(audits.explode_validation_errors(quarantined_df), feed)

    return union_all(run_concurrently(spark, validate_feed, FEEDS))


def enforce_primary_keys(
    spark: SparkSession, delivery: str, output: str | None = None
) -> DataFrame:
    """Report duplicate ids in a delivery and write each feed to `output`, deduplicated by id."""
    output_db = Database.at(spark, output)

    def deduplicate_feed(feed: Relation) -> DataFrame:
        feed_df = read_delivered_feed(spark, delivery, feed)
        output_db.table(feed.name).replace(
            normalize.deduplicate_by_key(feed_df, ["id"])
        )
        return _with_feed_name(audits.find_duplicate_ids(feed_df), feed)

    return union_all(run_concurrently(spark, deduplicate_feed, FEEDS))


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows for each foreign key in the stored tables."""
    warehouse = Warehouse.of(spark, source)
    return audits.check_foreign_keys(
        {table.name: warehouse.read(table) for table in TABLES}
    )


def check_dependencies(spark: SparkSession, delivery: str) -> DataFrame:
    """Report where a delivery violates the functional dependencies that normalization assumes."""
    return audits.check_dependencies(
        normalize.conform(read_delivered_feed(spark, delivery, TRANSACTION_FEED)),
        normalize.conform(read_delivered_feed(spark, delivery, USER_FEED)),
    )


def reconcile_delivery(
    spark: SparkSession, database: str, delivery: str | None = None
) -> DataFrame:
    """Report value mismatches between a delivery and the stored users, cards and transactions."""

    def reconcile_table(table: Relation) -> DataFrame:
        spec = normalize.TABLE_SPECS[table.name]
        feed_df = read_delivered_feed(
            spark, delivery or database, spec.feed, by_header=True
        )
        stored_df = (
            Database(spark, database)
            .read(table)
            .filter(build_key_prefilter(feed_df, "id"))
        )
        return audits.diff_table_values(
            stored_df, spec.build(normalize.conform(feed_df)), table
        )

    return union_all(
        run_concurrently(spark, reconcile_table, (USERS, CARDS, TRANSACTIONS))
    )
