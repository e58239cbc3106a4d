"""Load a delivery into the seven normalised tables, either together or individually.

Every load logs its written and skipped record counts and stores them as table metadata.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from cardloom import model
from cardloom.functions.money import TOTAL_TYPE
from cardloom.jobs import report
from cardloom.model import Relation
from cardloom.operators import audits, normalize, spending, totals
from cardloom.operators.frames import union_all
from cardloom.operators.normalize import TABLE_SPECS, TableSpec
from cardloom.session import run_concurrently
from cardloom.sources.category_files import parse_csv_entries
from cardloom.sources.database import Database
from cardloom.sources.delivery import read_delivered_feed
from cardloom.sources.scratch import materialize

# The money column whose sum serves as a table's control total.
CONTROL_TOTALS = {
    model.USERS.name: "total_debt",
    model.CARDS.name: "credit_limit",
    model.TRANSACTIONS.name: "amount",
}


class KeyRange(NamedTuple):
    """The row count (including null keys) and the minimum and maximum key of a dataset."""

    rows: int
    low: int | None
    high: int | None

    @staticmethod
    def measure(key: str) -> Column:
        """Aggregate function: return a struct of the row count, minimum key and maximum key."""
        return struct(count("*"), F.min(key), F.max(key))


def load_database(
    spark: SparkSession,
    delivery: str,
    database: str,
    namespace: str = "cardloom",
    multiline: bool | None = None,
) -> DataFrame:
    """Load the CSV files in `delivery` into the `database` directory and return `control_totals`.

    Each feed is parsed and staged once, and its tables are derived from the staged data. Once all
    seven are written, they are registered in the Spark catalog under `namespace`. An interrupted
    load leaves no table partially written and is safe to rerun.
    """
    target_db = Database(spark, database)
    feeds = (*model.FEEDS, model.CATEGORY_FILES)
    feed_dfs = {
        feed.name: read_delivered_feed(spark, delivery, feed, multiline)
        for feed in feeds
    }

    def load_feed(feed: Relation) -> None:
        if feed is model.CATEGORY_FILES:
            _fill_categories(target_db, feed_dfs[feed.name])
            return
        staged_df, _, failure_counts = stage_feed(feed_dfs[feed.name], feed.name)
        specs = [spec for spec in TABLE_SPECS.values() if spec.feed is feed]
        run_concurrently(
            spark,
            lambda spec: _overwrite_table(
                target_db, spec, staged_df, problems=failure_counts
            ),
            specs,
        )

    run_concurrently(spark, load_feed, feeds)
    target_db.create_tables(namespace)
    return control_totals(target_db)


def control_totals(database: Database) -> DataFrame:
    """Return each table's `row_count` and `money_total`, to reconcile a load with its source."""

    def compute_totals(table: Relation) -> DataFrame:
        money_column = CONTROL_TOTALS.get(table.name)
        return database.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(money_column) if money_column else lit(None))
            .cast(TOTAL_TYPE)
            .alias("money_total"),
        )

    return union_all(map(compute_totals, model.TABLES))


def load_users(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Load `users` from the user feed, casting types and keeping the first record per ID."""
    return _load(spark, delivery, database, model.USERS)


def load_user_locations(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Load `user_locations` from the user feed, keeping the first address per home location."""
    return _load(spark, delivery, database, model.USER_LOCATIONS)


def load_cards(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Load `cards` from the card feed, casting types and keeping the first record per ID."""
    return _load(spark, delivery, database, model.CARDS)


def load_zip_codes(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Load `zip_codes` from the transaction feed, keeping the first location per ZIP code."""
    return _load(spark, delivery, database, model.ZIP_CODES)


def load_transactions(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Load `card_transactions` from its feed, casting types and keeping the first record per ID."""
    return _load(spark, delivery, database, model.TRANSACTIONS)


def load_transaction_errors(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Load `transaction_errors` with the recognised values in the transaction feed's error lists."""
    return _load(spark, delivery, database, model.TRANSACTION_ERRORS)


def load_categories_csv(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Fill `merchant_categories` from the delivery's CSV category files."""
    target_db = Database.at(spark, database)
    _fill_categories(
        target_db, read_delivered_feed(spark, delivery, model.CATEGORY_FILES)
    )
    return target_db.read(model.MERCHANT_CATEGORIES)


def feed_to_top_spenders(
    spark: SparkSession, delivery: str, output: str | None = None, **options
) -> DataFrame:
    """Write the top spenders per gender and age group directly from a delivery's raw feeds."""

    def build_table(table: Relation) -> DataFrame:
        spec = TABLE_SPECS[table.name]
        return spec.build(
            normalize.conform(read_delivered_feed(spark, delivery, spec.feed))
        )

    client_totals_df = totals.client_totals(
        build_table(model.TRANSACTIONS), build_table(model.CARDS)
    )
    top_spenders_df = spending.top_spenders_by_segment(
        client_totals_df, build_table(model.USERS), **options
    )
    return Database.at(spark, output).store("top_spenders_by_segment", top_spenders_df)


def _load(
    spark: SparkSession, delivery: str, database: str | None, table: Relation
) -> DataFrame:
    spec = TABLE_SPECS[table.name]
    target_db = Database.at(spark, database)
    _overwrite_table(
        target_db,
        spec,
        normalize.conform(read_delivered_feed(spark, delivery, spec.feed)),
    )
    return target_db.read(table)


def _overwrite_table(
    database: Database, spec: TableSpec, lines: DataFrame, **metrics
) -> None:
    name = spec.table.name

    def build_metadata(row_count: int) -> dict:
        if spec.table is model.TRANSACTION_ERRORS:
            unknown_errors_df = normalize.explode_errors(lines).filter(
                col("error").isNull()
            )
            return report(
                name,
                rows=row_count,
                unlisted_items=unknown_errors_df.count(),
                **metrics,
            )
        return report(
            name, rows=row_count, lines_skipped=lines.count() - row_count, **metrics
        )

    database.table(name).replace(spec.build(lines), note=build_metadata)


def _fill_categories(database: Database, files: DataFrame) -> None:
    name = model.MERCHANT_CATEGORIES.name
    entries_df = parse_csv_entries(files)
    database.table(name).replace(
        normalize.build_merchant_categories(entries_df),
        note=lambda row_count: report(
            name, rows=row_count, records_skipped=entries_df.count() - row_count
        ),
    )


def stage_feed(
    feed_df: DataFrame, name: str
) -> tuple[DataFrame, KeyRange, dict[str, int]]:
    """Stage a conformed feed and return its records, ID range and failed check counts by type.

    Metrics are observed during the write, which avoids a second scan of the data.
    """
    checks = {
        f"{check.field}_{check.problem}": check
        for check in audits.build_field_checks(feed_df)
    }
    flagged_df = normalize.conform(
        feed_df, *(check.fails.alias(flag) for flag, check in checks.items())
    )
    observation = Observation()
    failure_count_exprs = (count_if(flag).alias(flag) for flag in checks)
    observed_df = flagged_df.observe(
        observation, KeyRange.measure("id").alias("ids"), *failure_count_exprs
    )
    staged_df = materialize(observed_df.drop(*checks), name)
    metrics = observation.get
    failure_counts = Counter()
    for flag, check in checks.items():
        failure_counts[check.problem] += metrics[flag]
    return staged_df, KeyRange(*metrics["ids"]), report(name, **failure_counts)
