"""Copies of the large tables, each with a layout optimised for one access pattern."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from cardloom.functions.money import TOTAL_TYPE
from cardloom.operators.frames import union_all
from cardloom.plans.warehouse import Source, Warehouse
from cardloom.session import run_concurrently
from cardloom.sources.database import Database
from cardloom.sources.layouts import filter_by_period, write_by_date, write_clustered


def write_layouts(warehouse: Warehouse, target_db: Database) -> dict[str, int]:
    """Write `by_date`, `by_amount`, `by_card` and `by_client`, and return their row counts."""
    writers = {
        "by_date": partial(write_by_date, warehouse.transactions),
        "by_amount": partial(
            write_clustered, warehouse.transactions, sort_by=["amount", "id"]
        ),
        "by_card": partial(
            write_clustered, warehouse.transactions, sort_by=["card_id", "date", "id"]
        ),
        "by_client": partial(
            write_clustered, warehouse.cards, sort_by=["client_id", "id"]
        ),
    }
    row_counts = run_concurrently(
        warehouse.spark, lambda name: writers[name](target_db.table(name)), writers
    )
    return dict(zip(writers, row_counts))


def write_access_layouts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    day: str = "2018-07-12",
    above: int = 100,
) -> DataFrame:
    """Write the four layouts and check each with a representative lookup.

    The lookups select transactions on `day`, amounts greater than `above`, the card with the most
    transactions, and the client with the most cards, whose credit limits are summed.
    """
    target_db = Database.at(spark, output)
    row_counts = write_layouts(Warehouse.of(spark, source), target_db)
    layout_dfs = {name: target_db.table(name).read() for name in row_counts}
    next_day = str(date.fromisoformat(day) + timedelta(days=1))
    lookups = {
        "by_date": (filter_by_period(layout_dfs["by_date"], day, next_day), "amount"),
        "by_amount": (layout_dfs["by_amount"].filter(col("amount") > above), "amount"),
        "by_card": (
            _filter_most_frequent_key(layout_dfs["by_card"], "card_id"),
            "amount",
        ),
        "by_client": (
            _filter_most_frequent_key(layout_dfs["by_client"], "client_id"),
            "credit_limit",
        ),
    }
    return union_all(
        matched_df.agg(
            lit(name).alias("layout"),
            lit(row_counts[name]).cast("bigint").alias("row_count"),
            count("*").alias("found_rows"),
            F.sum(money_column).cast(TOTAL_TYPE).alias("found_total"),
        )
        for name, (matched_df, money_column) in lookups.items()
    )


def _filter_most_frequent_key(df: DataFrame, key: str) -> DataFrame:
    """Filter to the most frequent non-null key, using a literal predicate to allow file skipping."""
    counts_df = df.dropna(subset=[key]).groupBy(key).count()
    top_row = counts_df.orderBy(desc("count"), key).first()
    return df.filter(col(key) == (top_row[key] if top_row else None))
