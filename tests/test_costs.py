"""Check how many records jobs read and shuffle, using Spark task metrics."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, inline, lit

from cardloom import model
from cardloom.jobs import loading, merging
from cardloom.jobs.publishing import publish_analysis_reports
from cardloom.learning.habits import anomaly_scores
from cardloom.plans import audits, screens, spending, trends, views
from cardloom.sources.database import Database
from cardloom.streaming.alerts import CardVelocity, RapidAlerts
from cardloom.streaming.ingest import TransactionIngest
from cardloom.streaming.running_totals import ClientActivity, MonthlyTotals
from tests.support import records_moved, spark_settings, write_tables

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def stored(
    spark, large_tables, tmp_path_factory, without_broadcasts
) -> tuple[str, int]:
    """Write the fact table through the library; return the database path and fact row count."""
    db_path = tmp_path_factory.mktemp("stored")
    for table in model.TABLES:
        (db_path / f"{table.name}.parquet").symlink_to(
            Path(large_tables, f"{table.name}.parquet")
        )
    table = Database(spark, str(db_path)).table_to_extend(model.TRANSACTIONS)
    return str(db_path), table.read().count()


def make_year_feed(spark, first_id: int, num_rows: int):
    """Build a synthetic feed of 2018 transactions that is not sorted by date."""
    day = date_add(lit("2018-01-01"), (col("id") % 365).cast("int"))
    exprs = {
        "line_no": col("id"),
        "id": col("id"),
        "date": concat(day, lit(" 12:00:00")),
    }
    schema = model.TRANSACTION_FEED.columns
    fields = (
        exprs.get(name, lit(None)).cast(schema[name]).alias(name) for name in schema
    )
    return spark.range(first_id, first_id + num_rows).select(*fields)


def test_single_day_query_skips_most_rows_after_load_merge_and_ingest(spark, tmp_path):
    num_rows = 365 * 500
    database = Database(spark, f"{tmp_path}/db")
    make_year_feed(spark, 0, num_rows).write.parquet(
        f"{tmp_path}/raw_transactions.parquet"
    )
    loading.load_transactions(spark, str(tmp_path), database.path)
    table = database.table_to_extend(model.TRANSACTIONS)
    merging.append_new_transactions(make_year_feed(spark, num_rows, num_rows), table)
    ingest = TransactionIngest(spark, f"{tmp_path}/job", table)
    ingest.apply(make_year_feed(spark, 2 * num_rows, num_rows), 0)

    with records_moved(spark) as metrics:
        assert spending.txns_in_range(spark, database.path).count() == 3 * 500
    assert 0 < metrics["read"] < 0.15 * 3 * num_rows
    assert table.read().dtypes == list(model.TRANSACTIONS.columns.items())


def test_merge_avoids_extra_scans_for_row_counts(spark, tmp_path):
    # Synthetic records; one in fifty has an error.
    records = [
        {"id": n, "errors": None if n % 50 else "Bad PIN"} for n in range(10_000)
    ]
    delivery_dir = write_tables(tmp_path / "in", raw_transactions=records)
    db_path = write_tables(tmp_path / "db")
    with records_moved(spark) as metrics:
        assert merging.merge_delivery(spark, delivery_dir, db_path, "counted").collect()
    # Budget covers staging, three tables, the ID filter with its empty words, and control totals.
    assert 0 < metrics["read"] / len(records) < 7.5


@pytest.mark.parametrize(
    ("report", "share"),
    [
        (spending.txns_in_range, 0.1),
        (spending.user_period_summary, 0.2),
        (trends.monthly_yoy_year, 0.5),
        (screens.rapid_txn_alerts, 0.6),
        (audits.check_foreign_keys, 2.5),
        (screens.fraud_watchlist, 3),
        (publish_analysis_reports, 8),
    ],
)
def test_reports_stay_within_fact_table_read_budget(spark, stored, report, share):
    db_path, row_count = stored
    with records_moved(spark) as metrics:
        assert report(spark, db_path).collect()
    assert 0 < metrics["read"] / row_count <= share


def test_publishing_reuses_scans_of_plain_parquet_export(spark, large_tables, stored):
    _, row_count = stored
    with records_moved(spark) as metrics:
        assert publish_analysis_reports(spark, large_tables).collect()
    assert 0 < metrics["read"] / row_count <= 8


def test_weekly_counts_need_only_one_large_shuffle(spark, large_tables, stored):
    _, row_count = stored
    with records_moved(spark) as metrics:
        assert screens.weekly_count_outliers(spark, large_tables).collect()
    assert 0 < metrics["shuffled"] / row_count <= 1.2


def test_dimension_only_query_does_not_scan_transactions(spark, large_tables):
    statement = "SELECT count(description) FROM merchant_categories"
    with records_moved(spark) as metrics:
        assert views.run_sql(spark, large_tables, statement).collect()
    assert (
        metrics["read"]
        == Database(spark, large_tables).read(model.MERCHANT_CATEGORIES).count()
    )


@pytest.mark.parametrize(
    "job_type", [RapidAlerts, CardVelocity, MonthlyTotals, ClientActivity]
)
def test_batch_shuffle_does_not_scale_with_history_of_unrelated_cards(
    spark, tmp_path, job_type
):
    def make_transactions(first_card_id: int, num_cards: int):
        return spark.range(
            first_card_id, first_card_id + num_cards, numPartitions=1
        ).selectExpr(
            *(
                "id",
                "id AS card_id",
                "id AS merchant_id",
                "CAST(1 AS decimal(12,2)) AS amount",
            ),
            "TIMESTAMP_NTZ'2019-01-01 12:00:00' AS date",
        )

    def measure_shuffled_records(history_size: int) -> int:
        cards = spark.range(500 + history_size).selectExpr("id", "id AS client_id")
        tables = [cards] if job_type in (MonthlyTotals, ClientActivity) else []
        job = job_type(spark, f"{tmp_path}/{history_size}", *tables)
        job.apply(make_transactions(500, history_size), 0)
        with records_moved(spark) as metrics:
            job.apply(make_transactions(0, 500), 1)
        return metrics["shuffled"]

    assert 0 < measure_shuffled_records(50_000) < 1.2 * measure_shuffled_records(5_000)


def test_card_velocity_reads_new_daily_totals_at_most_twice(spark, tmp_path):
    job = CardVelocity(spark, str(tmp_path))
    batch_size = 20_000
    for batch_id, year in enumerate((2017, 2019)):
        transactions = spark.range(batch_size, numPartitions=1).selectExpr(
            *("id % 100 AS card_id", "CAST(1 AS decimal(12,2)) AS amount"),
            f"CAST(DATE'{year}-01-01' + int(id / 100) AS timestamp_ntz) AS date",
        )
        with records_moved(spark) as metrics:
            job.apply(transactions, batch_id)
        # One scan of the batch and two of its daily totals: to build windows and find earlier days.
        assert 0 < metrics["read"] / batch_size < 3.1


def test_window_task_memory_does_not_scale_with_card_count(spark, tmp_path):
    job = CardVelocity(spark, str(tmp_path))

    def measure_task_memory(num_cards: int) -> int:
        daily_totals = spark.range(num_cards, numPartitions=1).selectExpr(
            "id AS card_id",
            "DATE'2019-01-01' AS day",
            "3 transactions",
            "id AS cents",
            "0 batch",
        )
        with records_moved(spark) as metrics:
            windows = job._blocks(daily_totals).select(inline("windows"))
            assert (
                windows.agg(F.sum("transaction_count")).first()[0] == 7 * 3 * num_cards
            )
        return metrics["task_memory"]

    assert 0 < measure_task_memory(1_600_000) < 1.5 * measure_task_memory(200_000)


def test_client_profiles_are_not_shuffled_with_every_transaction(spark):
    cards = spark.range(1000).selectExpr("id", "id AS client_id")
    zip_codes = spark.range(50).selectExpr("string(id) AS zip", "string(id) AS state")

    def measure_shuffled_bytes(num_states: int) -> int:
        transactions = spark.range(200_000, numPartitions=1).selectExpr(
            *(
                "id",
                "id % 1000 AS card_id",
                f"string(pmod(hash(id), {num_states})) AS zip",
            ),
            *(
                "CAST(1 AS decimal(12,2)) AS amount",
                "1L AS mcc",
                "'Chip Transaction' AS use_chip",
            ),
            "TIMESTAMP_NTZ'2019-01-01 12:00:00' AS date",
        )
        with records_moved(spark) as metrics:
            anomaly_scores(transactions, cards, zip_codes).write.save(
                format="noop", mode="append"
            )
        return metrics["shuffled_bytes"]

    assert 0 < measure_shuffled_bytes(50) < 1.5 * measure_shuffled_bytes(2)
