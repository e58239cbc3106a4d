"""Tests that streaming jobs match batch results regardless of batching, order or restarts."""

import os
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when, window

from cardloom.functions.money import TOTAL_TYPE
from cardloom.model import TRANSACTION_FEED, TRANSACTIONS
from cardloom.operators import normalize, screens, trends
from cardloom.plans.warehouse import Warehouse
from cardloom.streaming.alerts import CardVelocity, RapidAlerts, SpikeAlerts
from cardloom.streaming.ingest import TransactionIngest
from cardloom.streaming.job import read_file_stream
from cardloom.streaming.running_totals import ClientActivity, MonthlyTotals
from tests.support import make_arrow_table, make_df, collect_rows, same_rows

BATCHES = 3


@pytest.fixture
def data(spark, odd_tables):
    return Warehouse(spark, odd_tables)


@pytest.fixture
def run_with_stops(spark, odd_tables, tmp_path):
    """Return a runner that streams a job's full input, failing twice in the second micro-batch.

    The first failure occurs mid-batch, just before the write to `last_table`. The second occurs
    after all writes, but before Spark commits the batch. The tables are compacted before the
    third batch arrives.
    """

    def run(job_class, last_table: str, *tables):
        inbox = str(tmp_path / "inbox")
        write_batches = partial(_write_input_batches, Path(odd_tables), job_class.reads)
        write_batches(Path(inbox), range(BATCHES - 1))

        def run_stream(job):
            job.start(
                read_file_stream(spark, inbox, job.reads, files_per_batch=1)
            ).awaitTermination()
            return job

        for fail_mid_batch in (True, False):
            job = job_class(spark, f"{tmp_path}/job", *tables)
            _inject_second_batch_failure(job, last_table if fail_mid_batch else None)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_stream(job)
        with pytest.raises(RuntimeError, match="unfinished"):
            job.compact()
        job = run_stream(job_class(spark, f"{tmp_path}/job", *tables))
        job.compact()
        write_batches(Path(inbox), [BATCHES - 1])
        return run_stream(job)

    return run


def _write_input_batches(tables: Path, relation, inbox: Path, numbers) -> None:
    """Write one Parquet file per batch. Feed records stay in order; transactions are shuffled."""
    rows = pq.read_table(tables / f"{relation.name}.parquet").sort_by(relation.key[0])
    if relation is TRANSACTIONS:
        rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
    inbox.mkdir(exist_ok=True)
    batch_size = len(rows) // BATCHES + 1
    for batch_id in numbers:
        pq.write_table(
            rows.slice(batch_id * batch_size, batch_size), inbox / f"{batch_id}.parquet"
        )
        os.utime(inbox / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))


def _inject_second_batch_failure(job, failing_table: str | None) -> None:
    original_apply = job.apply

    def fail(*_, **__):
        raise InterruptedError

    def apply_with_failure(batch, batch_id):
        if batch_id == 1 and failing_table:
            table = getattr(job, failing_table)
            table.append = table.upsert = fail
        original_apply(batch, batch_id)
        if batch_id == 1:
            fail()

    job.apply = apply_with_failure


def test_ingest(data, run_with_stops):
    job = run_with_stops(TransactionIngest, "transactions")
    feed_df = data.read(TRANSACTION_FEED)
    assert same_rows(
        job.result(), normalize.build_transactions(normalize.conform(feed_df))
    )
    assert same_rows(job.lines_without_id.read(), feed_df.filter("id IS NULL"))


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = TransactionIngest(spark, f"{tmp_path}/job")
    for txn_id, mtime in ((1, 10**9), (2, 10**8)):
        file = inbox / f"{txn_id}.parquet"
        pq.write_table(make_arrow_table(TRANSACTION_FEED, [{"id": txn_id}]), file)
        os.utime(file, (mtime, mtime))
        job.start(read_file_stream(spark, str(inbox), job.reads)).awaitTermination()
    assert job.result().count() == 2


def test_rapid_alerts(data, run_with_stops):
    card_txns_df = data.transactions.filter("card_id IS NOT NULL")
    expected = screens.rapid_txn_alerts(
        card_txns_df, "0001-01-01", "9999-12-31 23:59:59"
    )
    assert expected.count() > 50
    assert same_rows(run_with_stops(RapidAlerts, "alerts").result(), expected)


def test_late_transactions_retract_and_restore_alerts(spark, tmp_path):
    job = RapidAlerts(spark, str(tmp_path))

    def process_batch(batch_id, *transactions):
        rows = [
            {
                "id": txn_id,
                "card_id": 1,
                "date": ts,
                "amount": merchant,
                "merchant_id": merchant,
            }
            for txn_id, ts, merchant in transactions
        ]
        job.apply(make_df(spark, TRANSACTIONS, rows), batch_id)
        return sorted(collect_rows(job.result(), "id", "prev_amount"))

    assert process_batch(
        0, (1, "2019-01-31 23:59:00", 1), (2, "2019-02-01 00:00:30", 2)
    ) == [(2, 1)]
    assert process_batch(1, (3, "2019-01-31 23:59:30", 2)) == [(3, 1)]
    assert process_batch(2) == [(3, 1)]
    assert process_batch(3, (4, "2019-01-31 23:59:40", 5)) == [(2, 5), (3, 1), (4, 2)]


def test_spike_alerts(data, run_with_stops):
    ingested_df = normalize.build_transactions(
        normalize.conform(data.read(TRANSACTION_FEED))
    )
    spikes_df = screens.filter_above_client_mean(
        ingested_df, data.cards, data.client_totals, 5
    )
    result = run_with_stops(
        SpikeAlerts, "alerts", data.transactions, data.cards
    ).result()
    assert spikes_df.count() > 5
    assert same_rows(result, spikes_df.select(result.columns))


def test_card_velocity(data, run_with_stops):
    expected = (
        data.transactions.filter("card_id IS NOT NULL")
        .groupBy("card_id", window("date", "7 days", "1 day"))
        .agg(count("*").alias("n"), F.sum("amount").alias("total"))
        .filter("n > 2")
        .select("card_id", col("window.start").cast("date"), "n", "total")
    )
    assert same_rows(run_with_stops(CardVelocity, "busy_windows").result(), expected)


def test_card_velocity_handles_nulls_and_empty_late_and_replayed_batches(
    spark, tmp_path
):
    job = CardVelocity(spark, str(tmp_path))

    def process_batch(batch_id, *transactions):
        # Synthetic transactions that all share the same ID.
        rows = [
            {"id": 1, "card_id": card_id, "date": ts, "amount": amount}
            for card_id, ts, amount in transactions
        ]
        for _ in range(2):
            job.apply(make_df(spark, TRANSACTIONS, rows), batch_id)
        return [
            (card_id, str(start), *totals)
            for card_id, start, *totals in collect_rows(job.result())
        ]

    null_amount = (1, "2019-01-07", None)
    null_date = (1, None, 9)
    null_card = (None, "2019-01-07", 9)
    assert process_batch(0) == []
    assert process_batch(1, null_amount, null_amount, null_date, *[null_card] * 3) == []
    assert process_batch(2, (1, "2019-01-01", None)) == [(1, "2019-01-01", 3, None)]
    assert process_batch(3, null_date, null_card) == [(1, "2019-01-01", 3, None)]
    assert process_batch(4, (1, "2019-01-01", -5)) == [(1, "2019-01-01", 4, -5)]


def test_monthly_totals(data, run_with_stops):
    expected = trends.monthly_mom(data.monthly_activity).drop("mom_pct_change")
    job = run_with_stops(MonthlyTotals, "months", data.cards)
    assert same_rows(job.result(), expected)


def test_client_activity(data, run_with_stops):
    card_owners_df = data.cards.selectExpr("id AS card_id", "client_id").dropna()
    days_inactive = datediff(lit("2019-12-31"), F.max("date"))
    status = (
        when(days_inactive > 365, "Churned")
        .when(days_inactive > 90, "At Risk")
        .otherwise("Active")
    )
    expected = (
        data.transactions.join(card_owners_df, "card_id")
        .groupBy("client_id")
        .agg(F.max("date"), count("*"), F.sum("amount").cast(TOTAL_TYPE), status)
    )
    assert same_rows(
        run_with_stops(ClientActivity, "clients", data.cards).result(), expected
    )
