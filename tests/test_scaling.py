"""Tests that skewed keys are spread across partitions and query plans scale to large tables."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    ntile,
    rank,
    spark_partition_id,
    when,
)

from cardloom.jobs.publishing import ANALYSIS_REPORTS
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import with_rank, with_ntiles
from cardloom.operators.sampling import systematic_sample
from cardloom.operators.sequences import with_previous_transaction
from cardloom.plans import spending
from cardloom.sources.scratch import materialize, new_scratch_path
from tests.support import (
    columns,
    executed_plan,
    same_rows,
    spark_settings,
    collect_values,
)

ROWS = 600_000


@pytest.fixture
def twenty_partitions(spark):
    """Use 20 shuffle partitions, with AQE and auto-broadcast off to isolate operator behavior."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with spark_settings(spark, settings):
        yield


def largest_task_share(df) -> float:
    partition_sizes = collect_values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("twenty_partitions")
@pytest.mark.parametrize(("hot_key", "how"), [(7, "inner"), (None, "left")])
def test_lookup_join_spreads_skewed_key_across_partitions(spark, hot_key, how):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 5000)
    skewed_df = spark.range(ROWS).withColumn("key", join_key)
    lookup_df = spark.range(4000).select(
        col("id").cast("int").alias("key"), F.hash("id").alias("v")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", how)

    def checksum(df):
        return df.agg(count("*"), F.sum(F.hash("id", "key", "v"))).first()

    assert checksum(joined_df) == checksum(skewed_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        ("100k", "BroadcastHashJoin"),
        ("20k", "ShuffledHashJoin"),
        ("1k", "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_size(spark, limit, join):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        # Prevent AQE from replacing the sort-merge join when runtime statistics show small inputs.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    }
    with spark_settings(spark, settings):
        joined_df = lookup_join(spark.range(50_000), spark.range(10_000), ["id"], "id")
        assert set(re.findall(r"\w+Join", executed_plan(joined_df))) == {join}


@pytest.mark.usefixtures("twenty_partitions")
@pytest.mark.parametrize("seconds_apart", [100, 0])
def test_previous_transaction_spreads_skewed_card_across_partitions(
    spark, seconds_apart
):
    timestamp_expr = (
        f"TIMESTAMP_NTZ'1969-11-30 23:59:00' + id * INTERVAL {seconds_apart} SECONDS"
    )
    transactions_df = spark.range(ROWS).selectExpr(
        "id", "1L AS card_id", f"{timestamp_expr} AS date"
    )
    lagged_df = with_previous_transaction(transactions_df, 120, "id")
    consecutive_df = lagged_df.where(
        f"prev_id = id - 1 AND gap_seconds = {seconds_apart}"
    )
    assert (lagged_df.count(), consecutive_df.count()) == (ROWS, ROWS - 1)
    assert largest_task_share(consecutive_df) < 0.1


@pytest.mark.usefixtures("twenty_partitions")
@pytest.mark.parametrize("size", [1, 4, 7, 3003])
def test_rank_and_ntiles_match_window_functions(spark, size):
    choice = random.Random(size).choice
    df = columns(
        spark,
        id=list(range(size)),
        team=[choice("aab") for _ in range(size)],
        value=[5, *(choice((None, 5, choice(range(900)))) for _ in range(size - 1))],
    )
    rank_window = Window.partitionBy("team").orderBy(desc("value"))
    expected = df.withColumn("rank", rank().over(rank_window))
    assert same_rows(with_rank(df, "team", "value", "id", "rank"), expected)

    sort_keys = {"up": col("value"), "down": -col("value")}
    ntiles = {
        name: ntile(5).over(Window.orderBy(key, "id"))
        for name, key in sort_keys.items()
    }
    assert same_rows(with_ntiles(df, sort_keys, "id", 5), df.withColumns(ntiles))


@pytest.mark.parametrize("first_id", [-133 * 5, 133 * 2**55])
def test_systematic_sample_keeps_lowest_ids_at_size_limit(spark, first_id):
    shuffled_df = spark.range(first_id, first_id + 100_000).orderBy(F.hash("id"))
    sample_df = systematic_sample(shuffled_df, size=3)
    assert collect_values(sample_df, "id") == [first_id, first_id + 133, first_id + 266]


@pytest.mark.parametrize("report", ANALYSIS_REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_python_udfs_and_non_equi_joins(spark, small_tables, report):
    plan = report(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(spending.brand_spend_over(spark, small_tables))
    assert "GreaterThanOrEqual(amount,100.00)" in plan
    assert "ReadSchema: struct<card_id:bigint,amount:decimal(12,2)>" in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, small_tables):
    plan = executed_plan(spending.top_spenders_by_segment(spark, small_tables))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
