"""Tests that table replace and append operations are atomic."""

import json

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cardloom.sources.tables import Table
from cardloom.streaming import state
from tests.support import columns, collect_rows, collect_values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/odd name [1]")


def ids(table) -> list[int]:
    return sorted(collect_values(table.read(), "id"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_supports_query_on_same_table(spark, table):
    assert table.replace(spark.range(3)) == 3
    snapshot_df = table.read()
    assert table.replace(snapshot_df.filter("id > 0")) == 2
    assert ids(table) == [1, 2]
    assert snapshot_df.count() == 3


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    table.replace(spark.range(1))
    failing_col = when(col("id") == 99, raise_error(lit("stopped"))).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="stopped"):
        write(table, spark.range(100).select(failing_col.alias("id")))
    assert ids(table) == [0]
    assert write(table, spark.range(5, 6)) == 1
    assert ids(table) == ([5] if write is Table.replace else [0, 5])


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_rows_are_not_visible_if_write_fails_before_commit(spark, table, write):
    def fail_before_commit(_row_count):
        raise InterruptedError

    table.replace(spark.range(1))
    with pytest.raises(InterruptedError):
        write(table, spark.range(5, 9), note=fail_before_commit)
    assert ids(table) == [0]


def test_append_with_batch_id_is_idempotent_and_stores_metadata(spark, table):
    row_counts = [
        table.append(spark.range(2), 0, lambda n: {"rows": n}) for _ in range(2)
    ]
    assert (row_counts, ids(table)) == ([2, 0], [0, 1])
    assert (table.batches(), table.notes()) == ([0], [{"rows": 2}])


def test_append_aligns_columns_to_table_schema_by_name(spark, table):
    table.replace(columns(spark, **{"id": [1], "a.b": ["x"], "other": [True]}))
    table.append(columns(spark, **{"a.b": ["y"], "id": ["2"]}))
    assert sorted(collect_rows(table.read())) == [(1, "x", True), (2, "y", None)]
    with pytest.raises(ValueError, match="surplus"):
        table.append(columns(spark, id=[3], surplus=[1]))


def test_json_preserves_nulls_and_writes_decimals_as_numbers(spark, tmp_path):
    Table(spark, str(tmp_path), "json").replace(
        spark.sql("SELECT 1.50 AS a, string(NULL) AS b")
    )
    (file,) = tmp_path.glob("*/part-*.json")
    assert json.loads(file.read_text()) == {"a": 1.5, "b": None}


def test_upserts_are_preserved_across_replays_and_compaction(spark, table):
    upsert_table = state.UpsertTable(table, "id bigint, value bigint", ["id"])
    batches = [{1: 10, 2: 20}, {2: 21, 3: 30}, {1: -1}, {3: -1, 4: 40}, {1: 11}]
    for batch_id, changes in enumerate(batches):
        if batch_id in (2, 4):
            upsert_table.compact()
        changes_df = columns(spark, id=list(changes), value=list(changes.values()))
        upsert_table.upsert(changes_df, batch_id, remove=col("value") < 0)
        upsert_table.upsert(changes_df.withColumn("value", lit(0)), batch_id)
    assert sorted(collect_rows(upsert_table.read())) == [(1, 11), (2, 21), (4, 40)]
    assert len(table.batches()) == 1
