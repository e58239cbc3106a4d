"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardloom import model
from cardloom.model import Relation

RELATIONS = (*model.TABLES, *model.FEEDS, model.CATEGORY_FILES, model.FRAUD_LABELS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,6)": pa.decimal128(9, 6),
    "decimal(12,2)": pa.decimal128(12, 2),
}
# Map equivalent Spark and DuckDB types to one name, ignoring widths since their rules differ.
_TYPE_ALIASES = {
    **dict.fromkeys(("long", "bigint", "hugeint"), "integer"),
    **{"varchar": "string", "timestamp": "timestamp_ntz", "list": "array"},
}


def _coerce_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(relation: Relation, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the relation's schema.

    Missing values default to null, except an ID or line number key, which gets the row number.
    """
    id_column = next(
        (name for name in relation.key if name in ("id", model.LINE_NO)), None
    )
    records = [
        {id_column: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), dtype) for row in records],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in relation.columns.items()
        }
    )


def make_df(spark: SparkSession, relation: Relation, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(relation, rows), relation.ddl)


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write each table's rows to Parquet and return the folder. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for relation in RELATIONS:
        table = make_arrow_table(relation, rows.get(relation.name, []))
        pq.write_table(table, folder / f"{relation.name}.parquet")
    return str(folder)


def collect_rows(df: DataFrame, *cols: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*cols or "*").collect()]


def collect_values(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    return Counter(collect_rows(left)) == Counter(collect_rows(right))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (relation.name for relation in RELATIONS):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> list:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [(value is None, value) for value in non_float_values]


def _normalize_types(type_names: Iterable[str]) -> list[str]:
    return [_TYPE_ALIASES.get(name, name) for name in type_names]


def assert_matches_sql(df: DataFrame, sql: str, folder: str, check_order: bool = False):
    cursor = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    sql_types = _normalize_types(column[1].id for column in cursor.description)
    assert (
        _normalize_types(field.dataType.typeName() for field in df.schema) == sql_types
    )
    expected = list(_normalize_value(cursor.fetchall()))
    actual = list(_normalize_value(df.collect()))
    if not check_order:
        expected.sort(key=_sort_key)
        actual.sort(key=_sort_key)
    assert actual == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def records_moved(spark: SparkSession):
    """Collect task metrics from an event log for the jobs run inside the context.

    The yielded counter is populated on exit: `read` and `shuffled` are record counts,
    `shuffled_bytes` is the shuffle write size, and `task_memory` is the highest peak execution
    memory of any task, in bytes.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(folder).as_uri()),
            conf,
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for file in Path(folder).glob("*/events_*"):
            for event in map(json.loads, file.read_text().splitlines()):
                if task := event.get("Task Metrics"):
                    metrics["read"] += task["Input Metrics"]["Records Read"]
                    metrics["shuffled"] += task["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    bytes_written = task["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ]
                    metrics["shuffled_bytes"] += bytes_written
                    metrics["task_memory"] = max(
                        metrics["task_memory"], task["Peak Execution Memory"]
                    )
