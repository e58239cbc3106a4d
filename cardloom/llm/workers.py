"""Helpers for running NumPy and Arrow code on executors, in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from cardloom.llm.expressions import temp_column_name
from cardloom.sources.files import StoragePath
from cardloom.sources.scratch import create_temp_folder

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_initialized_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, str(BATCH_BYTES))
    if spark.sparkContext not in _initialized_contexts:
        archive = (
            StoragePath(spark, create_temp_folder(spark, "code"))
            / "cardloom_workers.zip"
        )
        archive.write_bytes(_zip_library())
        spark.sparkContext.addPyFile(archive.absolute())
        _initialized_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    package = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by calling `compute` with one Arrow array per input column.

    All other columns stay in the JVM, and no shuffle is needed.
    """
    prepare_workers(df.sparkSession)
    fields = StructType.fromDDL(schema)
    tmp_col = temp_column_name()

    def as_struct(*arrays: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(*arrays), names=fields.names)

    as_struct.__name__ = compute.__name__
    # Mark the UDF nondeterministic so the optimizer cannot duplicate it in a filter on its output.
    udf = arrow_udf(as_struct, fields).asNondeterministic()
    computed = df.withColumn(tmp_col, udf(*inputs))
    return computed.withColumns(
        {name: col(tmp_col)[name] for name in fields.names}
    ).drop(tmp_col)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call `mapInArrow` after shipping this package to the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `applyInArrow` after shipping this package. The caller must bound the group size."""
    prepare_workers(df.sparkSession)

    # Wrap `transform` because Spark inspects type hints, and a `functools.partial` has none.
    def transform_group(group: pa.Table) -> pa.Table:
        return transform(group)

    return df.groupBy(*keys).applyInArrow(transform_group, schema)
