"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardloom.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`, for output that was given no other place."""
    return str(_get_scratch_root(spark) / f"{prefix}_{uuid.uuid4().hex}")


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder below `spark.checkpoint.dir` that lasts as long as the application."""
    return str(_get_scratch_root(spark).new_temporary_folder(prefix))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a directory from `create_temp_folder` and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = create_temp_folder(spark, prefix)
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, partition_column: str, prefix: str
) -> DataFrame:
    """Like `materialize`, but partitioned by `partition_column` to enable partition pruning."""
    spark = df.sparkSession
    path = create_temp_folder(spark, prefix)
    df.write.parquet(path, mode="append", partitionBy=partition_column)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> StoragePath:
    """Return the scratch root under the checkpoint directory; only local mode has a temp fallback."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir) / "cardloom"
