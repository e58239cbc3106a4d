"""Shared streaming infrastructure: file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardloom.model import Relation
from cardloom.sources.csv_files import read_feed
from cardloom.sources.database import Database
from cardloom.sources.files import StoragePath
from cardloom.sources.tables import Table
from cardloom.streaming.state import HistoryTable, UpsertTable

FILES_PER_BATCH = 1000

# By default, Spark ignores files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_CSV_FILE = "csv_file"
# Checkpoint subdirectories where Spark logs started and committed batches.
_BATCH_LOGS = ("offsets", "commits")


def read_file_stream(
    spark: SparkSession,
    path: str,
    relation: Relation,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in a directory, oldest first, as a stream for `StreamJob.start`.

    For CSV, only the file paths are streamed. The job then parses them the same way as a batch load.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if file_format == "csv":
        return reader.load(path, "binaryFile", _FILE_SCHEMA).select(
            col("path").alias(_CSV_FILE)
        )
    return reader.load(path, file_format, relation.ddl)


class StreamJob(ABC):
    """Base class for micro-batch jobs. Tables and the checkpoint are stored under `folder`.

    On restart, Spark replays the last uncommitted batch with the same id. `apply` tags its
    writes with that id to make them idempotent, so completed writes are not repeated.
    """

    reads: ClassVar[Relation]
    # Columns that `apply` does not use. Spark can't prune them across the foreachBatch boundary.
    ignores: ClassVar[tuple[str, ...]] = ()
    # Whether `apply` may scan its batch more than once, which makes it worth caching.
    rereads_batch: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.database = Database(spark, folder)
        self._checkpoint = f"{self.database.path}/checkpoint"
        self._cached: list[DataFrame] = []

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or trigger at an `interval` such as `1 minute`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.drop(*self.ignores)
            .writeStream.foreachBatch(self._read_and_apply)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def compact(self) -> None:
        """Compact the job's tables between runs, merging small batches and dropping stale rows.

        Compaction discards the record of written batch ids, so no batch may be pending replay.
        """
        checkpoint = StoragePath(self.spark, self._checkpoint)
        started_ids, committed_ids = (
            {f.name for f in (checkpoint / log).children()} for log in _BATCH_LOGS
        )
        if max(map(int, started_ids), default=None) != max(
            map(int, committed_ids), default=None
        ):
            raise RuntimeError(
                "The last batch is unfinished; run the job before compacting it"
            )
        for table in vars(self).values():
            if isinstance(table, Table | UpsertTable | HistoryTable):
                table.compact()

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches processed so far."""

    def _read_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.columns == [_CSV_FILE]:
            files = [StoragePath(self.spark, path) for (path,) in batch_df.collect()]
            batch_df = read_feed(self.spark, files, self.reads).select(
                *self.reads.columns
            )
        try:
            self.apply(
                self._for_this_batch(batch_df) if self.rereads_batch else batch_df,
                batch_id,
            )
        finally:
            while self._cached:
                self._cached.pop().unpersist()

    def _for_this_batch(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the current batch ends. Lost partitions are recomputed."""
        self._cached.append(df.persist())
        return df

    def _table(self, name: str, schema_ddl: str) -> Table:
        table = self.database.table(name)
        table.create(StructType.fromDDL(schema_ddl))
        return table
