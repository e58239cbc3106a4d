"""Versioned tables with atomic writes, so an interrupted job can be rerun safely.

Spark's `overwrite` mode deletes the old rows before the new ones exist, and its `append` mode
is not idempotent on retry. A `Table` therefore only ever adds directories:

    users/
      v000001/...             superseded; left for active readers and the retention policy
      v000002/
        _table.json           the schema; written last to commit the version
        part-*.parquet        data written by `replace`
        batch-00000007/       data from one `append`, renamed into place when complete

Any Spark job can read a version with the `recursiveFileLookup` option. Concurrent writers are
not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from cardloom.functions import quote_identifier
from cardloom.sources.files import StoragePath

_VERSION_NAME = re.compile(r"v([0-9]+)")
_DEFINITION_FILE = "_table.json"
_METADATA_FILE = "_note.json"
_FORMAT_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": "false"}}

# Takes the number of rows written and returns metadata to commit along with the data.
MetadataFactory = Callable[[int], dict]


class Table:
    """A directory of Parquet or JSON Lines files with atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.file_format = file_format

    @property
    def name(self) -> str:
        return self.folder.name

    def location(self) -> StoragePath | None:
        """Return the current version's directory, or None if no version has been committed."""
        for _, version_dir in sorted(self._versions().items(), reverse=True):
            if (version_dir / _DEFINITION_FILE).exists():
                return version_dir
        return None

    def exists(self) -> bool:
        return self.location() is not None

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read a snapshot of the table or of a single batch. Later writes don't affect it."""
        return self._load(None if batch_id is None else [_batch_folder(batch_id)])

    def additions(self) -> list[str]:
        """Return the directory names appended since the last `replace`, with batches in order."""
        version_dir = self.location()
        append_dirs = (
            version_dir.children("add-") + version_dir.children("batch-")
            if version_dir
            else []
        )
        return [path.name for path in append_dirs]

    def read_additions(self, names: Sequence[str]) -> DataFrame:
        return self._load(names)

    def create(self, schema: StructType) -> StoragePath:
        """Create an empty table if none exists, and return the current version's directory."""
        version_dir = self.location()
        if version_dir is None:
            version_dir = self._next_version()
            _write_definition(version_dir, schema, ())
        return version_dir

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: MetadataFactory | None = None,
    ) -> int:
        """Overwrite the table with `df` and return the row count. `df` may read from this table."""
        version_dir = self._next_version()
        row_count = self._write(df, version_dir, partition_by, note)
        _write_definition(version_dir, df.schema, partition_by)
        return row_count

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        note: MetadataFactory | None = None,
    ) -> int:
        """Append `df`, matching columns by name, and return the number of rows written.

        Passing `batch_id` makes the append idempotent: an already committed batch is skipped.
        """
        version_dir = self.create(df.schema)
        schema, partition_by = _read_definition(version_dir)
        if partition_by:
            raise ValueError(f"{self.name} is partitioned and can only be replaced")
        target_dir = version_dir / (
            f"add-{uuid.uuid4().hex}" if batch_id is None else _batch_folder(batch_id)
        )
        if target_dir.exists():
            return 0
        staging_dir = version_dir / f"_draft-{uuid.uuid4().hex}"
        row_count = self._write(self._fitted(df, schema), staging_dir, (), note)
        staging_dir.rename(target_dir)
        return row_count

    def compact(self) -> None:
        """Rewrite the table, including all appends, into fewer and larger files."""
        self.replace(self.read())

    def batches(self) -> list[int]:
        """Return the ids of the batches appended since the last `replace`."""
        version_dir = self.location()
        batch_dirs = version_dir.children("batch-") if version_dir else []
        return [int(path.name.removeprefix("batch-")) for path in batch_dirs]

    def notes(self) -> list[dict]:
        """Return the commit metadata of the last `replace` and later appends, with batches in order."""
        version_dir = self.location()
        if version_dir is None:
            return []
        commit_dirs = [version_dir, *(version_dir / name for name in self.additions())]
        metadata_files = (path / _METADATA_FILE for path in commit_dirs)
        return [
            json.loads(file.first_line()) for file in metadata_files if file.exists()
        ]

    def _load(
        self, subdirs: Sequence[str] | None, *extra_fields: StructField
    ) -> DataFrame:
        version_dir = self.location()
        if version_dir is None:
            raise FileNotFoundError(f"There is no table at {self.folder}")
        schema, partition_by = _read_definition(version_dir)
        paths = (
            [version_dir]
            if subdirs is None
            else [version_dir / name for name in subdirs]
        )
        return self.spark.read.load(
            [path.as_pattern() for path in paths],
            self.file_format,
            StructType([*schema, *extra_fields]),
            recursiveFileLookup=not partition_by,
        )

    def _versions(self) -> dict[int, StoragePath]:
        matches = (
            (_VERSION_NAME.fullmatch(path.name), path)
            for path in self.folder.children("v")
        )
        return {int(match[1]): path for match, path in matches if match}

    def _next_version(self) -> StoragePath:
        return self.folder / f"v{max(self._versions(), default=0) + 1:06d}"

    def _fitted(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Cast `df` to the table schema, filling missing columns with null."""
        source_types = {field.name: field.dataType for field in df.schema}
        if unknown_columns := source_types.keys() - set(schema.names):
            raise ValueError(f"{self.name} has no columns {sorted(unknown_columns)}")
        casts = {
            name: (
                col(quote_identifier(name)) if name in source_types else lit(None)
            ).cast(target_type)
            for name in schema.names
            if source_types.get(name) != (target_type := schema[name].dataType)
        }
        return df.withColumns(casts)

    def _write(
        self,
        rows: DataFrame,
        output_dir: StoragePath,
        partition_by: Sequence[str],
        note: MetadataFactory | None,
    ) -> int:
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.save(
            str(output_dir),
            self.file_format,
            partitionBy=list(partition_by) or None,
            **_FORMAT_OPTIONS[self.file_format],
        )
        row_count = observation.get["rows"]
        if note:
            (output_dir / _METADATA_FILE).write_text(json.dumps(note(row_count)))
        return row_count


def _batch_folder(batch_id: int) -> str:
    return f"batch-{batch_id:08d}"


def _write_definition(
    version_dir: StoragePath, schema: StructType, partition_by: Sequence[str]
) -> None:
    definition = {
        "schema": schema.toNullable().jsonValue(),
        "partition_by": list(partition_by),
    }
    (version_dir / _DEFINITION_FILE).write_text(json.dumps(definition))


def _read_definition(version_dir: StoragePath) -> tuple[StructType, list[str]]:
    definition = json.loads((version_dir / _DEFINITION_FILE).first_line())
    return StructType.fromJson(definition["schema"]), definition["partition_by"]
