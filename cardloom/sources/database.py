"""A database is a directory of tables that can also be registered in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardloom.functions import quote_identifier
from cardloom.model import TABLES, TRANSACTIONS, Relation
from cardloom.sources.files import StoragePath
from cardloom.sources.layouts import TransactionTable
from cardloom.sources.scratch import new_scratch_path
from cardloom.sources.tables import Table


class Database:
    """A collection of tables under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Database:
        """Return the database at `path`, or an empty one in scratch space for a dry run."""
        return cls(spark, path or new_scratch_path(spark, "output"))

    def table(self, name: str, file_format: str = "parquet") -> Table:
        table_class = TransactionTable if name == TRANSACTIONS.name else Table
        return table_class(self.spark, f"{self.path}/{name}", file_format)

    def has(self, relation: Relation) -> bool:
        return self._export(relation).exists() or self.table(relation.name).exists()

    def read(self, relation: Relation, with_days: bool = False) -> DataFrame:
        """Read a relation's table, falling back to the plain Parquet export `<name>.parquet`.

        `with_days` includes the day column that the transactions table is clustered by.
        """
        table = self.table(relation.name)
        if table.exists():
            has_day_column = isinstance(table, TransactionTable)
            return (
                table.read_with_days() if with_days and has_day_column else table.read()
            )
        return self.spark.read.schema(relation.ddl).parquet(
            self._export(relation).as_pattern()
        )

    def table_to_extend(self, relation: Relation) -> Table:
        """Get or create a relation's table for use as a merge target.

        If only a plain export exists, it is copied first, as the new table would otherwise shadow it.
        """
        table = self.table(relation.name)
        if not table.exists() and self._export(relation).exists():
            table.replace(self.read(relation))
        table.create(StructType.fromDDL(relation.ddl))
        return table

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def create_tables(self, namespace: str) -> None:
        """Register the seven typed tables in the Spark catalog as `<namespace>.<table>`.

        Missing tables are created empty. The catalog points to each table's current version, so
        call this again after replacing one: SQL queries return stale data until then.
        """
        spark = self.spark
        root = _quote_sql_string(StoragePath(spark, self.path).absolute())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {root}"
        )
        for relation in TABLES:
            table_name = f"{quote_identifier(namespace)}.{relation.name}"
            location = _quote_sql_string(str(self.table_to_extend(relation).location()))
            if spark.catalog.tableExists(table_name):
                spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
            else:
                spark.sql(
                    f"CREATE TABLE {table_name} ({relation.ddl}) USING parquet "
                    f"OPTIONS (recursiveFileLookup true) LOCATION {location}"
                )

    def _export(self, relation: Relation) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{relation.name}.parquet")


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
