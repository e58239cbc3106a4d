"""Column expressions composed entirely of Spark built-in functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
ROW_NUMBER_BITS = 33


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def is_in_literals(column_name: str, literals: Iterable[str]) -> Column:
    """Build an `isin` predicate from SQL literals in one JVM call instead of one per value."""
    return expr(f"{quote_identifier(column_name)} IN ({', '.join(literals) or 'NULL'})")
