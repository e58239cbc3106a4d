"""Exact money arithmetic.

Amounts are summed as integer cents: a 64-bit integer sum is exact up to 92 quadrillion dollars
and much cheaper than a high-precision decimal sum. Results are converted back to decimals. Casting
to a smaller decimal scale rounds half away from zero, the rounding mode used by all reports.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, format_number, lit, try_divide

from cardloom.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
WHOLE_DOLLARS_TYPE = "decimal(22,0)"
PERCENT_TYPE = "decimal(22,1)"


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def to_dollars(cents: ColumnOrName) -> Column:
    return (as_column(cents) * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of non-null amounts, or null if there are none."""
    return to_dollars(F.sum(to_cents(amount)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide with enough decimal places to compare or round. Division by zero returns null."""
    return try_divide(as_column(numerator).cast(TOTAL_TYPE), denominator)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of non-null values to 18 decimal places.

    Spark's `avg` keeps only six decimal places, so double rounding can be off by a cent.
    """
    return safe_divide(F.sum(value), count(value))


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from `base` to `value` (one decimal), or null if `base` is 0."""
    relative_change = safe_divide(as_column(value) - as_column(base), base)
    return (F.round(relative_change, 3) * 100).cast(PERCENT_TYPE)


def format_dollars(value: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. `$1,234.50` or `$-5.00`. Nulls are preserved."""
    return concat(lit("$"), format_number(as_column(value).cast(TOTAL_TYPE), 2))
