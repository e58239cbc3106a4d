"""Date expressions for `timestamp_ntz` columns, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_format,
    datediff,
    dayofweek,
    dayofyear,
    lit,
    trunc,
)

from cardloom.functions import ColumnOrName, as_column

WEEK_NUMBERS = range(54)


def timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def truncate_to_day(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the month, a cheap grouping key to format after aggregation."""
    return trunc(truncate_to_day(time), "month")


def month_label(month: ColumnOrName) -> Column:
    return date_format(month, "yyyy-MM")


def sunday_week(time: ColumnOrName) -> Column:
    """Return the week of the year (0-53). Week 1 starts on the year's first Sunday."""
    day = truncate_to_day(time)
    return ((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def days_since(time: ColumnOrName, as_of: str | None) -> Column:
    """Return the calendar days from `time` to `as_of`, or to today if `as_of` is None."""
    end_date = current_date() if as_of is None else lit(as_of).cast("date")
    return datediff(end_date, truncate_to_day(time))
