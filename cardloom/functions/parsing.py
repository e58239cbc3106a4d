"""Parsers for raw feed strings. Each returns null for invalid input instead of raising an error.

Spark's casts are more lenient than the feed formats (they accept `1e3`, `+7` or a date
without a time), so values are validated against a regex before casting.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    substring_index,
    translate,
    trim,
    try_element_at,
    when,
)

from cardloom.functions import ColumnOrName, as_column
from cardloom.functions.money import AMOUNT_TYPE

# Expected feed format for each value type.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
ZIP_PATTERN = r"[0-9]{1,5}(?:\.0?|-[0-9]{4})?"
MONEY_FORMAT_CHARS = "$," + string.whitespace


def _full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed text if it fully matches `pattern`, otherwise null."""
    return when(as_column(text).rlike(rf"\A *{pattern} *\z"), trim(text))


def parse_whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    return _full_match_or_null(text, INTEGER_PATTERN).try_cast(data_type)


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse a plain decimal, rounding half away from zero to the scale of `data_type`."""
    return _full_match_or_null(text, DECIMAL_PATTERN).try_cast(data_type)


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount such as `$1,234.50`, `$-77.00` or `($77.00)` (accounting notation)."""
    stripped = translate(text, MONEY_FORMAT_CHARS, "")
    signed = regexp_replace(stripped, r"\A\((.*)\)\z", "-$1")
    # Fast path: most amounts only need a leading dollar sign removed, which is much cheaper.
    fast_path = _full_match_or_null(ltrim(text, lit("$")), DECIMAL_PATTERN)
    return coalesce(fast_path, _full_match_or_null(signed, DECIMAL_PATTERN)).try_cast(
        AMOUNT_TYPE
    )


def parse_whole_dollars(text: ColumnOrName) -> Column:
    """Parse an amount, rounding first to cents and then to whole dollars."""
    return F.round(parse_money(text)).try_cast("int")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid calendar timestamp in `yyyy-MM-dd HH:mm:ss` format."""
    return _full_match_or_null(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_zip(text: ColumnOrName) -> Column:
    """Normalise a ZIP code to five digits. Accepts numeric (`611.0`) and ZIP+4 (`00611-1234`)."""
    digits = substring_index(
        substring_index(_full_match_or_null(text, ZIP_PATTERN), ".", 1), "-", 1
    )
    return lpad(digits, 5, "0")


def parse_listed(text: ColumnOrName, values: Sequence[str]) -> Column:
    """Map text to its canonical form in `values`, ignoring ASCII case."""
    text = as_column(text)
    lowercased = translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
    canonical_map = create_map(
        *(lit(item) for value in values for item in (value.lower(), value))
    )
    return when(text.isin(*values), text).otherwise(
        try_element_at(canonical_map, lowercased)
    )


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return trim(text) != ""
