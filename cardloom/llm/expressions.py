"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    flatten,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    size,
    transform,
    translate,
    when,
    zip_with,
)

_SCAN_BLOCK = 256
_OVERSAMPLING_FACTOR = 8


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Sanitize `text` for Python code: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def passes_hash_prefilter(
    hash_value: Column, row_count: Column, sample_size: int
) -> Column:
    """Return a hash predicate that keeps several times `sample_size` out of `row_count` rows.

    `orderBy().limit(n)` sends n rows from every task to a single task. Prefiltering reduces that.
    """
    return pmod(hash_value, row_count + 1) < _OVERSAMPLING_FACTOR * sample_size


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is equivalent and faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, so array functions don't re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an integer array from 0: element `i` combines the first `i` values.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        prefixes = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 1, _SCAN_BLOCK),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
