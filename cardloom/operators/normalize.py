"""Transform raw text feeds into normalised tables.

`conform` parses a feed into typed columns. The `build_*` functions deduplicate the conformed rows
by key. Spark's column pruning skips the parsers for columns that a table doesn't use.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, element_at, explode, split

from cardloom.functions import ColumnOrName, quote_identifier
from cardloom.functions.parsing import (
    is_not_blank,
    parse_decimal,
    parse_listed,
    parse_money,
    parse_time,
    parse_whole_dollars,
    parse_whole_number,
    parse_zip,
)
from cardloom.model import (
    CARD_FEED,
    CARDS,
    ID_FIELDS,
    LINE_NO,
    ALLOWED_VALUES,
    MERCHANT_CATEGORIES,
    TRANSACTION_ERRORS,
    TRANSACTION_FEED,
    TRANSACTIONS,
    USER_FEED,
    USER_LOCATIONS,
    USERS,
    ZIP_CODES,
    Relation,
)
from cardloom.operators.ranking import top_per_group

# Parser for each raw text field. Fields not listed here pass through unchanged.
FIELD_PARSERS: dict[str, Callable[[ColumnOrName], Column]] = {
    "current_age": parse_whole_number,
    "retirement_age": parse_whole_number,
    "birth_year": parse_whole_number,
    "birth_month": parse_whole_number,
    "latitude": partial(parse_decimal, data_type=USERS.columns["latitude"]),
    "longitude": partial(parse_decimal, data_type=USERS.columns["longitude"]),
    "per_capita_income": parse_money,
    "yearly_income": parse_money,
    "total_debt": parse_money,
    "credit_score": parse_whole_number,
    "num_credit_cards": parse_whole_number,
    "card_number": partial(parse_whole_number, data_type="bigint"),
    "cvv": parse_whole_number,
    "num_cards_issued": parse_whole_number,
    "credit_limit": parse_whole_dollars,
    "year_pin_last_changed": parse_whole_number,
    "date": parse_time,
    "amount": parse_money,
    "zip": parse_zip,
    **{
        name: partial(parse_listed, values=values)
        for name, values in ALLOWED_VALUES.items()
    },
}


def clean_money(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse currency strings into exact decimals, ignoring any `columns` missing from `df`."""
    money_cols = set(df.columns).intersection(columns)
    return df.withColumns(
        {
            name: parse_money(col(quote_identifier(name)).cast("string"))
            for name in money_cols
        }
    )


def clean_zip(df: DataFrame, column: str = "zip") -> DataFrame:
    """Normalise a zip code column to five digits. Invalid values become null."""
    return df.withColumn(
        column, parse_zip(col(quote_identifier(column)).cast("string"))
    )


def conform(feed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse a raw feed into typed columns. Unparseable values become null; no rows are dropped.

    `extra_cols` are evaluated against the raw text and appended.
    """
    typed_cols = (
        FIELD_PARSERS.get(name, col)(name).alias(name) for name in feed.columns
    )
    return feed.select(*typed_cols, *extra_cols)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName] = (LINE_NO,)
) -> DataFrame:
    """Keep the first row per key according to `order_by`, dropping rows with a null in the key.

    Each task deduplicates its own rows before the shuffle, so heavily duplicated keys do not
    cause skew.
    """
    return top_per_group(df.dropna(subset=list(key)), key, order_by, 1, "_place").drop(
        "_place"
    )


def _deduplicate_for_table(df: DataFrame, table: Relation) -> DataFrame:
    return deduplicate_by_key(df, table.key).select(*table.columns)


def build_users(user_lines: DataFrame) -> DataFrame:
    """Return one row per user id, excluding the address."""
    return _deduplicate_for_table(user_lines, USERS)


def build_user_locations(user_lines: DataFrame) -> DataFrame:
    """Return one address per coordinate pair, including those from rows with no user id."""
    return _deduplicate_for_table(user_lines, USER_LOCATIONS)


def build_cards(card_lines: DataFrame) -> DataFrame:
    """Return one row per card id, including cards with no matching user."""
    return _deduplicate_for_table(card_lines, CARDS)


def build_transactions(transaction_lines: DataFrame) -> DataFrame:
    """Return one row per transaction id, excluding columns normalised into other tables."""
    return _deduplicate_for_table(transaction_lines, TRANSACTIONS)


def build_zip_codes(transaction_lines: DataFrame) -> DataFrame:
    """Return one row per zip code, with the city and state from its first occurrence."""
    renames = {"merchant_city": "city", "merchant_state": "state"}
    return _deduplicate_for_table(
        transaction_lines.withColumnsRenamed(renames), ZIP_CODES
    )


def derive_zipcodes(raw_df: DataFrame, order_by: str) -> DataFrame:
    """Return each `zipcode` in raw transactions, with the city and state from its first record.

    Records are sorted by `order_by` (numerically for an id or line number), then by city and
    state, with nulls last.
    """
    location_cols = ("merchant_city", "merchant_state")
    sort_key = col(quote_identifier(order_by))
    if order_by in (LINE_NO, *ID_FIELDS):
        sort_key = sort_key.try_cast("bigint")
    cleaned = clean_zip(raw_df).select(
        col("zip").alias("zipcode"), *location_cols, sort_key.alias("_order")
    )
    sort_order = [asc_nulls_last(name) for name in ("_order", *location_cols)]
    return deduplicate_by_key(cleaned, ["zipcode"], sort_order).drop("_order")


def explode_errors(transaction_lines: DataFrame, ends_only: bool = False) -> DataFrame:
    """Explode error lists into one row per non-blank item; `error` is null for unknown values."""
    items = split("errors", ",")
    if ends_only:
        items = array(element_at(items, 1), element_at(items, -1))
    return (
        transaction_lines.dropna(subset=["id", "errors"])
        .select(col("id").alias("transaction_id"), explode(items).alias("item"))
        .filter(is_not_blank("item"))
        .select("transaction_id", FIELD_PARSERS["error"]("item").alias("error"))
    )


def build_transaction_errors(
    transaction_lines: DataFrame, ends_only: bool = False
) -> DataFrame:
    """Return one row per transaction and allowed error value, across all of its source rows.

    With `ends_only`, only the first and last items of each error list are used.
    """
    return explode_errors(transaction_lines, ends_only).dropna().distinct()


def build_merchant_categories(entries: DataFrame) -> DataFrame:
    """Return one category entry per parseable code, preferring the file name that sorts first."""
    parsed = entries.withColumn("mcc_code", parse_whole_number("code", "bigint"))
    deduplicated = deduplicate_by_key(
        parsed, MERCHANT_CATEGORIES.key, ["file_name", "precedence"]
    )
    return deduplicated.select(*MERCHANT_CATEGORIES.columns)


class TableSpec(NamedTuple):
    """A target table, its source feed and the function that builds it from conformed rows."""

    table: Relation
    feed: Relation
    build: Callable[[DataFrame], DataFrame]


TABLE_SPECS = {
    spec.table.name: spec
    for spec in (
        TableSpec(USERS, USER_FEED, build_users),
        TableSpec(USER_LOCATIONS, USER_FEED, build_user_locations),
        TableSpec(CARDS, CARD_FEED, build_cards),
        TableSpec(ZIP_CODES, TRANSACTION_FEED, build_zip_codes),
        TableSpec(TRANSACTIONS, TRANSACTION_FEED, build_transactions),
        TableSpec(TRANSACTION_ERRORS, TRANSACTION_FEED, build_transaction_errors),
    )
}
