"""DuckDB reference queries for the data quality reports."""

from cardloom.model import CARDS, TRANSACTIONS, USERS
from cardloom.plans.common_sql import (
    TYPED_FIELDS,
    parse_error_name,
    deduplicated_rows,
    parse_zip,
    money,
    typed_rows,
)

CLEAN_MONEY = f"""
    SELECT line_no, amount AS raw_amount, {money("amount")} AS amount FROM raw_transactions
"""

CLEAN_ZIP = (
    f"SELECT line_no, zip AS raw_zip, {parse_zip('zip')} AS zip FROM raw_transactions"
)

_ENUM_FIELDS = ("card_brand", "card_type", "has_chip", "card_on_dark_web", "use_chip")
_MAX_LENGTHS = (
    ("raw_users", "gender", 10),
    ("raw_users", "address", 300),
    ("raw_cards", "expires", 7),
    ("raw_cards", "acct_open_date", 7),
    ("raw_transactions", "merchant_city", 100),
    ("raw_transactions", "merchant_state", 2),
)
_HAS_UNKNOWN_ERROR = f"""EXISTS (
    FROM unnest(string_split(errors, ',')) items(item)
    WHERE trim(item, ' ') <> '' AND {parse_error_name("item")} IS NULL
)"""
_VALIDATION_RULES = (
    *((feed, "id", "missing_key", "id IS NULL") for feed in TYPED_FIELDS),
    *(
        (
            feed,
            field,
            "too_long",
            f"trim({field}, ' ') <> '' AND length({field}) > {max_length}",
        )
        for feed, field, max_length in _MAX_LENGTHS
    ),
    *(
        (
            feed,
            field,
            "not_listed" if field in _ENUM_FIELDS else "unreadable",
            f"trim({field}, ' ') <> '' AND {parse_expr} IS NULL",
        )
        for feed, fields in TYPED_FIELDS.items()
        for field, parse_expr in fields.items()
    ),
    ("raw_transactions", "errors", "not_listed", _HAS_UNKNOWN_ERROR),
)

VALIDATE_FEEDS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, line_no, '{field}' AS column_name, '{problem}' AS problem
    FROM {feed} WHERE {condition}
    """ for feed, field, problem, condition in _VALIDATION_RULES)

ENFORCE_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, id, min(line_no) AS kept_line, count(*) - 1 AS duplicates,
           count(*) FILTER (fields IS DISTINCT FROM kept) AS conflicts
    FROM (
        SELECT *, first(fields) OVER (PARTITION BY id ORDER BY line_no) AS kept
        FROM (SELECT id, line_no, struct_pack(*COLUMNS(* EXCLUDE (line_no))) AS fields FROM {feed})
    )
    WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    """ for feed in TYPED_FIELDS)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}.{fk_name}' AS foreign_key, count(link) AS checked_rows,
           count(link) FILTER (link NOT IN (SELECT {parent_key} FROM {parent})) AS orphan_rows
    FROM (SELECT {child_key} AS link FROM {child})
    """
    for child, fk_name, child_key, parent, parent_key in (
        (
            "users",
            "location",
            "latitude || ',' || longitude",
            "user_locations",
            "latitude || ',' || longitude",
        ),
        ("cards", "client_id", "client_id", "users", "id"),
        ("card_transactions", "card_id", "card_id", "cards", "id"),
        ("card_transactions", "mcc", "mcc", "merchant_categories", "mcc_code"),
        ("card_transactions", "zip", "zip", "zip_codes", "zip"),
        (
            "transaction_errors",
            "transaction_id",
            "transaction_id",
            "card_transactions",
            "id",
        ),
    )
)

CHECK_DEPENDENCIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dependency, lhs, count(*) AS n_values
    FROM (SELECT DISTINCT ({lhs})::VARCHAR AS lhs, {rhs} FROM {typed_rows(feed)})
    WHERE lhs IS NOT NULL GROUP BY lhs HAVING count(*) > 1
    """
    for name, feed, lhs, rhs in (
        ("zip_place", "raw_transactions", "zip", "merchant_city, merchant_state"),
        (
            "merchant_place",
            "raw_transactions",
            "merchant_id",
            "merchant_city, merchant_state",
        ),
        ("card_client", "raw_transactions", "card_id", "client_id"),
        ("location_address", "raw_users", "latitude || ',' || longitude", "address"),
    )
)

RECONCILE_DELIVERY = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, id, '{column}' AS column_name,
           old.{column}::VARCHAR AS stored_value, new.{column}::VARCHAR AS delivered_value
    FROM {table.name} old JOIN {deduplicated_rows(feed, "id")} new USING (id)
    WHERE old.{column} IS DISTINCT FROM new.{column}
    """
    for table, feed in zip((USERS, CARDS, TRANSACTIONS), TYPED_FIELDS)
    for column in table.without("id").columns
)
