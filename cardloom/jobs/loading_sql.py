"""DuckDB SQL equivalents of the load jobs, defined over the raw feeds."""

from cardloom.plans.common_sql import parse_error_name, deduplicated_rows, parse_integer
from cardloom.plans.spending_sql import top_spenders

LOAD_USERS = (
    f"SELECT * EXCLUDE (line_no, address) FROM {deduplicated_rows('raw_users', 'id')}"
)

LOAD_USER_LOCATIONS = f"""
    SELECT latitude, longitude, address FROM {deduplicated_rows("raw_users", "latitude", "longitude")}
"""

LOAD_CARDS = f"SELECT * EXCLUDE (line_no) FROM {deduplicated_rows('raw_cards', 'id')}"

LOAD_ZIP_CODES = f"""
    SELECT zip, merchant_city AS city, merchant_state AS state
    FROM {deduplicated_rows("raw_transactions", "zip")}
"""

LOAD_TRANSACTIONS = f"""
    SELECT * EXCLUDE (line_no, client_id, merchant_city, merchant_state, errors)
    FROM {deduplicated_rows("raw_transactions", "id")}
"""

LOAD_TRANSACTION_ERRORS = f"""
    SELECT DISTINCT id AS transaction_id, {parse_error_name("item")} AS error
    FROM (SELECT id, unnest(string_split(errors, ',')) AS item FROM raw_transactions)
    WHERE id IS NOT NULL AND error IS NOT NULL
"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,\r\n]*)'
_CSV_RECORD_PATTERN = (
    rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?(?:,{_CSV_FIELD_PATTERN})*\r?\n"
)


def _unquote_field(field: str) -> str:
    return f"""if({field} LIKE '"%"', replace({field}[2:-2], '""', '"'), {field})"""


LOAD_CATEGORIES_CSV = f"""
    WITH files AS (
        SELECT file_name,
               regexp_extract_all(content || chr(10), '{_CSV_RECORD_PATTERN}', 1) AS codes,
               regexp_extract_all(content || chr(10), '{_CSV_RECORD_PATTERN}', 2) AS texts
        FROM raw_category_files WHERE file_name LIKE '%.csv'
    ),
    records AS (
        SELECT file_name, generate_subscripts(codes, 1) AS place,
               unnest(codes) AS code, unnest(texts) AS text
        FROM files
    )
    SELECT {parse_integer(_unquote_field("code"), "BIGINT")} AS mcc_code,
           first(nullif({_unquote_field("text")}, '') ORDER BY file_name, place) AS description
    FROM records WHERE place > 1 GROUP BY 1 HAVING mcc_code IS NOT NULL
"""

FEED_TO_TOP_SPENDERS = top_spenders(f"""(
    SELECT client_id, gender, current_age, amount
    FROM ({LOAD_TRANSACTIONS})
    JOIN ({LOAD_CARDS}) card ON card.id = card_id
    JOIN ({LOAD_USERS}) client ON client.id = client_id
)""")
