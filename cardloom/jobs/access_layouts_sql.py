"""DuckDB reference SQL for the four layout lookups, run against the source tables."""


def _is_most_frequent(key: str, table: str) -> str:
    return f"""{key} = (
        SELECT {key} FROM {table} WHERE {key} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )"""


WRITE_ACCESS_LAYOUTS = " UNION ALL ".join(
    f"""
    SELECT '{layout}' AS layout, (SELECT count(*) FROM {table}) AS row_count,
           count(*) AS found_rows, sum({money_column})::DECIMAL(22, 2) AS found_total
    FROM {table} WHERE {condition}
    """
    for layout, table, money_column, condition in (
        ("by_date", "card_transactions", "amount", "date::DATE = DATE '2018-07-12'"),
        ("by_amount", "card_transactions", "amount", "amount > 100"),
        (
            "by_card",
            "card_transactions",
            "amount",
            _is_most_frequent("card_id", "card_transactions"),
        ),
        ("by_client", "cards", "credit_limit", _is_most_frequent("client_id", "cards")),
    )
)
