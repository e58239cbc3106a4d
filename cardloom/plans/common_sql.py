"""Shared DuckDB SQL fragments for the reference queries.

The queries are written for clarity, directly from the report definitions, and share no code
with the Spark operators that they are used to test.
"""


def ratio(dividend: str, divisor: str, scale: int = 2, half_even: bool = False) -> str:
    """Build an exactly rounded quotient using integers, as DuckDB divides decimals as doubles."""
    numerator = f"abs((({dividend}) * 100)::HUGEINT) * {10**scale}"
    denominator = f"nullif(abs((({divisor}) * 100)::HUGEINT), 0)"
    unscaled = f"(2 * {numerator} + {denominator}) // (2 * {denominator})"
    if half_even:
        unscaled += f" - ((2 * {numerator}) % (4 * {denominator}) = {denominator})::INT"
    signed = f"(sign({dividend}) * sign({divisor}) * ({unscaled}))::DECIMAL(28, 0)"
    return f"({signed} * {10**-scale:.{scale}f})::DECIMAL(22, {scale})"


def mean(expr: str, scale: int = 2, half_even: bool = False) -> str:
    return ratio(f"sum({expr})", f"count({expr})", scale, half_even)


def format_dollars(expr: str) -> str:
    cents = f"abs(({expr}) * 100)::BIGINT"
    prefix = f"if(({expr}) < 0, '$-', '$')"
    return f"{prefix} || format('{{:,}}.{{:02d}}', {cents} // 100, {cents} % 100)"


def age_label(*lower_bounds: int) -> str:
    """Bucket ages by `lower_bounds`. Null ages and those below the first bound go in the last."""
    when_clauses = (
        f"WHEN current_age >= {low} AND current_age < {high} THEN '{low}-{high - 1}'"
        for low, high in zip(lower_bounds, lower_bounds[1:])
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{lower_bounds[-1]}+' END"


def churn_status(days_inactive: str) -> str:
    return f"if({days_inactive} > 365, 'Churned', if({days_inactive} > 90, 'At Risk', 'Active'))"


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"


def parse_integer(field: str, data_type: str = "INT") -> str:
    return _cast_if_matches(f"trim({field}, ' ')", "-?[0-9]+", data_type)


def parse_coordinate(field: str) -> str:
    return _cast_if_matches(
        f"trim({field}, ' ')", r"-?[0-9]+(\.[0-9]+)?", "DECIMAL(9, 6)"
    )


def money(field: str) -> str:
    stripped = rf"regexp_replace({field}, '[$,\x09-\x0d ]', '', 'g')"
    signed = f"if({stripped} LIKE '(%)', '-' || {stripped}[2:-2], {stripped})"
    return _cast_if_matches(signed, r"-?[0-9]+(\.[0-9]+)?", "DECIMAL(12, 2)")


def parse_timestamp(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return _cast_if_matches(f"trim({field}, ' ')", pattern, "TIMESTAMP")


def parse_zip(field: str) -> str:
    digits = rf"regexp_extract({field}, '^ *(\d{{1,5}})(\.|\.0|-\d{{4}})? *$', 1)"
    return f"lpad(nullif({digits}, ''), 5, '0')"


def parse_enum(field: str, *values: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{value.lower()}' THEN '{value}'" for value in values
    )
    return f"CASE lower(trim({field}, ' ')) {when_clauses} END"


def parse_error_name(field: str) -> str:
    return parse_enum(
        field,
        "Bad Card Number",
        "Bad CVV",
        "Bad Expiration",
        "Bad PIN",
        "Bad Zipcode",
        "Insufficient Balance",
        "Technical Glitch",
    )


# SQL parse expression for each typed field, keyed by feed.
TYPED_FIELDS = {
    "raw_users": {
        **{
            field: parse_integer(field)
            for field in ("current_age", "retirement_age", "birth_year", "birth_month")
        },
        **{field: parse_coordinate(field) for field in ("latitude", "longitude")},
        **{
            field: money(field)
            for field in ("per_capita_income", "yearly_income", "total_debt")
        },
        **{
            field: parse_integer(field)
            for field in ("credit_score", "num_credit_cards")
        },
    },
    "raw_cards": {
        "card_brand": parse_enum(
            "card_brand", "Visa", "Mastercard", "Amex", "Discover"
        ),
        "card_type": parse_enum("card_type", "Credit", "Debit", "Debit (Prepaid)"),
        "card_number": parse_integer("card_number", "BIGINT"),
        "cvv": parse_integer("cvv"),
        "has_chip": parse_enum("has_chip", "YES", "NO"),
        "num_cards_issued": parse_integer("num_cards_issued"),
        "credit_limit": f"try_cast(round({money('credit_limit')}) AS INT)",
        "year_pin_last_changed": parse_integer("year_pin_last_changed"),
        "card_on_dark_web": parse_enum("card_on_dark_web", "Yes", "No"),
    },
    "raw_transactions": {
        "date": parse_timestamp("date"),
        "amount": money("amount"),
        "use_chip": parse_enum(
            "use_chip", "Swipe Transaction", "Online Transaction", "Chip Transaction"
        ),
        "zip": parse_zip("zip"),
    },
}


def typed_rows(feed: str) -> str:
    replacements = ", ".join(
        f"{expr} AS {field}" for field, expr in TYPED_FIELDS[feed].items()
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {feed})"


def deduplicated_rows(feed: str, *keys: str) -> str:
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in keys)
    return f"""(
        SELECT * FROM {typed_rows(feed)} WHERE {keys_not_null}
        QUALIFY line_no = min(line_no) OVER (PARTITION BY {", ".join(keys)})
    )"""


# Transactions inner-joined to cards, including the card columns.
CARD_PAYMENTS = """(
    SELECT card_transactions.*, cards.* EXCLUDE (id)
    FROM card_transactions JOIN cards ON cards.id = card_id
)"""

# CARD_PAYMENTS inner-joined to users, including the user columns.
USER_PAYMENTS = f"""(
    SELECT paid.*, users.* EXCLUDE (id) FROM {CARD_PAYMENTS} paid JOIN users ON users.id = client_id
)"""
