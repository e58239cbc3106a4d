"""The data model: table schemas, raw feed schemas and column constraints."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Relation:
    """A table or feed definition: its name, key and ordered columns with their Spark types."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def without(self, *excluded: str) -> "Relation":
        """Return a copy of this relation without the given columns."""
        return Relation(
            self.name,
            tuple(column for column in self.key if column not in excluded),
            {
                column: dtype
                for column, dtype in self.columns.items()
                if column not in excluded
            },
        )


@dataclass(frozen=True)
class ForeignKey:
    """Columns of a child table that should match the key of a parent table."""

    name: str
    child: Relation
    columns: tuple[str, ...]
    parent: Relation


USERS = Relation(
    "users",
    ("id",),
    {
        "id": "bigint",
        "current_age": "int",
        "retirement_age": "int",
        "birth_year": "int",
        "birth_month": "int",
        "gender": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "per_capita_income": "decimal(12,2)",
        "yearly_income": "decimal(12,2)",
        "total_debt": "decimal(12,2)",
        "credit_score": "int",
        "num_credit_cards": "int",
    },
)
USER_LOCATIONS = Relation(
    "user_locations",
    ("latitude", "longitude"),
    {"latitude": "decimal(9,6)", "longitude": "decimal(9,6)", "address": "string"},
)
CARDS = Relation(
    "cards",
    ("id",),
    {
        "id": "bigint",
        "client_id": "bigint",
        "card_brand": "string",
        "card_type": "string",
        "card_number": "bigint",
        "expires": "string",
        "cvv": "int",
        "has_chip": "string",
        "num_cards_issued": "int",
        "credit_limit": "int",
        "acct_open_date": "string",
        "year_pin_last_changed": "int",
        "card_on_dark_web": "string",
    },
)
MERCHANT_CATEGORIES = Relation(
    "merchant_categories",
    ("mcc_code",),
    {"mcc_code": "bigint", "description": "string"},
)
ZIP_CODES = Relation(
    "zip_codes", ("zip",), {"zip": "string", "city": "string", "state": "string"}
)
TRANSACTIONS = Relation(
    "card_transactions",
    ("id",),
    {
        "id": "bigint",
        "date": "timestamp_ntz",
        "card_id": "bigint",
        "amount": "decimal(12,2)",
        "use_chip": "string",
        "merchant_id": "bigint",
        "zip": "string",
        "mcc": "bigint",
    },
)
TRANSACTION_ERRORS = Relation(
    "transaction_errors",
    ("transaction_id", "error"),
    {"transaction_id": "bigint", "error": "string"},
)

TABLES = (
    USERS,
    USER_LOCATIONS,
    CARDS,
    MERCHANT_CATEGORIES,
    ZIP_CODES,
    TRANSACTIONS,
    TRANSACTION_ERRORS,
)

FOREIGN_KEYS = (
    ForeignKey("users.location", USERS, ("latitude", "longitude"), USER_LOCATIONS),
    ForeignKey("cards.client_id", CARDS, ("client_id",), USERS),
    ForeignKey("card_transactions.card_id", TRANSACTIONS, ("card_id",), CARDS),
    ForeignKey("card_transactions.mcc", TRANSACTIONS, ("mcc",), MERCHANT_CATEGORIES),
    ForeignKey("card_transactions.zip", TRANSACTIONS, ("zip",), ZIP_CODES),
    ForeignKey(
        "transaction_errors.transaction_id",
        TRANSACTION_ERRORS,
        ("transaction_id",),
        TRANSACTIONS,
    ),
)

# Labels from fraud investigations. A transaction can have multiple, possibly conflicting, labels.
FRAUD_LABELS = Relation(
    "fraud_labels", (), {"transaction_id": "bigint", "is_fraud": "boolean"}
)

# A record's position in its source feed. Deduplication keeps the lowest line number per key.
LINE_NO = "line_no"

ID_FIELDS = ("id", "client_id", "card_id", "merchant_id", "mcc")
# For feeds parsed from text, this column lists each row's id fields that were not valid integers.
UNREADABLE_IDS = "unreadable_ids"


def _make_feed_relation(name: str, *fields: str) -> Relation:
    """Build a feed relation with id fields as bigints and all other fields as raw strings."""
    columns = {field: "bigint" if field in ID_FIELDS else "string" for field in fields}
    return Relation(name, (LINE_NO,), {LINE_NO: "bigint", **columns})


USER_FEED = _make_feed_relation(
    "raw_users",
    "id",
    "current_age",
    "retirement_age",
    "birth_year",
    "birth_month",
    "gender",
    "address",
    "latitude",
    "longitude",
    "per_capita_income",
    "yearly_income",
    "total_debt",
    "credit_score",
    "num_credit_cards",
)
CARD_FEED = _make_feed_relation("raw_cards", *CARDS.columns)
TRANSACTION_FEED = _make_feed_relation(
    "raw_transactions",
    "id",
    "date",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)
FEEDS = (USER_FEED, CARD_FEED, TRANSACTION_FEED)

CATEGORY_FILES = Relation(
    "raw_category_files", ("file_name",), {"file_name": "string", "content": "string"}
)

# Allowed values per column, in declaration order.
ALLOWED_VALUES = {
    "card_brand": ("Visa", "Mastercard", "Amex", "Discover"),
    "card_type": ("Credit", "Debit", "Debit (Prepaid)"),
    "has_chip": ("YES", "NO"),
    "card_on_dark_web": ("Yes", "No"),
    "use_chip": ("Swipe Transaction", "Online Transaction", "Chip Transaction"),
    "error": (
        "Bad Card Number",
        "Bad CVV",
        "Bad Expiration",
        "Bad PIN",
        "Bad Zipcode",
        "Insufficient Balance",
        "Technical Glitch",
    ),
}

# Maximum length of each free-text field in characters. Longer values are reported, never truncated.
MAX_TEXT_LENGTHS = {
    "gender": 10,
    "address": 300,
    "expires": 7,
    "acct_open_date": 7,
    "merchant_city": 100,
    "merchant_state": 2,
}

# Fields that arrive as currency-formatted strings.
MONEY_FIELDS = (
    "per_capita_income",
    "yearly_income",
    "total_debt",
    "credit_limit",
    "amount",
)
