"""A small edge-case database: nulls, ties, orphan records, boundary values and malformed text.

All people, card numbers, addresses and corrupted values are synthetic. Values are sampled from
short lists so that ties and exact boundary values are common.
"""

import random
from datetime import datetime, timedelta

from cardloom.model import ALLOWED_VALUES

AGES = (None, 17, 18, 24, 25, 26, 29, 30, 39, 40, 49, 50, 59, 60, 64, 65)
SCORES = (None, 579, 580, 649, 650, 669, 670, 739, 740, 749, 750, 799, 800)
GENDERS = ("Male", "Male", "Female", "Female", "female", "Male ", "", None)
INCOMES = (None, "0", "-5", "100", "30000.50", "90000")
AMOUNTS = (
    None,
    "0",
    "0.01",
    "-0.01",
    "10.50",
    "10.50",
    "-10.50",
    "99.99",
    "100",
    "100.01",
    "500",
)
ZIPS = (None, "00611", "00612", "10001", "10001 ", "99999")
TIMESTAMPS = (
    "1969-12-31 23:59:30",
    "2012-06-01 00:00:00",
    "2017-12-31 23:59:00",
    "2018-07-12 00:00:00",
    "2018-07-12 23:59:59",
    "2018-12-30 12:00:00",
    "2018-12-31 23:59:00",
    "2019-01-05 23:59:30",
    "2019-01-31 23:59:59",
    "2019-03-10 02:30:00",
    "2019-07-04 10:59:00",
    "2019-10-01 23:59:00",
    "2019-11-03 01:59:30",
    "2019-12-31 23:59:59",
)

NUMBER_TEXTS = (
    None,
    "",
    "  ",
    "30",
    "007",
    " 52  ",
    "-3",
    "+3",
    "12.5",
    "7x",
    "9\n",
    "2147483648",
)
MONEY_TEXTS = (
    *(
        None,
        "",
        " ",
        "\t",
        "$",
        "NaN",
        "1e3",
        "12.3.4",
        "($5.00",
        "(-5)",
        ".5",
        "5.",
        "€14",
    ),
    *(
        "$14.57",
        "$1,234.50",
        "$-77.00",
        "-$77.00",
        "($77.00)",
        " $ 3.045\t",
        "-0.005",
        "2.495",
    ),
    *("2147483647.49", "2147483647.50", "9999999999.99", "9999999999.995"),
)
COORDINATE_TEXTS = (
    None,
    "",
    "34.15",
    "34.150000",
    " -80.25 ",
    "-0.0000005",
    "0",
    "1000",
    "N",
)
TIME_TEXTS = (
    *(None, "", "2020-02-29 10:00:00", " 2020-03-08 02:30:00 ", "2019-12-31 23:59:59"),
    *(
        "2020-02-30 10:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01",
        "2020-01-01T10:00:00",
    ),
)
ZIP_TEXTS = (
    None,
    " ",
    "611",
    "611.",
    "611.0",
    "00611-1234",
    " 77 ",
    "4410-2",
    "1234567",
    "６１１",
)
FREE_TEXTS = (
    *(
        None,
        "",
        " " * 12,
        "QK",
        "qk",
        " Lower Town ",
        'The "Old" Mill',
        "Hill, Upper",
        "Møllehus",
    ),
    *("two\nlines", "back\\slash\\", "#1", "😀😀", "x" * 301),
)
ERROR_TEXTS = (
    None,
    "",
    " , ",
    "Bad PIN",
    "bad pin, Bad CVV,Technical Glitch",
    "Bad PIN,,Gremlins",
)

CATEGORY_FILES = {
    "b.csv": 'id,text\r\n1,"One, two"\r\n 02 , padded \r\n1,again\r\nx,no code\r\n3,\r\n4\r\n\r\n',
    "a.csv": '9,header\n5,"say ""hi""\nthere",spare\n"6",""\n2,first file\n'
    + "9" * 20
    + ",huge",
    "empty.csv": "",
    "b.json": '{"1": "one", " 02 ": " pad\\u00e9 ", "01": "uno", "x": "no", "3": "", "4": null}',
    "a.json": '{"2": "first file", "5": [1, {"a": true}], "6": 12}',
    "cut.json": '{"7": "seven", "8": "ei',
    "list.json": '[{"9": "nine"}]',
    "notes.txt": "10,ten",
}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    choice = random.Random(seed).choice
    return {**_generate_stored_tables(choice), **_generate_feeds(choice)}


def _generate_stored_tables(choice) -> dict[str, list[dict]]:
    def sample_category(column: str):
        return choice((*ALLOWED_VALUES[column], None, "other"))

    def sample_timestamp(card_id: int | None) -> datetime | None:
        """Sample a transaction timestamp, within minutes of a boundary about half the time.

        The last active year varies by card. Card 7 has only null timestamps, and card 9's non-null
        timestamps are sentinel values at the extremes of the supported date range.
        """
        if card_id == 7 or choice(range(30)) == 0:
            return None
        if card_id == 9:
            return choice((datetime(1, 1, 9), datetime(9999, 12, 31, 23, 59, 59)))
        last_year = 2019 - (card_id or 1) % 5 // 2
        if choice((True, False)):
            return datetime(
                choice(range(2016, last_year + 1)),
                choice(range(1, 13)),
                choice((1, 28)),
            )
        boundary = choice([ts for ts in TIMESTAMPS if int(ts[:4]) <= last_year])
        return datetime.fromisoformat(boundary) + timedelta(
            seconds=choice((0, 1, 119, 120, 239, 400))
        )

    other_ids = range(2, 75)
    card_ids = [
        choice((1, choice((None, 999, *other_ids)), choice(other_ids)))
        for _ in range(1200)
    ]
    coordinates = (None, *range(12))
    return {
        "users": [
            {
                "current_age": choice(AGES),
                "gender": choice(GENDERS),
                "latitude": choice(coordinates),
                "longitude": choice(coordinates),
                "yearly_income": choice(INCOMES),
                "total_debt": choice(INCOMES),
                "credit_score": choice(SCORES),
            }
            for _ in range(70)
        ],
        "user_locations": [
            {"latitude": n // 12, "longitude": n % 12} for n in range(100)
        ],
        "cards": [
            {
                "client_id": (
                    choice((None, 998, 2)) if i % 5 == 4 else choice(range(1, 66))
                ),
                "card_brand": sample_category("card_brand"),
                "card_type": sample_category("card_type"),
                "card_number": choice((None, *range(90))),
                "credit_limit": choice((None, 0, 2_000_000_000)),
                "card_on_dark_web": choice(("No", "No", "No", "Yes", "yes", None)),
            }
            for i in range(80)
        ],
        "merchant_categories": [
            {"mcc_code": code, "description": text}
            for code, text in enumerate(
                ("Food", "Food", "food", None, "Épices", "Zoo"), start=1
            )
        ],
        "zip_codes": [
            {"zip": "00611", "city": "Møllehus", "state": "QK"},
            {"zip": "00612"},
            {"zip": "10001", "city": "Lower Town", "state": "QZ"},
            {"zip": "20002", "city": "No Sales", "state": "QZ"},
        ],
        "card_transactions": [
            {
                "date": sample_timestamp(card_id),
                "card_id": card_id,
                "amount": (
                    None
                    if card_id == 8
                    else choice(AMOUNTS * 30 + ("9999999999.99", "-900"))
                ),
                "use_chip": sample_category("use_chip"),
                "merchant_id": choice((None, 1, 1, 2, 3, *range(4, 12))),
                "zip": choice(ZIPS),
                "mcc": choice((None, *range(1, 8))),
            }
            for card_id in card_ids
        ],
        "transaction_errors": [
            {"transaction_id": transaction_id, "error": error}
            for step, error in ((7, "Bad PIN"), (11, "Bad CVV"), (50, "bad pin"))
            for transaction_id in range(0, 1300, step)
        ],
        "fraud_labels": [
            {
                "transaction_id": choice(range(1300)),
                "is_fraud": choice((None, True, False, False)),
            }
            for _ in range(600)
        ],
    }


def _generate_feeds(choice) -> dict[str, list[dict]]:
    def sample_raw_category(column: str):
        value = choice(ALLOWED_VALUES[column])
        return choice(
            (
                value,
                value.upper(),
                f" {value.lower()} ",
                f"{value}\t",
                "other",
                "",
                None,
            )
        )

    def build_feed(rows: list[dict]) -> list[dict]:
        """Duplicate every ninth row and assign descending line numbers, so rows are out of order."""
        rows = rows + rows[::9]
        return [{"line_no": 3 * (len(rows) - i), **row} for i, row in enumerate(rows)]

    def sample_fields(values: tuple, *names: str) -> dict:
        return {name: choice(values) for name in names}

    users = [
        {
            "id": choice((None, *range(50, 90))),
            **sample_fields(
                NUMBER_TEXTS,
                "current_age",
                "retirement_age",
                "birth_year",
                "birth_month",
            ),
            **sample_fields(NUMBER_TEXTS, "credit_score", "num_credit_cards"),
            **sample_fields(COORDINATE_TEXTS, "latitude", "longitude"),
            **sample_fields(
                MONEY_TEXTS, "per_capita_income", "yearly_income", "total_debt"
            ),
            "gender": choice((*GENDERS, "prefers not to say")),
            "address": choice(FREE_TEXTS),
        }
        for _ in range(90)
    ]
    cards = [
        {
            "id": choice((None, *range(60))),
            "client_id": choice((None, *range(45, 90))),
            **{
                name: sample_raw_category(name)
                for name in ("card_brand", "card_type", "has_chip")
            },
            **sample_fields(NUMBER_TEXTS, "card_number", "cvv", "num_cards_issued"),
            **sample_fields(NUMBER_TEXTS, "year_pin_last_changed"),
            **sample_fields(
                ("11/2025", "31/12/2024", None), "expires", "acct_open_date"
            ),
            "credit_limit": choice(MONEY_TEXTS),
            "card_on_dark_web": sample_raw_category("card_on_dark_web"),
        }
        for _ in range(120)
    ]
    transactions = [
        {
            "id": choice(
                (None, 1201, choice(range(1150, 1400)), choice(range(1150, 1400)))
            ),
            "date": choice(TIME_TEXTS),
            **sample_fields(
                (None, *range(65)), "client_id", "card_id", "merchant_id", "mcc"
            ),
            "amount": choice(MONEY_TEXTS),
            "use_chip": sample_raw_category("use_chip"),
            **sample_fields(FREE_TEXTS, "merchant_city", "merchant_state"),
            "zip": choice(ZIP_TEXTS),
            "errors": choice(ERROR_TEXTS),
        }
        for _ in range(500)
    ]
    return {
        "raw_users": build_feed(users),
        "raw_cards": build_feed(cards),
        "raw_transactions": build_feed(transactions),
        "raw_category_files": [
            {"file_name": name, "content": content}
            for name, content in CATEGORY_FILES.items()
        ],
    }
