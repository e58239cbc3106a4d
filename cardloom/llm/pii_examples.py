"""Labelled sentences with synthetic PII, used because no annotated corpus is available.

Each sentence consists of a prefix, a value generated from a mask, and a suffix. In a mask, `#` is
a digit, `~` a hexadecimal digit, `_` a letter, and `??` a pair of valid check digits.
"""

import json
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
)

from cardloom.llm.expressions import let
from cardloom.llm.pii_candidates import is_card_number, is_iban

NEUTRAL_PREFIXES = (
    "",
    "As I said, ",
    "Hier steht ",
    "Voici ",
    "Aquí está ",
    "Notes:\n",
)
NON_PII_PREFIXES = (
    "Order no. ",
    "Invoice ",
    "Serial number: ",
    "Tracking #",
    "ISBN ",
    "Rechnung ",
)
SUFFIXES = ("", ".", " and so on.", ", thanks", "\nNext line", "!! ", " oder später")

_CARD_MASKS = (
    "4#############??",
    "5### #### #### ##??",
    "37## ###### ###??",
    "4###.####.####.##??",
)
_INVALID_CARD_MASKS = ("################", "####-####-####-####")
_PHONE_MASKS = (
    *(
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "+49 ## #### ####",
    ),
    *("0# ## ## ## ##", "0## #### ####", "0###/######"),
)
_UNFORMATTED_PHONE_MASKS = ("##########", "6## ### ###", "0###########")
_UNFORMATTED_ID_MASKS = ("#########", "### ## ####")
_DATE_MASKS = ("19##-0#-1#", "1#.0#.19##", "#/2#/200#")

# Each scenario is (PII kind, prefixes, masks). A kind of None marks hard negatives.
SCENARIOS = (
    (
        "email",
        (*NEUTRAL_PREFIXES, "Write to "),
        ("____ [at] _____ [dot] com", "___.____(at)____.org"),
    ),
    ("email", (*NEUTRAL_PREFIXES, "Contact: "), ("_____ at _______ dot net",)),
    (
        "ip",
        (*NEUTRAL_PREFIXES, "Login from "),
        ("2001:db8::~~~~:~", "2001:db8:~~:~~~~:~:~~~~:~~~:~~~~"),
    ),
    ("card", (*NEUTRAL_PREFIXES, "My card is ", "Tarjeta: "), _CARD_MASKS),
    (
        "card",
        ("Card number: ", "Kreditkarte ", "Ma carte ", "Visa "),
        _INVALID_CARD_MASKS,
    ),
    ("phone", NEUTRAL_PREFIXES, _PHONE_MASKS),
    (
        "phone",
        ("Call me on ", "Telefon: ", "Tél. ", "Llama al "),
        _PHONE_MASKS + _UNFORMATTED_PHONE_MASKS,
    ),
    ("national_id", NEUTRAL_PREFIXES, ("###-##-####",)),
    (
        "national_id",
        ("SSN: ", "Social security no. ", "Tax ID "),
        ("###-##-####", *_UNFORMATTED_ID_MASKS),
    ),
    (
        "iban",
        (*NEUTRAL_PREFIXES, "IBAN "),
        ("DE??##################", "ES?? #### #### #### #### ####"),
    ),
    (
        "birth_date",
        ("Born on ", "Date of birth: ", "geboren am ", "née le ", "nacido el "),
        _DATE_MASKS,
    ),
    (
        None,
        NEUTRAL_PREFIXES + NON_PII_PREFIXES,
        _INVALID_CARD_MASKS
        + _UNFORMATTED_PHONE_MASKS
        + _UNFORMATTED_ID_MASKS
        + _DATE_MASKS,
    ),
    (
        None,
        NON_PII_PREFIXES,
        ("###-###-####", "###-##-####", "978-#-###-#####-#", "AB## #### ####"),
    ),
    (
        None,
        NEUTRAL_PREFIXES,
        ("##", "####", "19##-20##", "## ### ### people", "$#######.##", "#.#.9##.#"),
    ),
    (
        None,
        NEUTRAL_PREFIXES,
        (
            "1#:3#:0#",
            "add::face",
            "~" * 40,
            "____ at ____.____",
            "____ at the dot ____",
        ),
    ),
    (
        None,
        ("Call me at ", "My card has ", "The account has "),
        ("##", "####", "1#:3#:0#", "+#.#"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, examples_per_case: int = 7
) -> DataFrame:
    """Generate `examples_per_case` rows of `text` and ground-truth `spans` per prefix and mask."""
    cases = [
        {"kind": kind, "opening": prefix, "mask": mask}
        for kind, prefixes, masks in SCENARIOS
        for prefix, mask in product(prefixes, masks)
    ]
    cases_schema = "array<struct<kind: string, opening: string, mask: string>>"
    cases_df = spark.range(examples_per_case, numPartitions=1).select(
        "id", inline(from_json(lit(json.dumps(cases)), cases_schema))
    )
    values_df = cases_df.withColumn(
        "value", let(_fill_mask(col("mask")), _with_check_digits)
    )
    start = length("opening")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    suffix = lit(list(SUFFIXES))[(col("id") % len(SUFFIXES)).cast("int")]
    return values_df.select(
        concat("opening", "value", suffix).alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _fill_mask(mask: Column) -> Column:
    def sample_character(symbol: Column, index: Column) -> Column:
        alphabet = (
            when(symbol == "#", "0123456789")
            .when(symbol == "~", "0123456789abcdef")
            .when(symbol == "_", "aeioulmnrst")
            .otherwise(symbol)
        )
        char_index = pmod(F.hash("id", "opening", mask, index), length(alphabet))
        return substr(alphabet, char_index + 1, lit(1))

    return array_join(transform(split(mask, ""), sample_character), "")


def _with_check_digits(draft: Column) -> Column:
    def has_valid_checksum(value: Column) -> Column:
        return when(col("kind") == "iban", is_iban(value)).otherwise(
            is_card_number(value)
        )

    candidates = transform(
        sequence(lit(2), lit(98)),
        lambda digits: replace(draft, lit("??"), lpad(digits.cast("string"), 2, "0")),
    )
    return when(
        draft.contains("??"), F.filter(candidates, has_valid_checksum)[0]
    ).otherwise(draft)
