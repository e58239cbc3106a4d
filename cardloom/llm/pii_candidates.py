"""Candidate span generation and feature extraction for PII detection.

Everything runs in Spark SQL. The patterns use possessive quantifiers and lookbehinds, so they run
in linear time without growing the stack, even on megabytes of letters or digits.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    conv,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from cardloom.llm.expressions import let, prefix_scan, temp_column_name, valid_utf8_text

CONTEXT_CHARACTERS = 32
_TEXT_COLUMN = temp_column_name()

# Context keywords that precede each PII kind, in English, German, French and Spanish.
CONTEXT_PATTERNS = {
    "email": "mail|write|contact|schreib|courriel|écri|correo|escrib",
    "ip": r"\bip|address|adresse|direcci|host|login",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|call|mobil|fax|\bt[eé]l|\bruf|handy|appel|llam|móvil",
    "national_id": "ssn|social|sozialvers|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": r"born|birth|\bdob\b|\bgeb|\bnée? |naissance|naci",
}
KINDS = tuple(CONTEXT_PATTERNS)
# Keywords that precede non-PII numbers, and units that follow them.
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|serial|isbn|version|build|item|\bpart\b|\bref|track|total|publish|updat|"
    "bestell|rechnung|commande|factur|pedido"
)
UNITS_PATTERN = r"%|€|(?:usd|eur|dollars|km|kg|bytes|units|people)\b"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder
    must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


class CandidateGenerator(NamedTuple):
    """A rule whose candidates are the leftmost non-overlapping matches of `pattern`.

    Only texts that match the prefilter regex `sign` are searched. If the generator is `strict`,
    matches that pass `is_well_formed` are high-confidence. The model scores all other matches.
    """

    kind: str
    pattern: str
    is_well_formed: Callable[[Column], Column]
    strict: bool = False
    sign: str = "[0-9]"


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART_PATTERN}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        True,
        "@",
    ),
    CandidateGenerator(
        "ip",
        r"(?<!\d)\d++(?:\.\d++){3}",
        _make_regex_validator(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        True,
    ),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", is_card_number, True),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", _has_phone_length, True),
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART_PATTERN}(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        _make_regex_validator(r".*(?:[\[(]at[\])].*|dot[\])]? ?[a-z]{2,3})"),
        sign=r"dot[\]) ]|at[\])]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        _make_regex_validator(r"\w{4}.*::.*|(?:\w+:){7}\w+"),
        sign=":",
    ),
    CandidateGenerator(
        "card",
        r"\b(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)\b",
        is_card_number,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:0\d(?:[ .]\d\d){4}|"
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})[ ./-]?\d{3,4}[ .-]?\d{3,4})\b",
        _has_phone_length,
    ),
    CandidateGenerator(
        "national_id",
        r"\b\d{3}([ -]?)\d\d\1\d{4}\b",
        _make_regex_validator(r"\d{3}-\d\d-\d{4}"),
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b", is_iban
    ),
    CandidateGenerator(
        "birth_date",
        r"\b(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})\b",
        _make_regex_validator(r"(?:19|20)\d\d-.*|.*(?:19|20)\d\d"),
    ),
)


def with_candidates(documents: DataFrame, output_column: str) -> DataFrame:
    """Add the candidate spans in `text`: `kind`, `start`, `end`, `is_certain` and `features`.

    Offsets are zero-based code point indices and ends are exclusive. Spans from different
    generators may overlap.
    """
    return (
        documents.withColumn(_TEXT_COLUMN, valid_utf8_text())
        .withColumn(output_column, _build_candidates_expr())
        .drop(_TEXT_COLUMN)
    )


@cache
def _build_candidates_expr() -> Column:
    """Build the candidates expression. Cached because it is large and takes seconds to build."""
    text, candidate_arrays = col(_TEXT_COLUMN), []
    for prefilter in dict.fromkeys(
        generator.sign for generator in CANDIDATE_GENERATORS
    ):
        matches = [
            _find_matches(text, generator)
            for generator in CANDIDATE_GENERATORS
            if generator.sign == prefilter
        ]
        candidate_arrays.append(
            when(text.rlike(prefilter), concat(*matches)).otherwise(array())
        )

    def build_candidate(match: Column) -> Column:
        span_fields = (
            match[name].alias(name) for name in ("kind", "start", "end", "is_certain")
        )
        return struct(*span_fields, _extract_features(match).alias("features"))

    return transform(concat(*candidate_arrays), build_candidate)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's matches with their offsets and surrounding context.

    Spark does not return match offsets, so they are derived from the lengths of matches and gaps.
    """

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(value: Column, index: Column, ends: Column) -> Column:
            is_well_formed = generator.is_well_formed(value)
            return struct(
                lit(generator.kind).alias("kind"),
                (ends[index + 1] - length(value)).alias("start"),
                ends[index + 1].alias("end"),
                (is_well_formed if generator.strict else lit(False)).alias(
                    "is_certain"
                ),
                is_well_formed.alias("is_well_formed"),
                lit(CANDIDATE_GENERATORS.index(generator)).alias("generator"),
                value.alias("value"),
                right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return let(
            prefix_scan(strides, lambda acc, stride: acc + stride),
            lambda ends: transform(
                values, lambda value, index: build_match(value, index, ends)
            ),
        )

    values = regexp_extract_all(text, lit(generator.pattern), 0).alias("values")
    return let(
        struct(values, split(text, generator.pattern).alias("gaps")), build_matches
    )


def _extract_features(match: Column) -> Column:
    """Encode a match's generator, format and context as an array of small integers."""
    value = match["value"]
    before = match["before"]
    after = match["after"]
    context_matches = (
        when(match["kind"] == kind, before.rlike(f"(?iu){pattern}"))
        for kind, pattern in CONTEXT_PATTERNS.items()
    )
    features = [
        *(match["generator"] == index for index in range(len(CANDIDATE_GENERATORS))),
        match["is_well_formed"],
        least(length(value), lit(48)),
        least(length(_extract_digits(value)), lit(24)),
        least(regexp_count(value, lit("[0-9]+")), lit(9)),
        *(value.contains(symbol) for symbol in "+(-. "),
        value.startswith("0"),
        value.rlike(r"\D\d{4}\z"),
        coalesce(*context_matches),
        before.rlike(f"(?i){NON_PII_CONTEXT_PATTERN}"),
        before.rlike(r"[\w$#=/.,-]\z"),
        after.rlike(r"\A(?:\w|[.,/-]\d)"),
        after.rlike(rf"(?i)\A ?(?:{UNITS_PATTERN})"),
    ]
    return array(*(feature.cast("int") for feature in features))
