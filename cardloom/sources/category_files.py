"""Readers for merchant category lists delivered as small CSV files or JSON objects.

The parsers take one row per file (`file_name`, `content`) and return one row per entry, with
`file_name`, `precedence` (the lowest wins within a file), `code` as a string and `description`.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    from_json,
    get,
    lit,
    map_contains_key,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    when,
)

# A record ends at the first line feed outside a quoted field.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_RECORD_SCHEMA = "code string, description string"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_JSON_NUMBER_WITH_PREFIX = (
    rf'\G((?:{_JSON_STRING}|[^"0-9-]++)*+)({_JSON_NUMBER})(?!\s*:)'
)
_SENTINEL = uuid.uuid4().hex


def read_category_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one row per file from `path`, which accepts files, directories or glob patterns."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select("_metadata.file_name", col("value").alias("content"))


def parse_csv_entries(files_df: DataFrame) -> DataFrame:
    """Parse each `.csv` file, skipping its header. Earlier records take precedence."""
    records_df = _filter_by_suffix(files_df, ".csv").select(
        "file_name",
        posexplode(regexp_extract_all("content", lit(_RECORD))).alias(
            "precedence", "record"
        ),
    )
    fields = from_csv("record", lit(_RECORD_SCHEMA), {"escape": '"'})
    return (
        records_df.filter((col("precedence") > 0) & (col("record") != ""))
        .withColumn("fields", fields)
        .select("file_name", "precedence", "fields.*")
    )


def parse_json_entries(files_df: DataFrame) -> DataFrame:
    """Parse the entries of each valid `.json` file. Later entries take precedence."""
    entries_df = _filter_by_suffix(files_df, ".json").select(
        "file_name",
        posexplode(_parse_json_object("content")).alias("place", "code", "description"),
    )
    description = regexp_replace("description", f'"?{_SENTINEL}([^"]*)"?', "$1").alias(
        "description"
    )
    return entries_df.select(
        "file_name", (-col("place")).alias("precedence"), "code", description
    )


def find_malformed_json_files(files_df: DataFrame) -> DataFrame:
    """Return the names of `.json` files that are not exactly one valid JSON object."""
    return (
        _filter_by_suffix(files_df, ".json")
        .filter(_parse_json_object("content").isNull())
        .select("file_name")
    )


def _filter_by_suffix(files_df: DataFrame, suffix: str) -> DataFrame:
    return files_df.filter(col("file_name").endswith(suffix))


def _parse_json_object(column: str) -> Column:
    """Parse `column` into a map, or return null unless it is exactly one JSON object.

    `from_json` ignores anything after the first value, so the content is wrapped in an array that
    ends with a sentinel to detect trailing data. It also rounds numbers, so those are converted to
    sentinel-prefixed strings to preserve their precision.
    """
    tagged_json = regexp_replace(column, _JSON_NUMBER_WITH_PREFIX, f'$1"{_SENTINEL}$2"')
    wrapped_json = concat(lit("["), tagged_json, lit(f', {{"{_SENTINEL}": null}}]'))
    objects = from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON)
    return when(map_contains_key(get(objects, 1), _SENTINEL), get(objects, 0))
