"""CSV readers and writers: UTF-8, one header per file, commas, doubled quotes and LF or CRLF.

Each file's column layout is resolved from its own header. Repeated header rows, as found in
concatenated files, are skipped. See `csv_records` for the record splitting rules and the
meaning of `multiline`.
"""

import csv
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    to_csv,
    when,
)

from cardloom.functions import ROW_NUMBER_BITS, quote_identifier
from cardloom.functions.parsing import is_not_blank, parse_whole_number
from cardloom.model import LINE_NO, UNREADABLE_IDS, Relation
from cardloom.session import run_concurrently
from cardloom.sources.csv_records import read_records
from cardloom.sources.files import StoragePath

_DIALECT = {"escape": '"'}
# Spark also reads `""` as null unless `nullValue` is set to something else.
_KEEP_EMPTY_STRINGS = {"nullValue": "\0"}


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Append `df` to a directory of CSV files, preserving whitespace and line breaks in values."""
    options = _DIALECT | {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    if line_sep == "\n" or df.isEmpty():
        df.write.csv(path, mode="append", header=True, lineSep=line_sep, **options)
        return
    # Write as text: Spark's CSV writer would also replace line feeds inside values with `line_sep`.
    header = to_csv(struct(*map(lit, df.columns)), options)
    is_first_row = monotonically_increasing_id() % (1 << ROW_NUMBER_BITS) == 0
    lines = concat_ws(
        line_sep, when(is_first_row, header), to_csv(struct("*"), options)
    )
    df.select(lines).write.save(
        path, "text", "append", lineSep=line_sep, maxRecordsPerFile=0
    )


def read_by_position(
    spark: SparkSession,
    path: str,
    relation: Relation,
    drop_columns: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Read a file or directory into the columns of `relation` by position, ignoring header names.

    Empty and missing fields are null, extra fields are ignored, and no cleaning is applied.
    """
    dfs = (
        records_df.select(_parse_fields(relation.columns)).select("fields.*")
        for _, records_df in _scan_by_header(
            spark, StoragePath(spark, path).files(), multiline
        )
    )
    return reduce(DataFrame.union, dfs).drop(*drop_columns)


def read_feed(
    spark: SparkSession,
    files: Sequence[StoragePath],
    feed: Relation,
    multiline: bool | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Read a feed by position or `by_header`, raising ValueError on an incompatible header.

    If all files have a `line_no` field, it defines the record order. Otherwise `line_no` is a struct
    that orders records by file path and position. An unquoted empty field is null, while `""` is an
    empty string. Non-integer ids become null, and their columns are listed in `unreadable_ids`.
    """
    expected_columns = list(feed.without(LINE_NO).columns)
    scans = [
        (_resolve_feed_columns(header, expected_columns, by_header), records_df)
        for header, records_df in _scan_by_header(spark, files, multiline)
    ]
    has_line_no = all(LINE_NO in columns for columns, _ in scans)

    def parse_as_strings(columns: list[str], records_df: DataFrame) -> DataFrame:
        line_no = parse_whole_number(f"fields.{LINE_NO}", "bigint")
        sort_key = line_no if has_line_no else struct("file", "split", "number")
        parsed_df = records_df.select(
            "*", _parse_fields(dict.fromkeys(columns, "string"), **_KEEP_EMPTY_STRINGS)
        )
        return parsed_df.select(
            sort_key.alias(LINE_NO), *(f"fields.{name}" for name in expected_columns)
        )

    def cast_column(name: str) -> Column:
        dtype = feed.columns[name]
        return (
            parse_whole_number(name, dtype)
            if dtype == "bigint"
            else col(name).try_cast(dtype)
        )

    id_columns = (name for name in expected_columns if feed.columns[name] == "bigint")
    invalid_ids = array(
        *(
            when(cast_column(name).isNull() & is_not_blank(name), name)
            for name in id_columns
        )
    )
    return reduce(DataFrame.union, (parse_as_strings(*scan) for scan in scans)).select(
        LINE_NO,
        *(cast_column(name).alias(name) for name in expected_columns),
        array_compact(invalid_ids.cast("array<string>")).alias(UNREADABLE_IDS),
    )


def read_by_header(
    spark: SparkSession,
    files: Sequence[StoragePath],
    infer_types: bool = False,
    multiline: bool | None = None,
) -> DataFrame | None:
    """Read files using their headers as column names, or return None if all files are empty.

    Column order may differ between files. All columns are strings unless `infer_types` is set,
    which takes an extra pass and casts every all-numeric column, including ZIP codes.
    """
    dfs = [
        records_df.select(
            _parse_fields(dict.fromkeys(_validate_unique_columns(header), "string"))
        ).select("fields.*")
        for header, records_df in _scan_by_header(spark, files, multiline)
        if header
    ]
    if not dfs:
        return None
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return _infer_numeric_types(df) if infer_types else df


def _scan_by_header(
    spark: SparkSession, files: Sequence[StoragePath], multiline: bool | None
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield each distinct header with its data records, or one empty scan if there are no headers."""
    paths_by_header = defaultdict(list)
    for file, header_line in zip(
        files, run_concurrently(spark, StoragePath.first_line, files)
    ):
        if header_line:
            paths_by_header[header_line].append(file.as_pattern())
    for header_line, paths in paths_by_header.items() or [("", [])]:
        records_df = read_records(spark, paths, multiline)
        yield next(csv.reader([header_line])), records_df.filter(
            col("record") != header_line
        )


def _parse_fields(column_types: Mapping[str, str], **options: str) -> Column:
    schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
    )
    return from_csv("record", lit(schema), _DIALECT | options).alias("fields")


def _resolve_feed_columns(
    header: list[str], expected_columns: list[str], by_header: bool
) -> list[str]:
    """Validate a header and return the column names in file order."""
    names = [name.strip().lower() for name in header] or [LINE_NO, *expected_columns]
    if by_header:
        if missing := [name for name in expected_columns if name not in names]:
            raise ValueError(f"The header {header} lacks the fields {missing}")
        return _validate_unique_columns(names)
    columns = [LINE_NO, *expected_columns] if names[0] == LINE_NO else expected_columns
    if len(names) != len(columns):
        raise ValueError(
            f"The header {header} does not have the {len(columns)} fields {columns}"
        )
    return columns


def _validate_unique_columns(header: list[str]) -> list[str]:
    if len(set(header)) < len(header):
        raise ValueError(f"The header {header} names a field twice")
    return header


def _infer_numeric_types(df: DataFrame) -> DataFrame:
    def infer_type(column: Column) -> Column:
        bigint_count, double_count = (
            count(column.try_cast(dtype)) for dtype in ("bigint", "double")
        )
        value_count = nullif(count(column), lit(0))
        return (
            when(bigint_count == value_count, "bigint")
            .when(double_count == value_count, "double")
            .otherwise("string")
        )

    columns = [col(quote_identifier(name)) for name in df.columns]
    dtypes = df.agg(*map(infer_type, columns)).first()
    return df.select(
        *(column.cast(dtype) for column, dtype in zip(columns, dtypes))
    ).toDF(*df.columns)
