"""Split CSV files into records consistently, regardless of file size or input splits.

A record ends at a line feed outside quotes, and a carriage return directly before it is stripped.
Any other carriage return is data. A quote only opens a quoted field at the start of that field,
and records containing only spaces are skipped.

Spark's CSV reader uses one parser for splittable files and another for multiline files, and the
two behave differently. Here every file is split and read as lines. A quick first pass finds the
files with multiline records, and only their lines are reassembled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    trim,
    when,
)

from cardloom.sources.scratch import materialize

_REST_OF_QUOTED = r'(?:[^"]++|"")*+"[^,]*+'
_FIELD = rf'(?:"{_REST_OF_QUOTED}|(?!")[^,]*+)'
_MORE_FIELDS = rf"(?:,{_FIELD})*+\z"


def read_records(
    spark: SparkSession, paths: list[str], multiline: bool | None = None
) -> DataFrame:
    """Read each `record` as a string. `file`, `split` and `number` give its path and position.

    Set `multiline` to skip the detection pass if you know whether any field contains a line break.
    """
    lines_df = spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("record"),
    )
    if multiline:
        records_df = _reassemble_records(_with_line_numbers(lines_df))
    elif multiline is None and (multiline_files := _find_multiline_files(lines_df)):
        is_multiline = col("file").isin(multiline_files)
        single_line_df = _with_line_numbers(lines_df.filter(~is_multiline))
        records_df = single_line_df.unionByName(
            _reassemble_records(_with_line_numbers(lines_df.filter(is_multiline)))
        )
    else:
        records_df = _with_line_numbers(lines_df)
    record = col("record")
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return records_df.withColumn("record", stripped).filter(trim(record) != "")


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("number", monotonically_increasing_id())


def _ends_in_quotes(starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, given its initial quote state."""
    line = col("record")
    first_field = _REST_OF_QUOTED if starts_in_quotes else _FIELD
    is_closed = line.rlike(rf"\A{first_field}{_MORE_FIELDS}")
    return when(line.contains('"'), ~is_closed).otherwise(starts_in_quotes)


def _find_multiline_files(lines_df: DataFrame) -> list[str]:
    return lines_df.filter(_ends_in_quotes(False)).agg(collect_set("file")).first()[0]


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into records, first within each split and then across split boundaries.

    A split's initial quote state is unknown, so both cases are tracked through its lines. The actual
    state is then resolved from one row per split. At most two fragments per split remain to be
    merged across splits.
    """
    split_window = Window.partitionBy("file", "split").orderBy("number")
    file_window = Window.partitionBy("file").orderBy("split", "number")
    end_states = {"if_closed": _ends_in_quotes(False), "if_open": _ends_in_quotes(True)}
    states_df = _propagate_quote_state(lines_df.withColumns(end_states), split_window)
    previous_states = {
        f"before_{name}": lag(name, 1, name == "if_open").over(split_window)
        for name in end_states
    }
    states_df = materialize(states_df.withColumns(previous_states), "lines")

    last_line_aggs = (
        max_by(name, "number").alias(name) for name in ("number", *end_states)
    )
    splits_df = states_df.groupBy("file", "split").agg(*last_line_aggs)
    initial_state = lag("if_closed", 1, False).over(file_window).alias("entered_open")
    initial_states_df = _propagate_quote_state(splits_df, file_window).select(
        "file", "split", initial_state
    )
    resolved_df = states_df.join(
        materialize(initial_states_df, "splits"), ["file", "split"]
    ).withColumns(
        {
            "starts_open": expr("if(entered_open, before_if_open, before_if_closed)"),
            "ends_open": expr("if(entered_open, if_open, if_closed)"),
        }
    )

    is_fragment = col("starts_open") | col("ends_open")
    within_split_df = _merge_continuations(
        resolved_df.filter(is_fragment), split_window, "file", "split"
    )
    cross_split_df = _merge_continuations(
        within_split_df.filter(is_fragment), file_window, "file"
    )
    complete_dfs = (
        resolved_df.filter(~is_fragment),
        within_split_df.filter(~is_fragment),
        cross_split_df,
    )
    return reduce(DataFrame.union, (df.select(lines_df.columns) for df in complete_dfs))


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the per-row transitions `if_closed` and `if_open` into cumulative quote states.

    Each row sets, preserves or toggles the state. The cumulative state is therefore the last one
    set (or the initial state if none was), XORed with the parity of the toggles since then.
    """
    if_closed = col("if_closed")
    if_open = col("if_open")
    parity = col("flipped")
    parity_df = transitions_df.withColumn(
        "flipped", count_if(if_closed & ~if_open).over(window) % 2 == 1
    )
    base_state = last(
        when(if_closed == if_open, if_closed != parity), ignorenulls=True
    ).over(window)
    return parity_df.withColumns(
        {
            "if_closed": coalesce(base_state, lit(False)) != parity,
            "if_open": coalesce(base_state, lit(True)) != parity,
        }
    ).drop("flipped")


def _merge_continuations(
    fragments_df: DataFrame, window: WindowSpec, *group_columns: str
) -> DataFrame:
    """Append each fragment that starts inside quotes to the preceding fragment."""
    record_id = count_if(~col("starts_open")).over(window)
    fragment = struct("split", "number", "record", "starts_open", "ends_open")
    sorted_fragments = sort_array(collect_list(fragment)).alias("parts")
    grouped = fragments_df.withColumn("opened", record_id).groupBy(
        *group_columns, "opened"
    )
    fragments = col("parts")
    return grouped.agg(sorted_fragments).select(
        "file",
        *(
            fragments[0][name].alias(name)
            for name in ("split", "number", "starts_open")
        ),
        array_join(fragments["record"], "\n").alias("record"),
        element_at(fragments, -1)["ends_open"].alias("ends_open"),
    )
