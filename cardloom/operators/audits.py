"""Data quality checks that validate database-style constraints over whole tables."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    inline,
    isnull,
    length,
    lit,
    min_by,
    split,
    struct,
    substring_index,
    when,
)

from cardloom.functions import ColumnOrName
from cardloom.functions.parsing import is_not_blank
from cardloom.model import (
    FOREIGN_KEYS,
    ID_FIELDS,
    LINE_NO,
    ALLOWED_VALUES,
    MAX_TEXT_LENGTHS,
    UNREADABLE_IDS,
    Relation,
)
from cardloom.operators.frames import union_all
from cardloom.operators.normalize import FIELD_PARSERS
from cardloom.sources.scratch import materialize


class FieldCheck(NamedTuple):
    """A validation rule for a raw field, with its error code and failure condition."""

    field: str
    problem: str
    fails: Column


def build_field_checks(feed: DataFrame) -> Iterator[FieldCheck]:
    """Yield type, length and allowed-value checks for the fields of a feed.

    Only `id` is required. An unparseable `id` is also reported as missing.
    """
    for name in feed.columns:
        if name in ID_FIELDS and UNREADABLE_IDS in feed.columns:
            yield FieldCheck(name, "unreadable", array_contains(UNREADABLE_IDS, name))
        if name == "id":
            yield FieldCheck(name, "missing_key", isnull(name))
        elif name == "errors":
            has_invalid = exists(
                split(name, ","), lambda item: _is_unparseable("error", item)
            )
            yield FieldCheck(name, "not_listed", has_invalid)
        elif name in MAX_TEXT_LENGTHS:
            is_too_long = (length(name) > MAX_TEXT_LENGTHS[name]) & is_not_blank(name)
            yield FieldCheck(name, "too_long", is_too_long)
        elif name in FIELD_PARSERS:
            problem = "not_listed" if name in ALLOWED_VALUES else "unreadable"
            yield FieldCheck(name, problem, _is_unparseable(name, name))


def _is_unparseable(field: str, text: ColumnOrName) -> Column:
    return FIELD_PARSERS[field](text).isNull() & is_not_blank(text)


def find_invalid_rows(feed: DataFrame) -> DataFrame:
    """Return rows that fail any check from `build_field_checks`, adding a `problems` array."""
    checks = list(build_field_checks(feed))
    problems = (
        when(
            fails,
            struct(lit(field).alias("column_name"), lit(problem).alias("problem")),
        )
        for field, problem, fails in checks
    )
    invalid_rows = feed.filter(reduce(or_, (check.fails for check in checks)))
    return invalid_rows.withColumn("problems", array_compact(array(*problems)))


def explode_validation_errors(invalid_rows: DataFrame) -> DataFrame:
    """Explode the output of `find_invalid_rows` into one row per validation error."""
    return invalid_rows.select(LINE_NO, inline("problems"))


def find_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Return each duplicated id with its retained line number and duplicate and conflict counts.

    A conflict is a duplicate that differs from the retained row. Identical rows are grouped first,
    so partial aggregation collapses exact duplicates before the shuffle.
    """
    fields = [name for name in feed.columns if name != LINE_NO]
    variants = (
        feed.filter(col("id").isNotNull())
        .groupBy(*fields)
        .agg(F.min(LINE_NO).alias("first_line"), count("*").alias("lines"))
    )
    row_count = F.sum("lines")
    return (
        variants.groupBy("id")
        .agg(
            F.min("first_line").alias("kept_line"),
            (row_count - 1).alias("duplicates"),
            (row_count - min_by("lines", "first_line")).alias("conflicts"),
        )
        .filter(col("duplicates") > 0)
    )


def count_orphans(
    fk_counts: DataFrame, fk_cols: Sequence[str], parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a single row with the number of child rows checked and the number with no parent.

    `fk_counts` holds the `count` of child rows per foreign key value. Rows with a null in any of
    `fk_cols` are not checked.
    """
    child_keys = fk_counts.select(*fk_cols, "count").dropna()
    parent_keys = (
        parent.select(*key)
        .distinct()
        .toDF(*fk_cols)
        .withColumn("has_parent", lit(True))
    )
    orphan_count = when(col("has_parent").isNull(), col("count"))
    return child_keys.join(parent_keys, list(fk_cols), "left").agg(
        coalesce(F.sum("count"), lit(0)).alias("checked_rows"),
        coalesce(F.sum(orphan_count), lit(0)).alias("orphan_rows"),
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `count_orphans` for every foreign key in the model, with `tables` keyed by name.

    Each child table is scanned once to count the values of all its foreign keys.
    """

    @cache
    def count_fk_values(child: str) -> DataFrame:
        grouping_sets = [fk.columns for fk in FOREIGN_KEYS if fk.child.name == child]
        fk_counts = (
            tables[child].groupingSets(grouping_sets, *chain(*grouping_sets)).count()
        )
        return (
            materialize(fk_counts, "references")
            if len(grouping_sets) > 1
            else fk_counts
        )

    return union_all(
        count_orphans(
            count_fk_values(fk.child.name),
            fk.columns,
            tables[fk.parent.name],
            fk.parent.key,
        ).select(lit(fk.name).alias("foreign_key"), "*")
        for fk in FOREIGN_KEYS
    )


def find_dependency_violations(
    df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]
) -> DataFrame:
    """Return the `lhs` values that violate the functional dependency `lhs` -> `rhs`.

    `n_values` is the number of distinct `rhs` values for each. Rows with a null in `lhs` are
    skipped, while a null in `rhs` counts as a value.
    """
    pairs = df.select(*lhs, *rhs).dropna(subset=list(lhs)).distinct()
    counts = pairs.groupBy(*lhs).agg(count("*").alias("n_values"))
    return counts.filter(col("n_values") > 1)


def check_dependencies(
    transaction_lines: DataFrame, user_lines: DataFrame
) -> DataFrame:
    """Find keys in conformed feeds that violate the normalised schema's functional dependencies.

    `merchant_place` is expected to fail, which is why the schema has no merchant table.
    """
    location_cols = ["merchant_city", "merchant_state"]
    dependencies = {
        "zip_place": (transaction_lines, ["zip"], location_cols),
        "merchant_place": (transaction_lines, ["merchant_id"], location_cols),
        "card_client": (transaction_lines, ["card_id"], ["client_id"]),
        "location_address": (user_lines, ["latitude", "longitude"], ["address"]),
    }
    return union_all(
        find_dependency_violations(df, lhs, rhs).select(
            lit(name).alias("dependency"),
            concat_ws(",", *(col(column).cast("string") for column in lhs)).alias(
                "lhs"
            ),
            "n_values",
        )
        for name, (df, lhs, rhs) in dependencies.items()
    )


def diff_table_values(
    stored: DataFrame, incoming: DataFrame, table: Relation
) -> DataFrame:
    """Diff two table versions: one row per changed `id` and column, with both values as strings."""

    def format_value(side: str, name: str) -> Column:
        text = col(f"{side}.{name}").cast("string")
        truncated_to_seconds = substring_index(text, ".", 1)
        is_timestamp = table.columns[name] == "timestamp_ntz"
        return (truncated_to_seconds if is_timestamp else text).alias(f"{side}_value")

    def diff_column(name: str) -> Column:
        values = format_value("stored", name), format_value("delivered", name)
        is_equal = col(f"stored.{name}").eqNullSafe(col(f"delivered.{name}"))
        return when(~is_equal, struct(lit(name).alias("column_name"), *values))

    differences = array_compact(array(*map(diff_column, table.without("id").columns)))
    joined = stored.alias("stored").join(incoming.alias("delivered"), "id")
    return joined.select(lit(table.name).alias("table_name"), "id", inline(differences))
