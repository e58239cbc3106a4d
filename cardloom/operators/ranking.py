"""Exact ranks, ntiles and forward fills over a few very large groups.

A window sorts each group in a single task. To avoid that, rows are range-partitioned and numbered
within each partition, then offset by the row counts of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    inline,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from cardloom.functions import ColumnOrName
from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based row number in the column `rank`.

    Spark applies the limit in each task before the shuffle, so large groups are safe as long
    as `k` is within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def with_row_index(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add a 0-based global row index as `_position`. `order` must have no ties."""
    sorted_df = _range_partition_and_sort(df.withColumn("_all", lit(0)), *order)
    return _with_group_position(sorted_df, "_all").select(*df.columns, "_position")


def forward_fill(
    df: DataFrame,
    output_col: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col` with the group's last non-null `value` up to each row, sorted by `order`."""
    sorted_df = _range_partition_and_sort(df, *group, *order)
    key = struct(*group)
    candidate = when(
        value.isNotNull(), struct("_slot", key.alias("key"), value.alias("value"))
    )
    prior_partitions = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per partition, holding the last non-null value from the preceding partitions.
    carryover = sorted_df.groupBy("_range").agg(
        F.max(F.max(candidate)).over(prior_partitions).alias("_carried")
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = coalesce(
        last(candidate, ignorenulls=True).over(running_window), "_carried"
    )
    filled = sorted_df.join(broadcast(carryover), "_range").withColumn(
        "_latest", latest
    )
    fill_value = when(col("_latest.key") == key, col("_latest.value"))
    return filled.select(*df.columns, fill_value.alias(output_col))


def with_rank(
    df: DataFrame, group: str, value_col: str, key: str, rank: str
) -> DataFrame:
    """Add SQL's RANK by `value_col`, descending with nulls last, within each `group`.

    `group` must be a non-null column with a fixed set of labels, and `key` must be unique.
    """
    sorted_df = _range_partition_and_sort(df, group, desc_nulls_last(value_col), key)
    indexed = _with_group_position(sorted_df, group).withColumn(
        "_peers", struct(group, value_col)
    )
    ties = (
        indexed.groupBy("_peers")
        .agg(F.min("_position").alias("_tie_start"), count("*").alias("_tied"))
        .filter(col("_tied") > 1)
    )
    indexed = lookup_join(indexed, ties, ["_peers"], key, "left", bounded_by=sorted_df)
    rank_index = coalesce("_tie_start", "_position")
    return indexed.select(*df.columns, (rank_index + 1).cast("int").alias(rank))


def with_ntiles(
    df: DataFrame, sort_keys: Mapping[str, Column], key: str, num_tiles: int
) -> DataFrame:
    """Add SQL's NTILE for several orderings using a single sort.

    `sort_keys` maps each output column to an integer sort key, ascending with nulls first. Ties
    are broken by the unique `key`.
    """
    sort_structs = array(
        *(
            struct(lit(index).alias("_order"), value.cast("bigint").alias("_value"))
            for index, value in enumerate(sort_keys.values())
        )
    )
    sorted_df = _range_partition_and_sort(
        df.select("*", inline(sort_structs)), "_order", "_value", key
    )
    tiled = _with_group_position(sorted_df, "_order").withColumn(
        "_tile", _tile(num_tiles)
    )
    return tiled.groupBy(*df.columns).agg(
        *(
            F.max(when(col("_order") == index, col("_tile"))).alias(name)
            for index, name in enumerate(sort_keys)
        )
    )


def _range_partition_and_sort(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Range-partition and sort, adding the partition id `_range` and a sequential `_slot` within it.

    Spark resamples the range bounds on every evaluation, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns), "sorted_ranges")


def _with_group_position(sorted_df: DataFrame, group: str) -> DataFrame:
    """Add each row's 0-based `_position` within its group, and the `_group_size`."""
    partition_stats = sorted_df.groupBy(group, "_range").agg(
        count("*").alias("rows"), F.min("_slot").alias("first_slot")
    )
    group_window = Window.partitionBy(group)
    preceding_count = F.sum("rows").over(group_window.orderBy("_range")) - col("rows")
    offsets = partition_stats.select(
        group,
        "_range",
        (preceding_count - col("first_slot")).alias("_shift"),
        F.sum("rows").over(group_window).alias("_group_size"),
    )
    # Safe to broadcast: sorting by group leaves fewer offsets than partitions plus groups.
    joined = sorted_df.join(broadcast(offsets), [group, "_range"])
    return joined.withColumn("_position", col("_slot") + col("_shift"))


def _tile(num_tiles: int) -> Column:
    """Return the 1-based ntile of `_position`. Sizes differ by at most one, larger tiles first."""
    position = col("_position")
    group_size = col("_group_size")
    base_size = floor(group_size / num_tiles)
    num_large_tiles = group_size % num_tiles
    index = when(
        position < num_large_tiles * (base_size + 1), position / (base_size + 1)
    ).otherwise(try_divide(position - num_large_tiles, base_size))
    return (floor(index) + 1).cast("int")
