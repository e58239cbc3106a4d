"""Pack documents into fixed-size training sequences, splitting only those that are too long.

Pieces are hash-partitioned into pools of bounded size. Each pool is packed by an island-model
genetic algorithm, with one Spark group per island. After each epoch, a shuffle migrates every
island's elite to the next island in a ring, and the best final elite is used for the pool. The
search uses only lengths, not tokens, and all randomness is seeded, so task retries are
deterministic.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    element_at,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from cardloom.llm.bpe import ID_TYPE, encode
from cardloom.llm.expressions import let
from cardloom.llm.grouping_ga import Island
from cardloom.llm.workers import map_groups
from cardloom.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

_ISLAND_SCHEMA = "pool long, island long, lengths array<int>, packings array<array<int>>, elite_cost array<long>"


def packing_plan(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode, split and pack documents, replacing each piece's ids with an `ids_crc32` checksum."""
    pieces = split_into_pieces(encode(documents, vocabulary_path))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def split_into_pieces(
    encoded: DataFrame, separator: int = SEPARATOR_ID, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append `separator` to each row's packed `ids` and split those that exceed `capacity`.

    The result has `doc_id`, `piece` (zero-based), `start` (token offset), `length` and `ids`. All
    but the first piece of a document are full. Null or empty ids yield one separator-only piece.
    """
    width = ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        def build_piece(end: Column) -> Column:
            length = least(end, lit(capacity))
            return struct(
                (end - length).cast("long").alias("start"),
                length.cast("long").alias("length"),
                substr(ids, width * (end - length) + 1, width * length).alias("ids"),
            )

        num_tokens = (F.length(ids) / width).cast("int")
        ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
        return transform(ends, build_piece)

    terminated = concat(
        coalesce("ids", lit(b"")), lit(np.array(separator, ID_TYPE).tobytes())
    )
    exploded = encoded.select(
        "doc_id", posexplode(let(terminated, split_ids)).alias("piece", "cut")
    )
    return exploded.select("doc_id", "piece", "cut.*")


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_size: int = 8192,
    islands: int = 4,
    epochs: int = 3,
    generations: int = 60,
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and an `offset` within that sequence.

    Every row, including duplicates, is placed exactly once, and offsets are contiguous from 0.
    Raises ValueError if a length is null or outside 1 to `capacity`. Pools hold about `pool_size`
    pieces, and no pool uses more sequences than best-fit decreasing would.
    """
    length = col("piece.length")
    # Row ids distinguish duplicate rows. Materialize them so they stay stable.
    row_id = monotonically_increasing_id().alias("number")
    indexed = materialize(pieces.select(struct("*").alias("piece"), row_id), "pieces")
    num_invalid, num_partial = indexed.agg(
        count_if(length.isNull() | ~length.between(1, capacity)),
        count_if(length < capacity),
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")

    num_pools = max(1, math.ceil(num_partial / pool_size))
    pool_id = pmod(xxhash64("number"), lit(num_pools))
    pooled = indexed.filter(length < capacity).withColumn("pool", pool_id)
    sorted_lengths = sort_array(collect_list(length.cast("int")), asc=False)
    lengths = pooled.groupBy("pool").agg(sorted_lengths.alias("lengths"))
    best_packings = _find_best_packings(lengths, capacity, islands, epochs, generations)

    rank = row_number().over(
        Window.partitionBy("pool").orderBy(length.desc(), "number")
    )
    binned = pooled.withColumn("rank", rank).join(best_packings, "pool")
    binned = binned.withColumn("bin", element_at("packing", col("rank"))).drop(
        "packing"
    )
    offset = (
        F.sum(length).over(Window.partitionBy("pool", "bin").orderBy("rank")) - length
    )
    partial_pieces = _with_placement(
        binned, 2 * (col("bin").cast("long") * num_pools + col("pool")), offset
    )
    full_pieces = _with_placement(
        indexed.filter(length == capacity), 2 * col("number") + 1, lit(0)
    )
    return partial_pieces.union(full_pieces)


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate the packed `ids` per `sequence_id`, with its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return placements.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _with_placement(rows: DataFrame, sequence_id: Column, offset: Column) -> DataFrame:
    piece = col("piece").withField("sequence_id", sequence_id)
    return rows.select(
        piece.withField("offset", offset.cast("long")).alias("row")
    ).select("row.*")


def _find_best_packings(
    pools: DataFrame, capacity: int, islands: int, epochs: int, generations: int
) -> DataFrame:
    """Return the best `packing` found for each `pool`, given its `lengths` in descending order."""
    populations = pools.select(
        "pool",
        explode(lit(list(range(islands)))).alias("island"),
        "lengths",
        array().cast("array<array<int>>").alias("packings"),
    )
    # Rows are small but CPU-heavy, so set the partition count to stop Spark from coalescing them.
    num_partitions = int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(epochs):
        run_epoch = partial(_run_island_epoch, capacity, islands, generations, epoch)
        repartitioned = populations.repartition(num_partitions, "pool", "island")
        populations = map_groups(
            repartitioned, ["pool", "island"], run_epoch, _ISLAND_SCHEMA
        )
    elites = populations.filter(col("elite_cost").isNotNull())
    best_packing = min_by(col("packings")[0], struct("elite_cost", "island"))
    return elites.groupBy("pool").agg(best_packing.alias("packing"))


def _run_island_epoch(
    capacity: int, islands: int, generations: int, epoch: int, rows: pa.Table
) -> pa.Table:
    """Evolve an island's population, plus any incoming migrant, for one epoch.

    Return two rows: the updated population, and its elite keyed to the next island.
    """
    rows = rows.take(np.argsort(rows["lengths"].is_null().to_numpy()))
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"][0].values.to_numpy()
    island = Island(
        lengths, capacity, np.random.default_rng([pool_id, island_id, epoch])
    )
    packings = [
        packing.values.to_numpy() for row in rows["packings"] for packing in row
    ]
    survivors = island.evolve(packings or island.founders(), generations)
    return pa.table(
        {
            "pool": [pool_id, pool_id],
            "island": [island_id, (island_id + 1) % islands],
            "lengths": pa.array([lengths, None], pa.list_(pa.int32())),
            "packings": pa.array(
                [survivors, survivors[:1]], pa.list_(pa.list_(pa.int32()))
            ),
            "elite_cost": [None, island.cost(survivors[0])],
        }
    )
