"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

# Sample fraction for hot key detection. Sampling affects only partitioning, never the join result.
PROBE_FRACTION = 0.01
# A key is hot if it reaches both this row count and this fraction of an average partition.
HOT_KEY_ROWS = 2000
HOT_KEY_PARTITION_SHARE = 0.25
# Use several salt values per shuffle partition to distribute a hot key's rows evenly.
SALTS_PER_PARTITION = 8
# Caps the Bloom filter at 4 MB.
MAX_FILTER_WORDS = 1 << 19

_SALT = "_salt"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(rows: DataFrame, bounded_by: DataFrame | None = None) -> int:
    """Return Spark's size estimate for `rows`, or for `bounded_by` scaled to the same row width."""
    if bounded_by is None:
        return int(
            str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    row_width, bound_row_width = (
        df._jdf.schema().defaultSize() for df in (rows, bounded_by)
    )
    return _estimate_size_bytes(bounded_by) * row_width // bound_row_width


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


class HotKeys:
    """The skewed keys of a DataFrame, detected lazily and cached.

    For pre-aggregated input, `weight` names the row count column and sampling is skipped.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], weight: str | None = None):
        self._rows = rows
        self._keys = rows.select(*keys)
        self._weight = weight

    @cached_property
    def hashes(self) -> list[int]:
        fraction, weight = (
            (1.0, self._weight) if self._weight else (PROBE_FRACTION, lit(1))
        )
        sample = self._rows.sample(fraction, seed=0)
        hashed = sample.select(self._hash(self._keys.columns), weight).toDF(
            "hash", "weight"
        )
        # The rollup row with a null hash holds the grand total for the sample.
        counts = hashed.rollup("hash").agg(F.sum("weight").alias("count"))
        candidates = counts.filter(col("count") >= HOT_KEY_ROWS * fraction)
        num_partitions = _get_shuffle_partitions(sample.sparkSession)
        # Upper bound on the number of keys that can reach HOT_KEY_PARTITION_SHARE.
        max_hot_keys = math.ceil(num_partitions / HOT_KEY_PARTITION_SHARE)
        top_counts = dict(
            candidates.orderBy(desc("count"), "hash").take(1 + max_hot_keys)
        )
        avg_rows = top_counts.pop(None, 0) / num_partitions
        return [
            key
            for key, n in top_counts.items()
            if n >= HOT_KEY_PARTITION_SHARE * avg_rows
        ]

    def contain(self, keys: Sequence[str]) -> Column:
        return self._hash(keys).isin(self.hashes)

    def _hash(self, keys: Sequence[str]) -> Column:
        """Cast and hash `keys` so equal values match across a join even if their types differ."""
        dtypes = (field.dataType for field in self._keys.schema)
        return xxhash64(*(col(key).try_cast(dtype) for key, dtype in zip(keys, dtypes)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    bounded_by: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to `lookup`, which must have at most one row per join key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, hot keys are
    salted on the `salt_by` column, and their lookup rows are replicated for each salt value. The
    salt is a hash, so partitioning is deterministic across task retries. If a partition of the
    lookup is small enough, a shuffle hash join is used to avoid sorting `rows`.

    Spark cannot estimate the size of a derived lookup. Pass a stored table with at least as many
    rows as `bounded_by` to estimate from that instead. Pass `hot_keys` to reuse skew detection
    across joins.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    size = _estimate_size_bytes(lookup, bounded_by)
    threshold = _get_broadcast_threshold(rows.sparkSession)
    if size <= threshold:
        return rows.join(broadcast(lookup), list(on), how)

    num_partitions = _get_shuffle_partitions(rows.sparkSession)
    hot_keys = hot_keys or HotKeys(rows, on)
    join_keys = list(on)
    if hot_keys.hashes:
        num_salts = when(
            hot_keys.contain(on), num_partitions * SALTS_PER_PARTITION
        ).otherwise(1)
        rows = rows.withColumn(_SALT, pmod(F.hash(salt_by), num_salts))
        lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
        join_keys.append(_SALT)
    if size <= threshold * num_partitions:
        lookup = lookup.hint("shuffle_hash")
    return rows.join(lookup, join_keys, how).drop(_SALT)


def build_key_prefilter(
    rows: DataFrame, *keys: str, named: Sequence[str] = (), count: int | None = None
) -> Column:
    """Build a Bloom filter predicate from the integer `keys` of `rows`.

    Apply it before a selective join to avoid shuffling most of a large table. `named` gives the key
    column names in that table. The filter has no false negatives and few false positives. It uses
    one 64-bit word per row, up to `MAX_FILTER_WORDS`; beyond that, the false positive rate rises.
    Pass an approximate key `count` to avoid an extra scan of `rows`.
    """
    num_words = min(1 + (rows.count() if count is None else count), MAX_FILTER_WORDS)

    def get_index_and_mask(key_cols: Sequence[str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*(col(name).cast("bigint") for name in key_cols))
        one = lit(1).cast("bigint")
        positions = (shiftright(key_hash, shift).cast("int") for shift in (58, 52, 46))
        bits = (
            call_function("shiftleft", one, pmod(pos, lit(64))) for pos in positions
        )
        return pmod(key_hash, lit(num_words)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    zero_words = rows.sparkSession.range(num_words, numPartitions=1).select(
        "id", lit(0)
    )
    masks = (
        rows.select(*get_index_and_mask(keys)).union(zero_words).toDF("word", "bits")
    )
    words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word_index, mask = get_index_and_mask(named or keys)
    return get(bitset, word_index.cast("int")).bitwiseAND(mask) == mask


def select_card_columns(cards: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from `cards`, with `id` aliased to the join key `card_id`."""
    return cards.select(col("id").alias("card_id"), *columns)


def join_cards(
    transactions: DataFrame,
    cards: DataFrame,
    *columns: str,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Inner-join `transactions` to `cards`, adding the given card columns."""
    card_lookup = select_card_columns(cards, *columns)
    return lookup_join(transactions, card_lookup, ["card_id"], "id", hot_keys=hot_cards)


def join_users(clients: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Inner-join `clients` (one row per `client_id`) to `users`, adding the given user columns."""
    return clients.join(
        users.select(col("id").alias("client_id"), *columns), "client_id"
    )
