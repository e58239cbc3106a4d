"""Near-duplicate clustering using Order MinHash, sequence alignment and connected components.

Texts that share a sketch form a *bucket*. Buckets with roughly the same members form a *bucket
group* (the `venue` column), so each text is shuffled about once rather than once per pair. A task
compares the candidates in a *tile*, a bounded subset of a group, and returns only enough edges to
connect the matches.

A group larger than one tile is first split into overlapping random tiles, which connect a large
cluster in linear time. Unresolved pairs are then compared tile by tile, so none is missed.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from cardloom.llm.alignment import merge_similar_clusters
from cardloom.llm.components import find_connected_components
from cardloom.llm.corpus import filter_by_row_keys, row_key
from cardloom.llm.expressions import valid_utf8_text
from cardloom.llm.order_minhash import OrderMinHash, label_occurrences
from cardloom.llm.workers import map_groups, with_arrow_columns
from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import materialize

SIMILARITY = 0.8
# A tile holds about this many k-mers or texts, whichever is reached first.
TILE_KMERS = 1_000_000
TILE_TEXTS = 1000


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return one row per `doc_id` with its cluster's `class_id`, `class_size` and a `kept` flag.

    A cluster is a connected component of texts whose edges meet the `similarity` threshold. Its
    lowest id is the cluster id and the document to keep. Case and punctuation are ignored, but a
    text without words only matches an identical text, and null is treated as empty. Rows sharing
    an id are one document, which matches anything that one of its texts matches. Rows with a null
    id are not compared; they yield one kept row with a null `class_id`. Other columns are ignored.
    """
    members = find_cluster_members(documents, similarity, sketcher).toDF(
        "doc_id", "class_id"
    )
    sizes = members.groupBy("class_id").agg((count("*") + 1).alias("class_size"))
    ids = documents.select("doc_id").distinct().join(members, "doc_id", "left")
    clustered = materialize(
        ids.withColumn("class_id", coalesce("class_id", "doc_id")), "classes"
    )
    return lookup_join(
        clustered, sizes, ["class_id"], "doc_id", "left", bounded_by=members
    ).select(
        "doc_id",
        "class_id",
        coalesce("class_size", lit(1)).alias("class_size"),
        col("doc_id").eqNullSafe(col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return the distinct rows that `find_near_duplicates` keeps, with all their columns."""
    members = find_cluster_members(documents, similarity, sketcher)
    keys = documents.select(col("doc_id").alias("node"), row_key())
    return filter_by_row_keys(
        documents, keys.join(members, "node", "left_anti").drop("node")
    )


def find_cluster_members(
    documents: DataFrame, similarity: float, sketcher: OrderMinHash
) -> DataFrame:
    """Map each document (`node`) to its cluster's lowest id (`parent`), omitting self-edges."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = documents.select("doc_id", valid_utf8_text().alias("text")).dropna(
        subset="doc_id"
    )
    sketch_schema = "signature binary, size long, buckets array<long>"
    sketched = with_arrow_columns(
        texts, sketcher.summarize, [col("text")], sketch_schema
    )
    unique_docs, exact_edges = _collapse_duplicates(
        materialize(sketched.drop("text"), "sketches")
    )

    # Group assignments are much smaller than the texts, so a hash join avoids sorting the texts.
    assigned = texts.join(
        _assign_bucket_groups(unique_docs).hint("shuffle_hash"), "doc_id"
    )
    candidates = materialize(
        assigned.withColumn("seat", monotonically_increasing_id()), "seats"
    )
    loads = candidates.groupBy("venue").agg(F.sum(_load()).alias("load"))
    skewed_groups = materialize(loads.filter(col("load") > 1), "crowded")

    def find_edges(tiles: DataFrame) -> DataFrame:
        projected = tiles.select("venue", "tile", "label", "buckets", "text")
        compare = partial(_compare_tile, sketcher, threshold)
        return map_groups(
            projected, ["venue", "tile"], compare, "node long, parent long"
        )

    members = find_connected_components(
        exact_edges.union(find_edges(_assign_random_tiles(candidates, skewed_groups)))
    )
    if skewed_groups.isEmpty():
        return members
    skewed_docs = lookup_join(
        candidates, skewed_groups.select("venue"), ["venue"], "seat"
    )
    skewed_docs = skewed_docs.join(members.toDF("doc_id", "label"), "doc_id", "left")
    skewed_docs = materialize(
        skewed_docs.withColumn("label", coalesce("label", "doc_id")), "crowd"
    )
    remaining_tiles = _assign_remaining_tiles(
        _prune_isolated_clusters(skewed_docs, sketcher, threshold)
    )
    return find_connected_components(members.union(find_edges(remaining_tiles)))


def _collapse_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per k-mer sequence, and edges to it from its duplicates."""
    groups = sketches.groupBy("signature", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id"), (count("*") > 1).alias("has_copies")
    )
    unique_docs = materialize(groups, "originals")
    parents = unique_docs.filter("has_copies").select(
        "signature", col("doc_id").alias("parent")
    )
    nodes = sketches.select("signature", col("doc_id").alias("node"))
    edges = lookup_join(nodes, parents, ["signature"], "node").select("node", "parent")
    return unique_docs, edges.filter(col("node") != col("parent"))


def _assign_bucket_groups(unique_docs: DataFrame) -> DataFrame:
    """Return one row per text and bucket group (`venue`), with the text's `buckets` in that group.

    A bucket's group key is the lowest id that shares any bucket with that bucket's lowest id.
    """
    entries = unique_docs.select("doc_id", "size", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter(col("n") > 1).drop("n"), "buckets")
    candidates = materialize(
        lookup_join(entries, shared_buckets, ["bucket"], "doc_id"), "candidates"
    )
    group_keys = candidates.groupBy("doc_id").agg(F.min("first")).toDF("first", "venue")
    assigned = lookup_join(
        candidates, group_keys, ["first"], "doc_id", bounded_by=candidates
    )
    return assigned.groupBy("doc_id", "size", "venue").agg(
        collect_set("bucket").alias("buckets")
    )


def _load() -> Column:
    """Return the fraction of a tile's capacity that a text uses."""
    return least(greatest(col("size") / TILE_KMERS, lit(1 / TILE_TEXTS)), lit(0.5))


def _assign_random_tiles(candidates: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    """Assign each text in a skewed group to up to two random tiles; other groups get one `tile`."""
    num_tiles = coalesce(ceil(2 * col("load")), lit(1))
    tile_ids = array(
        *(pmod(xxhash64("seat", lit(salt)), num_tiles) for salt in range(2))
    )
    return lookup_join(candidates, skewed_groups, ["venue"], "seat", "left").select(
        "*",
        col("doc_id").alias("label"),
        explode(array_distinct(tile_ids)).alias("tile"),
    )


def _prune_isolated_clusters(
    candidates: DataFrame, sketcher: OrderMinHash, threshold: Fraction
) -> DataFrame:
    """Drop texts whose cluster shares too few k-mers with other clusters in their bucket group.

    This prunes texts that only have a passage in common, however many there are. It also prunes
    near misses of a large cluster whose unique words rule out matching even its shortest member.
    """
    size, shared = col("size"), col("shared")
    numerator = threshold.numerator
    denominator = threshold.denominator
    with_shared = lookup_join(
        candidates,
        _count_shared_kmers(candidates, sketcher),
        ["venue", "label"],
        "seat",
    )
    eligible = materialize(
        with_shared.filter(shared * denominator >= size * numerator), "crowd"
    )

    min_sizes = eligible.groupBy("venue").agg(F.min(size).alias("least"))
    min_match_size = greatest("least", floor(size * numerator / denominator))
    joined = lookup_join(eligible, min_sizes, ["venue"], "seat", bounded_by=eligible)
    return joined.filter(
        shared * (numerator + denominator) >= (size + min_match_size) * numerator
    )


def _count_shared_kmers(candidates: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    """For each `venue` and `label`, count the cluster's k-mers `shared` with another cluster."""

    def list_kmers(texts: pa.Array) -> list[pa.Array]:
        labelled = (
            label_occurrences(kmers).view(np.int64) for kmers in sketcher.kmers(texts)
        )
        return [pa.array(labelled, pa.list_(pa.int64()))]

    with_kmers = with_arrow_columns(
        candidates, list_kmers, [col("text")], "kmers array<long>"
    )
    cluster_kmers = with_kmers.select(
        "venue", "label", explode("kmers").alias("kmer")
    ).distinct()
    cluster_kmers = materialize(cluster_kmers, "kmers")
    sole_label = when(count("*") == 1, F.min("label")).alias("label")
    unshared = cluster_kmers.groupBy("venue", "kmer").agg(sole_label).dropna()
    deltas = cluster_kmers.withColumn("n", lit(1)).unionByName(
        unshared.withColumn("n", lit(-1))
    )
    return materialize(
        deltas.groupBy("venue", "label").agg(F.sum("n").alias("shared")), "shared"
    )


def _assign_remaining_tiles(candidates: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair in a bucket group, except within its largest cluster.

    The largest cluster and the remaining texts are separately hash-partitioned into blocks of half
    a tile, and each `tile` is a pair of blocks.
    """
    clusters = candidates.groupBy("venue", "label").agg(F.sum(_load()).alias("load"))
    plans = clusters.groupBy("venue").agg(
        max_by("label", struct("load", "label")).alias("main"),
        ceil(2 * F.max("load")).alias("main_halves"),
        ceil(2 * (F.sum("load") - F.max("load"))).alias("rest_halves"),
    )
    plans = materialize(plans.filter(col("rest_halves") > 0), "tile_plans")

    is_main = col("label") == col("main")
    row_hash = xxhash64("seat")
    n_main = col("main_halves")
    n_rest = col("rest_halves")
    block = when(is_main, n_rest + pmod(row_hash, n_main)).otherwise(
        pmod(row_hash, n_rest)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, n_rest).otherwise(n_rest + n_main) - 1
    )
    tile_ids = transform(
        paired_blocks,
        lambda x: least(block, x) * (n_rest + n_main) + greatest(block, x),
    )
    return lookup_join(candidates, plans, ["venue"], "seat").withColumn(
        "tile", explode(tile_ids)
    )


def _compare_tile(
    sketcher: OrderMinHash, threshold: Fraction, tile: pa.Table
) -> pa.Table:
    labels = tile["label"].to_numpy().astype(np.int64)
    sequences = sketcher.kmers(tile["text"].combine_chunks())
    buckets = [bucket_ids.values.to_numpy() for bucket_ids in tile["buckets"]]
    merged = merge_similar_clusters(sequences, buckets, labels, threshold)
    return pa.table(
        {"node": labels[labels != merged], "parent": merged[labels != merged]}
    )
