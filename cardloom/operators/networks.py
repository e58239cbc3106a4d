"""Graph algorithms: connected components of linked clients and risk propagation to merchants."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from cardloom.operators.joins import HotKeys, lookup_join
from cardloom.sources.scratch import materialize

# Weight of a card's seed score in each PageRank iteration.
RESTART_PROBABILITY = 0.15
# Iterations per query plan. Within a plan, edges are shuffled once per direction and then reused.
ITERATIONS_PER_PLAN = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` representative.

    The graph is contracted until no edges remain: each node is relabelled with the lowest-hash node
    among itself and its neighbours, and nodes with the same label merge. Reseeding the hash in each
    iteration shrinks paths by a constant factor regardless of id order, giving O(log n) iterations
    (Bögeholz, Brand and Todor: In-database connected component analysis, ICDE 2020).
    """
    contractions = []
    for seed in count():
        edges = materialize(_symmetrize_edges(edges), "edges")
        if edges.isEmpty():
            break
        labels = _min_hash_neighbours(edges, seed)
        contractions.append((labels, edges))
        edges = _relabel_edges(edges, labels)

    # Propagate the final component labels back through each contraction to the original nodes.
    components = edges.toDF("node", "component")
    for labels, size_bound in reversed(contractions):
        lookup = components.withColumnRenamed("node", "name")
        joined = lookup_join(
            labels, lookup, ["name"], "node", "left", bounded_by=size_bound
        )
        components = joined.select(
            "node", coalesce("component", "name").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        inline(array(struct("a", "b"), reversed_edge))
    ).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a label (`name`): the lowest-hash node among itself and its neighbours."""

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_neighbours = edges.groupBy(col("a").alias("node")).agg(
        min_by("b", hash_node("b")).alias("other")
    )
    label = when(hash_node("other") < hash_node("node"), col("other")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", label.alias("name"))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one direction of each edge and replace its endpoints with their new labels."""
    hubs = HotKeys(edges, ["a"])
    relabelled = edges.filter(col("a") < col("b"))
    for src, dst in (("a", "b"), ("b", "a")):
        lookup = labels.toDF(src, f"new_{src}")
        relabelled = lookup_join(
            relabelled, lookup, [src], dst, bounded_by=edges, hot_keys=hubs
        )
    return relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))


def _build_shared_value_edges(
    df: DataFrame, keys: Sequence[str], table: DataFrame
) -> DataFrame:
    """Link clients that share a value of `keys` to the lowest client id among them.

    This builds a star graph to avoid generating all pairs. `df` must be a subset of the rows of the
    stored `table` and have a `client_id` column.
    """
    df = df.select("id", "client_id", *keys).dropna()
    shared_values = (
        df.groupBy(*keys)
        .agg(F.min("client_id").alias("first"), F.max("client_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    joined = lookup_join(
        df, shared_values, keys, "id", bounded_by=table, hot_keys=HotKeys(table, keys)
    )
    return joined.select(col("client_id").alias("a"), col("first").alias("b"))


def linked_client_groups(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Assign each user to a connected component based on shared home coordinates or card numbers.

    `group_id` is the lowest client id in the group. Cards with no matching user are ignored.
    """
    clients = users.withColumn("client_id", col("id"))
    client_ids = clients.select("client_id")
    matched_cards = lookup_join(cards, client_ids, ["client_id"], "id")
    location_edges = _build_shared_value_edges(
        clients, ["latitude", "longitude"], users
    )
    edges = location_edges.union(
        _build_shared_value_edges(matched_cards, ["card_number"], cards)
    )

    members = materialize(
        connected_components(edges).toDF("client_id", "component"), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = lookup_join(
        members, groups, ["component"], "client_id", bounded_by=members
    )
    return client_ids.join(grouped, "client_id", "left").select(
        "client_id",
        coalesce("group_id", "client_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def build_card_merchant_edges(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the distinct card-merchant pairs for known cards; `seed` is 1 for a leaked card."""
    is_leaked = col("card_on_dark_web").eqNullSafe("Yes")
    seeds = cards.select(
        col("id").alias("card_id"), is_leaked.cast("double").alias("seed")
    )
    pairs = transactions.select("card_id", "merchant_id").dropna().distinct()
    hot_cards = HotKeys(transactions, ["card_id"])
    return lookup_join(pairs, seeds, ["card_id"], "merchant_id", hot_keys=hot_cards)


def merchant_exposure_scores(
    transactions: DataFrame, cards: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score each merchant's direct and indirect exposure to cards leaked on the dark web.

    Runs personalised PageRank on the graph from `build_card_merchant_edges`: cards split their
    score equally among their merchants, and merchants among their cards. Exposure scores sum to the
    number of leaked cards that were used.
    """
    edges = materialize(build_card_merchant_edges(transactions, cards), "links")
    size_bounds = {"card_id": cards, "merchant_id": edges}
    hubs = {node_col: HotKeys(edges, [node_col]) for node_col in size_bounds}

    def propagate(scores: DataFrame, src: str, dst: str) -> DataFrame:
        shares = scores.select(src, (col("score") / col("links")).alias("share"))
        contributions = lookup_join(
            edges, shares, [src], dst, bounded_by=size_bounds[src], hot_keys=hubs[src]
        )
        return contributions.groupBy(dst).agg(
            F.sum("share").alias("score"),
            F.count("*").alias("links"),
            F.max("seed").alias("seed"),
        )

    card_scores = edges.groupBy("card_id").agg(
        F.max("seed").alias("score"), F.count("*").alias("links")
    )
    damped = RESTART_PROBABILITY * col("seed") + (1 - RESTART_PROBABILITY) * col(
        "score"
    )
    for iteration in range(1, iterations):
        merchant_scores = propagate(card_scores, "card_id", "merchant_id")
        card_scores = propagate(merchant_scores, "merchant_id", "card_id").withColumn(
            "score", damped
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            card_scores = materialize(card_scores, "card_scores")
    return propagate(card_scores, "card_id", "merchant_id").select(
        "merchant_id", col("links").alias("card_count"), col("score").alias("exposure")
    )
