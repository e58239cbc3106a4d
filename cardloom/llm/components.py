"""Connected components for graphs that already form shallow stars, such as duplicate clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from `node` to a smaller `parent`.

    The minimum node itself has no row. Each iteration links nodes to their grandparents, then links
    each node's parents to the smallest one, until only stars remain (Kiveris et al.: Connected
    components in MapReduce and beyond, 2014). The edge count never grows, and hot keys are salted.
    """
    while True:
        edges = materialize(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges
        grandparents = _get_min_parents(edges).toDF("parent", "lowest")
        compressed_df = lookup_join(
            edges, grandparents, ["parent"], "node", "left", bounded_by=edges
        )
        compressed_df = compressed_df.select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        compressed_df = materialize(compressed_df, "links")
        joined_df = lookup_join(
            compressed_df,
            _get_min_parents(compressed_df),
            ["node"],
            "parent",
            bounded_by=compressed_df,
        )
        child = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        edges = joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        (F.max("has_parent") * count("*")).alias("links")
    )
    return degrees.filter(col("links") > 1).count() == 0
