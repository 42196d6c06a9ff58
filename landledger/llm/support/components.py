"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.support.shuffles import checkpoint_and_clean_shuffles
from landledger.operators.joins import join_summary


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. No step increases the edge
    count, and neighbours are only aggregated, never collected, so nodes may have any degree.
    """
    while True:
        edges = checkpoint_and_clean_shuffles(edges.distinct())
        nodes = checkpoint_and_clean_shuffles(_aggregate_neighbours(edges))
        is_root = F.col("n_lower") == 0
        if nodes.where(~is_root & (F.col("n_links") > 1)).isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = _small_star(_large_star(edges, nodes))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"),
        F.count("*").alias("n_links"),
        F.count_if(F.col("low") < F.col("node")).alias("n_lower"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "lowest")
    return join_summary(edges, min_neighbours, ["low"]).select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return join_summary(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )
