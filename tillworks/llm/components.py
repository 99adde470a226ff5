"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from tillworks.operators.joins import join_summary
from tillworks.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the (`left`, `right`) edges with `component`, its minimum reachable id.

    The minimum node of each component is omitted. Each iteration attaches nodes to their minimum
    neighbour, and the iteration count is logarithmic in the component size. Neighbours are combined
    only in aggregations and splittable joins, so there is no limit on a node's degree.
    """
    edges = stage(
        links.where("left != right")
        .selectExpr("greatest(left, right) AS high", "least(left, right) AS low")
        .distinct()
    )
    while True:
        node_stats = stage(_summarize_neighbours(edges))
        if node_stats.where("lesser > 1 OR (lesser = 1 AND has_greater)").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
        edges = stage(_small_star_step(_large_star_step(edges, node_stats)))


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Compute neighbour statistics for each node.

    `least` is the minimum of the node and its neighbours, `lesser` counts its smaller neighbours,
    and `has_greater` is true if it has a larger one.
    """
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        count_if(col("low") < col("node")).alias("lesser"),
        bool_or(col("low") == col("node")).alias("has_greater"),
    )


def _large_star_step(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = node_stats.selectExpr("node AS low", "least")
    return edges.join(min_neighbours, "low").selectExpr("high", "least AS low")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        join_summary(edges, min_neighbours, "high", "inner")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )
