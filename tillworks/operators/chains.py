"""Traverse arbitrarily long chains of linked records using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from tillworks.functions.money import zero_if_null
from tillworks.session import stage, stage_and_aggregate


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve each `node` in a (node, next) edge list to the end of its chain.

    Returns `node`, `end` (the first `next` that is not itself a node, possibly null), `hops` and
    `has_end`, which is false when the chain leads into a cycle.

    Each iteration doubles the path length, so a chain of n links takes log2(n) iterations. Each one
    resolves at least one node of every unresolved acyclic chain, so once an iteration makes no
    progress, only cycles remain.
    """
    paths, n_unresolved = _stage_paths(
        links.selectExpr("node", "next AS end", "1L AS hops", "next IS NULL AS has_end")
    )
    prev_unresolved = None
    while n_unresolved not in (0, prev_unresolved):
        prev_unresolved = n_unresolved
        paths, n_unresolved = _stage_paths(
            paths.where("has_end").unionByName(_double_paths(paths))
        )
    return paths


def compute_upstream_totals(nodes: DataFrame) -> DataFrame:
    """Compute each `node`'s `total`: its own amount plus the amounts of all upstream nodes.

    The (node, next, amount) rows must be acyclic. After k iterations, a total covers the nodes
    fewer than 2^k hops upstream, and `next` points 2^k hops downstream.
    """
    nodes = nodes.selectExpr("node", "next", "amount AS total")
    while not nodes.where(isnotnull("next")).isEmpty():
        inflows = nodes.groupBy(col("next").alias("node")).agg(
            F.sum("total").alias("inflow")
        )
        nodes = stage(
            nodes.join(inflows, "node", "left")
            .join(nodes.selectExpr("node AS next", "next AS onward"), "next", "left")
            .selectExpr(
                "node", "onward AS next", "total + coalesce(inflow, 0) AS total"
            )
        )
    return nodes.drop("next")


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current end node."""
    next_paths = paths.selectExpr("node AS end", "struct(end, hops, has_end) AS onward")
    is_terminal = isnull("onward")
    return (
        paths.where("NOT has_end")
        .join(next_paths, "end", "left")
        .select(
            "node",
            when(is_terminal, col("end")).otherwise(col("onward.end")).alias("end"),
            (col("hops") + zero_if_null("onward.hops")).alias("hops"),
            (is_terminal | col("onward.has_end")).alias("has_end"),
        )
    )


def _stage_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the paths and return them with the number still unresolved."""
    return stage_and_aggregate(paths.hint("rebalance"), count_if(~col("has_end")))
