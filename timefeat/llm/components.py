"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timefeat.llm.text import stored


def _star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node, and the node itself, to its smallest neighbour.

    *edges* holds each pair of neighbours in the order in which it is to be used. The
    smallest neighbour is found by an aggregate, so that no node's neighbours are gathered.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (
        edges.join(least, "a")
        .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"), F.col("a").alias("of"))
        .filter("a != b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of *edges* (a, b) but the roots; a root is its component's smallest node.

    Large-star and small-star steps alternate until the edges no longer change; a chain of n
    nodes takes a number of steps that grows with the logarithm of n. Each step is written to
    the shared folder, so that lost executors cost one step at most.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: neighbours larger than the node go to its smallest neighbour.
        large = _star(both).filter("a >= of").select("a", "b").distinct()
        # Small star: the node and its smaller neighbours go to the smallest one.
        edges = stored(_star(large).select("a", "b").distinct(), "edges")
