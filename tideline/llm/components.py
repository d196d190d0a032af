"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's lowest neighbour.

    The key is computed afresh so that the join on it shuffles both sides on their own; adaptive execution can
    then split a node with very many links over several tasks.
    """
    return (edges.groupBy("node").agg(F.min("other").alias("low"))
            .select((F.col("node") + F.lit(0)).alias("node"), "low"))


def connected_components(links: DataFrame, one: str, two: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its lowest reachable node.

    ``links`` holds pairs of bigint nodes in columns ``one`` and ``two``, in any order; repeats, loops and nulls
    do no harm.  Each round ties every node's higher neighbours to its lowest one, then its lower neighbours to
    the lowest of them.  Both steps keep the graph connected and leave at most one edge per edge before, and the
    rounds end, after about the logarithm of the longest chain, when every component is a star.
    """
    edges = materialize(links.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("other"))
                        .where("node > other").distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other").distinct())
        mark = now
        both = edges.union(edges.select("other", "node"))
        high = (both.join(_lowest(both), "node").where(F.col("other") > F.col("node"))
                .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        low = _lowest(high)
        edges = materialize(high.join(low, "node").where(F.col("other") != F.col("low"))
                            .select(F.col("other").alias("node"), F.col("low").alias("other"))
                            .union(low.select("node", F.col("low").alias("other"))).distinct())
