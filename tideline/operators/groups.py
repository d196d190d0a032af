"""Groups of things that are linked, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize


def _smallest_link(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour.

    The node is written anew, so that a join on it shuffles both sides afresh: adaptive execution can then split a node
    with very many links.
    """
    return links.groupBy("node").agg(F.min("to").alias("smallest")).select(F.concat("node", F.lit("")).alias("node"), "smallest")


def linked_groups(links: DataFrame, one: str, two: str) -> DataFrame:
    """``(node, group)`` for all nodes that have a link to another; the group is its smallest node.

    Nodes are text.  Links are rewired, in turn, so that a node's greater neighbours and then its smaller ones hang on
    the smallest of them.  No step adds links, and after about the logarithm of the longest chain every group is a star
    around its smallest node, which no step changes any more.
    """
    links = materialize(links.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("to"))
                        .where("node > to").distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("to").alias("group")).union(links.select("to", "to").distinct())
        before = state
        both = links.union(links.select("to", "node"))
        upper = (both.join(_smallest_link(both), "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.least("node", "smallest").alias("to")).distinct())
        smallest = _smallest_link(upper)
        lower = upper.join(smallest, "node").where(F.col("to") > F.col("smallest")).select(F.col("to").alias("node"), F.col("smallest").alias("to"))
        links = materialize(lower.union(smallest.select("node", F.col("smallest").alias("to"))).distinct())


def grouped_by_shared(df: DataFrame, member: str, shared: str, size: str = "members") -> DataFrame:
    """``(member, group, size)``: members that share a value of ``shared`` are in one group, as are their partners.

    The members of a value are all linked to the smallest of them, not to each other, so a value that very many share
    costs one link per member.
    """
    uses = df.select(member, shared).where(F.col(member).isNotNull()).distinct()
    first = uses.where(F.col(shared).isNotNull()).groupBy(shared).agg(F.min(member).alias("_first"))
    groups = linked_groups(uses.join(first, shared), member, "_first")
    placed = materialize(uses.select(member).distinct().join(groups.withColumnRenamed("node", member), member, "left")
                         .withColumn("group", F.coalesce("group", member)))
    return placed.join(placed.groupBy("group").agg(F.count(F.lit(1)).alias(size)), "group").select(member, "group", size)
