"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.frames import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links (a, b)`` the smallest node it can reach, as ``node, component``.

    In each step every node joins the neighbour (or itself) that comes first in a random
    order, and the links between the merged nodes remain.  A fixed share of the nodes goes
    in each step whatever the shape of the graph, so chains need few steps too.  Neighbours
    are never gathered: a node's first neighbour is an aggregate, combined before the
    shuffle.  Links from a node to itself are allowed; an empty table gives an empty result.
    """
    rest = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    members = cut_lineage(nodes.select("node", F.col("node").alias("at")))
    step = 0
    while not rest.isEmpty():
        order = lambda c, s=step: F.struct(F.xxhash64(F.col(c), F.lit(s)), F.col(c).alias("id"))
        both = rest.union(rest.select("b", "a"))
        first = (
            both.groupBy("a")
            .agg(F.least(F.min(order("b")), F.min(order("a"))).alias("first"))
            .select(F.col("a").alias("at"), F.col("first.id").alias("to"))
        )
        first = cut_lineage(first)
        moved = members.join(first, "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        ends = rest.join(first.select(F.col("at").alias("a"), F.col("to").alias("c")), "a")
        ends = ends.join(first.select(F.col("at").alias("b"), F.col("to").alias("d")), "b")
        rest = cut_lineage(
            ends.where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct()
        )
        members = cut_lineage(moved)
        step += 1
    names = members.groupBy("at").agg(F.min("node").alias("component"))
    return members.join(names, "at").select("node", "component")
