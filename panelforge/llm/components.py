"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` as node, component: the smallest node reachable, one row per linked node.

    Every node moves to the first of its neighbours and itself, which shrinks
    the graph until no link is left.  "First" means smallest in the first step,
    which settles stars around their smallest node at once, and follows a new
    hash order in each later step, so that long chains shrink quickly too.  Links
    are only joined and aggregated, never gathered by node.  Null ends and links
    from a node to itself are ignored.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    places = None
    step = 0
    while not edges.isEmpty():
        order = F.col("b") if step == 0 else F.xxhash64(F.lit(step), "b")
        both = edges.union(edges.select("b", "a")).withColumn("order", order)
        own = F.col("a") if step == 0 else F.xxhash64(F.lit(step), "a")
        first = both.groupBy("a").agg(F.min(F.struct("order", "b")).alias("near"))
        goes_to = F.when(F.col("near.order") < own, F.col("near.b")).otherwise(F.col("a"))
        moves = stored(first.select(F.col("a").alias("node"), goes_to.alias("to")), "moves")
        start, end = (moves.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        edges = stored(
            edges.join(start, "a")
            .join(end, "b")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .filter("a <> b")
            .distinct(),
            "links",
        )
        if places is None:
            places = moves
        else:
            later = moves.select(F.col("node").alias("to"), F.col("to").alias("further"))
            places = places.join(later, "to", "left").select("node", F.coalesce("further", "to").alias("to"))
        step += 1
    if places is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    places = stored(places, "places")
    smallest = places.groupBy("to").agg(F.min("node").alias("component"))
    return places.join(smallest, "to").select("node", "component")
