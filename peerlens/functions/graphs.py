"""Graph helpers over edge lists, as joins and aggregations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.frames import written
from peerlens.functions.ids import consecutive_ids


def undirected(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Each linked pair of two different names once: (a, b) with a < b."""
    pairs = edges.where(F.col(one) != F.col(other))
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _lowest_before(edges: DataFrame) -> DataFrame:
    """For each node of (a, b) edges the smallest node from which a path leads to it, itself included: (node, low).

    A round takes over what the nodes before know, and then what their own
    smallest node knows, so long paths take few rounds.
    """
    low = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("low", F.col("node"))
    while True:
        before = edges.join(low, F.col("a") == F.col("node")).select(F.col("b").alias("node"), F.col("low").alias("new"))
        nearer = low.join(before.groupBy("node").agg(F.min("new").alias("new")), "node", "left").select(
            "node", F.col("low").alias("old"), F.least("low", "new").alias("low")
        )
        known = low.select(F.col("node").alias("low"), F.col("low").alias("new"))
        low = written(nearer.join(known, "low").select("node", "old", F.least("low", "new").alias("low")), "lowest_before")
        if not low.where("low <> old").limit(1).count():
            return low.select("node", "low")
        low = low.select("node", "low")


def strong_components(edges: DataFrame) -> DataFrame:
    """Groups of two or more nodes of which each can reach every other: (node, component), named by the smallest node.

    ``edges`` has ``a`` and ``b`` for a step from a to b.  A node is in the
    group of the smallest node that reaches it if it leads back there.  The
    edges between the others are searched again, until none is left.  Numbers
    stand for the names meanwhile, as every round moves them.  Their order is
    random, as sorted names along a path would let the smallest advance only a
    step a round.
    """
    left, found = edges.where("a <> b").select("a", "b").distinct(), []
    names = left.select(F.explode(F.array("a", "b")).alias("name")).distinct().withColumn("place", F.xxhash64("name"))
    numbers = written(consecutive_ids(names, ["place", "name"], 0, "node").select("name", "node"), "nodes")
    for end in ("a", "b"):
        left = left.join(numbers.withColumnRenamed("name", end), end).drop(end).withColumnRenamed("node", f"node_{end}")
    left = written(left.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "edges")
    while True:
        # Only nodes with a step in and a step out can be on a circle.
        turning = left.select(F.col("a").alias("node")).intersect(left.select(F.col("b").alias("node")))
        for end in ("a", "b"):
            left = left.join(turning.withColumnRenamed("node", end), end, "left_semi")
        left = written(left.select("a", "b"), "edges")
        if not left.limit(1).count():
            break
        start = _lowest_before(left)
        colours = [start.select(F.col("node").alias(end), F.col("low").alias(f"low_{end}")) for end in ("a", "b")]
        inner = written(left.join(colours[0], "a").join(colours[1], "b").where("low_a = low_b").select("a", "b"), "edges")
        back = _lowest_before(inner.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ring = written(start.join(back, ["node", "low"]).select("node", F.col("low").alias("component")), "rings")
        found.append(ring)
        left = inner
        for end in ("a", "b"):
            left = left.join(ring.select(F.col("node").alias(end)), end, "left_anti")
        left = left.select("a", "b")
    if not found:
        return left.select(F.col("a").cast("string").alias("node"), F.col("b").cast("string").alias("component"))
    named = reduce(DataFrame.unionByName, found).join(numbers, "node").select(F.col("name").alias("node"), "component")
    # A smallest node that no other leads back to is alone.
    rings = named.groupBy("component").agg(F.min("node").alias("least"), F.count("*").alias("size")).where("size > 1")
    return named.join(rings, "component").select("node", F.col("least").alias("component"))
