"""Connected components of an undirected graph, in a logarithmic number of rounds.

Used to find which products an ordered fold must see together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import materialize, stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` (the smallest node id of its component) for nodes on an edge.

    Each round draws a new rank for every name and merges a node into its
    neighbour of lowest rank, if that is lower than its own; edges then take
    the new names, and those within one name are dropped.  A fixed share of
    the names is gone after each round whatever the graph looks like, long
    chains and stars included.  Lineage is cut after each round.

    The rounds join by shuffles: a broadcast for each join of each round would
    pile up in the driver until its next garbage collection.
    """
    named = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    edges = materialize(named.distinct())
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = materialize(ends.withColumn("name", F.col("node")))
    done = 0
    while not edges.isEmpty():
        done += 1
        ranked = lambda name, turn=done: F.struct(F.xxhash64(name, F.lit(turn)).alias("rank"), F.col(name).alias("name"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(ranked("b")).alias("low"))
        merged = materialize(lowest.select(F.col("a").alias("name"), F.least("low", ranked("a")).getField("name").alias("into")))
        labels = materialize(labels.join(merged.hint("merge"), "name", "left").select("node", F.coalesce("into", "name").alias("name")))
        into = lambda end, merged=merged: merged.select(F.col("name").alias(end), F.col("into").alias(f"into_{end}")).hint("merge")
        moved = edges.join(into("a"), "a").join(into("b"), "b").where("into_a <> into_b")
        edges = materialize(moved.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct())
    smallest = labels.groupBy("name").agg(F.min("node").alias("component"))
    return stored(labels.join(smallest.hint("merge"), "name").select("node", "component"), "components")
