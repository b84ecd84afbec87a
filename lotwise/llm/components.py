"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node on an edge ``a, b``; the label is the smallest node reached.

    Each round merges every node into its smallest neighbour and renames the
    edges accordingly, so at least half of the names in a component vanish
    and the number of rounds is logarithmic, for long chains and for stars
    alike.  Only edges and labels move; edges within one name are dropped.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        ends = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = ends.groupBy(F.col("a").alias("name")).agg(F.min("b").alias("low"))
        target = stored(target.select("name", F.least("name", "low").alias("into")), "merged")
        if labels is None:
            labels = target.select(F.col("name").alias("node"), F.col("into").alias("component"))
        else:
            moved = labels.join(target, labels.component == target.name, "left")
            labels = stored(moved.select("node", F.coalesce("into", "component").alias("component")), "labels")
        left = target.select(F.col("name").alias("a"), F.col("into").alias("into_a"))
        right = target.select(F.col("name").alias("b"), F.col("into").alias("into_b"))
        renamed = edges.join(left, "a").join(right, "b").where("into_a <> into_b")
        edges = stored(
            renamed.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(),
            "edges",
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
