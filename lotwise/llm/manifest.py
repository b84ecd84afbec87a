"""A Merkle manifest of a dataset: one root for all records, and a proof for each of them.

Records are the leaves of one tree for each group; the roots of these trees
are in turn the leaves of one more tree, whose root stands for the dataset.
In every tree, each three neighbours become one node until a single node is
left.  A record's proof is the list of its siblings on the way to the root:
with it, anybody who knows the root can tell whether the record has changed.

Trees are worked on in superblocks of 729 neighbours (six levels):

1. A range partitioning by group and key gives every leaf its place in its
   tree, from the sizes of the parts before it.
2. Superblocks are reduced to one node each, and these nodes again, until each
   tree has one node left: three rounds are enough for 387 million leaves.
3. On the way back, the nodes of a superblock are cogrouped with the siblings
   further up that all of them need.  One function then finishes the levels
   inside the superblock, joins the two parts of each proof and folds it.

No task holds more than some superblocks, however large a group is.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

ARITY, LEVELS = 3, 6
SUPERBLOCK = ARITY**LEVELS

ABOVE = "before array<string>, after array<string>, subroot string, root string"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def record_digest(*columns: Column) -> Column:
    """The sha256 of a record's fields, each ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _reduced(nodes: list[str], tree_size: int) -> list[list[str]]:
    """The levels above a superblock's ``nodes``, these first: six more, or up to the root of a tree that is no larger."""
    levels = [nodes]
    while len(levels[-1]) > 1 if tree_size <= SUPERBLOCK else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest(*below[k : k + ARITY]) for k in range(0, len(below), ARITY)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """The digests before and after node ``at`` in its run, joined, and the same for each node above it."""
    before, after = [], []
    for level in levels[:-1]:
        first = at - at % ARITY
        before.append("".join(level[first:at]))
        after.append("".join(level[at + 1 : first + ARITY]))
        at //= ARITY
    return before, after


def fold(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    return reduce(lambda node, around: digest(around[0], node, around[1]), zip(before, after, strict=True), leaf)


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place`` (from 0) in their tree, by ``key``, and ``size``, the leaves of that tree."""
    order = ["tree", "key", "digest", "row"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # These numbers rise by one within a part; their upper bits are the part's own number.
    ranges = stored(ranges.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "leaf-ranges")
    whole = Window.partitionBy("tree")
    runs = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return ranges.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift", "key")


def _superblocks(nodes: DataFrame) -> DataFrame:
    """One node for each superblock, with its place and the number of such nodes in its tree."""

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        size = int(rows["size"].iloc[0])
        node = _reduced(rows["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // SUPERBLOCK)], "digest": [node]})

    blocks = nodes.select("tree", "place", "size", "digest", _superblock())
    return blocks.groupBy("tree", "superblock").applyInPandas(top, "tree string, place long, size long, digest string")


def _superblock() -> Column:
    return F.floor(F.col("place") / SUPERBLOCK).alias("superblock")


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their siblings up to the root; ``above`` has those of each superblock's top node.

    If the nodes have a digest ``found``, ``folded`` is the root that follows from it.
    """
    kept = [c for c in nodes.columns if c != "size"]
    folds = "found" in kept

    def join(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("place"), outer.iloc[0]
        levels = _reduced(rows["digest"].tolist(), int(rows["size"].iloc[0]))
        outer_before, outer_after = list(top["before"]), list(top["after"])
        paths = [_siblings(levels, k) for k in range(len(rows))]
        out = rows[kept].assign(
            before=[b + outer_before for b, _ in paths], after=[a + outer_after for _, a in paths], subroot=top["subroot"], root=top["root"]
        )
        if folds:
            out["folded"] = [fold(*x) for x in zip(out["found"], out["before"], out["after"], strict=True)]
        return out

    fields = ", ".join(f"{name} {kind}" for name, kind in nodes.select(kept).dtypes)
    left = nodes.select("*", _superblock()).groupBy("tree", "superblock")
    right = above.select("tree", F.col("place").alias("superblock"), "before", "after", "subroot", "root").groupBy("tree", "superblock")
    return left.cogroup(right).applyInPandas(join, f"{fields}, {ABOVE}" + ", folded string" * folds)


def prove(leaves: DataFrame, one_tree: bool = False) -> DataFrame:
    """Proofs for ``leaves``: ``tree`` (string, not null), ``key``, ``digest``, ``row`` and any other columns.

    Leaves are ordered by ``key``, nulls first; equal keys by digest, so that
    the roots do not depend on the order of rows.  ``row`` tells equal leaves
    apart.  The result has one row for each leaf, without ``key``: its
    ``place``, the siblings ``before`` and ``after`` it on each level, the root
    of its tree (``subroot``) and the ``root`` of all trees, which are ordered
    by name.  From a column ``found``, the digest of the record as it is now,
    comes ``folded``: it equals ``root`` if the record has not changed.
    """
    levels, tops = [_placed(leaves)], []
    while not tops or not levels[-1].isEmpty():
        blocks = stored(_superblocks(levels[-1]), "superblocks")
        tops.append(blocks.where("size = 1").withColumn("level", F.lit(len(tops))))
        levels.append(blocks.where("size > 1"))
    roots = reduce(DataFrame.unionByName, tops)
    if one_tree:
        none = F.array().cast("array<string>")
        roots = roots.select("tree", "place", "level", none.alias("before"), none.alias("after"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    else:
        named = roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.lit(0).alias("row"), F.col("tree").alias("name"), "level")
        roots = prove(stored(named, "subroots"), one_tree=True).select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "level", "before", "after", F.col("digest").alias("subroot"), "root"
        )
    roots = stored(roots, "paths-of-subroots")
    above = None
    for level in range(len(tops) - 1, -1, -1):
        finished = roots.where(F.col("level") == level).drop("level")
        above = _proved(levels[level], finished if above is None else finished.unionByName(above.select(finished.columns)))
    return above


def document_leaves(documents: DataFrame, text_now: Column) -> DataFrame:
    """A leaf for each document, in the tree of its source; ``text_now`` is the text as it is found now.

    Null, empty and repeated values all have digests of their own kind:
    only fully equal rows have equal leaves.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = documents.select(*fields, text_now.alias("now"))
    leaf = record_digest(*map(F.col, fields))
    found = F.when(F.col("now").eqNullSafe(F.col("text")), leaf).otherwise(record_digest(*map(F.col, [*fields[:4], "now"])))
    # A source's name follows a sign of its own, so that no source comes first and differs from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = rows.select(
        "doc_id", F.col("doc_id").alias("key"), tree.alias("tree"), F.monotonically_increasing_id().alias("row"),
        leaf.alias("digest"), found.alias("found"),
    )
    return stored(leaves, "leaves")
