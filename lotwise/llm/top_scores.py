"""Exact top-k inner products by the three-phase uniform threshold method.

A score is the sum of partial scores from two sources, each of which holds one
half of all vectors' components.

1. Each source gives its own best candidates of every query.  Their exact
   totals yield a cutoff that the true top k cannot fall below.
2. A total that reaches the cutoff has at least one half that reaches half of
   it.  So each source gives only the candidates above half the cutoff.
3. For candidates that one source alone gave, the other is asked for the
   missing half.  All totals are then exact.

Equal vectors are compared once.  Queries and candidates meet in blocks of
fixed size, so a task's memory does not depend on either.  Everything is
integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

SOURCES = 2
BLOCK_QUERIES, BLOCK_CANDIDATES = 1024, 4096


def integer_vectors(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id, vector`` with components ``floor(factor * x)``; rows with null or non-finite parts are left out."""
    exact = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(exact, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(exact, lambda x: F.floor(x * factor).cast("long")).alias("vector")
    )


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer products of all rows; by floating point where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    if most < 2.0**53:
        return (queries.astype(float) @ candidates.T.astype(float)).astype(np.int64)
    return queries @ candidates.T


def _best_local(k: int) -> Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The ``k`` highest scores of each query in a block, ties to the smaller candidate."""

    def choose(queries: pd.DataFrame, candidates: pd.DataFrame, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((np.broadcast_to(candidates["id"].to_numpy(), scores.shape), -scores), axis=1)[:, :k]
        return np.repeat(np.arange(len(queries)), order.shape[1]), order.ravel()

    return choose


def _above_cutoff(queries: pd.DataFrame, candidates: pd.DataFrame, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(SOURCES * scores >= queries["cutoff"].to_numpy(np.int64)[:, None])


def _scan(queries: DataFrame, candidates: DataFrame, blocks: tuple[int, int], choose: Callable) -> DataFrame:
    """``query, candidate, source, score`` of the pairs that ``choose`` picks from each block of partial scores."""
    rows = queries.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1)))).select(
        F.lit(True).alias("asks"), "id", "source", "size", "half", "cutoff", F.pmod(F.xxhash64("id"), F.lit(blocks[0])).alias("a"), F.col("other").cast("long").alias("b")
    )
    held = candidates.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1)))).select(
        F.lit(False).alias("asks"), "id", "source", "size", "half", F.lit(None).cast("long").alias("cutoff"), F.col("other").cast("long").alias("a"), F.pmod(F.xxhash64("id"), F.lit(blocks[1])).alias("b")
    )

    def score(block: pd.DataFrame) -> pd.DataFrame:
        asking, holding = block[block["asks"]], block[~block["asks"]]
        if not len(asking) or not len(holding):
            return pd.DataFrame({"query": [], "candidate": [], "source": [], "score": []})
        scores = _products(np.stack(asking["half"].to_numpy()), np.stack(holding["half"].to_numpy()))
        q, c = choose(asking, holding, scores)
        return pd.DataFrame(
            {"query": asking["id"].to_numpy()[q], "candidate": holding["id"].to_numpy()[c], "source": block["source"].iloc[0], "score": scores[q, c]}
        )

    return rows.unionByName(held).groupBy("source", "size", "a", "b").applyInPandas(score, "query long, candidate long, source int, score long")


def _highest(pairs: DataFrame, by: list[str], k: int, score: str, tie: str) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for each ``by``, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _dot(a: str, b: str) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def top_scores(
    vectors: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = BLOCK_QUERIES, block_candidates: int = BLOCK_CANDIDATES
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query with all ``vectors``.

    ``vectors`` are ``vec_id, vector`` (integers); ``queries`` is a table of
    ``vec_id``, each of which asks with its own vector and is no candidate of
    its own.  Ties go to the smaller ``vec_id``.  Fewer candidates give fewer
    rows; only vectors of the same length are compared.  A ``vec_id`` that
    occurs with several vectors asks once with each, and repeated rows count once.
    """
    vectors = stored(vectors.distinct(), "vectors")
    # One more than k of everything, since a query meets itself among the candidates.
    first = Window.partitionBy("vector").orderBy("vec_id")
    classes = stored(
        vectors.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"), F.xxhash64("vector").alias("hash"))
        .select(F.col("members")[0].alias("first_id"), "hash", "vector", "members")
        .withColumn("id", F.when(F.count("*").over(Window.partitionBy("first_id")) == 1, F.col("first_id")).otherwise(F.col("hash"))),
        "distinct-vectors",
    )
    asking = stored(vectors.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").join(classes.select("vector", "id"), "vector").select("vec_id", "id"), "asking")
    size = F.size("vector")
    half = F.expr("slice(vector, 1 + source * (size(vector) div 2), if(source = 0, size(vector) div 2, size(vector)))")
    halves = classes.select("id", "vector", size.alias("size"), F.explode(F.array(F.lit(0), F.lit(1))).alias("source")).select("id", "source", "size", half.alias("half"))
    asked = asking.select("id").distinct()
    asking_halves = halves.join(asked, "id", "left_semi")
    blocks = (max(1, -(-asked.count() // block_queries)), max(1, -(-classes.count() // block_candidates)))

    # Phase 1: local lists and, from the exact totals of their members, the cutoffs.
    local = _scan(asking_halves.withColumn("cutoff", F.lit(None).cast("long")), halves, blocks, _best_local(k + 1))
    seen = _highest(local, ["query", "source"], k + 1, "score", "candidate").select("query", "candidate").distinct()
    whole = classes.select("id", "vector")
    totals = (
        seen.join(whole.toDF("query", "left"), "query").join(whole.toDF("candidate", "right"), "candidate")
        .select("query", "candidate", _dot("left", "right").alias("total"))
    )
    lowest = _highest(totals, ["query"], k + 1, "total", "candidate").groupBy("query").agg(F.min("total").alias("cutoff"))

    # Phase 2: whatever reaches half the cutoff at a source.
    cut = asking_halves.join(lowest.withColumnRenamed("query", "id"), "id")
    known = stored(
        _scan(cut, halves, blocks, _above_cutoff).groupBy("query", "candidate").agg(F.sum("score").alias("score"), F.count("*").alias("n"), F.min("source").alias("source")),
        "entries",
    )

    # Phase 3: the halves still missing.
    missing = known.where(F.col("n") < SOURCES).select("query", "candidate", "score", (1 - F.col("source")).alias("source"))
    side = halves.select("id", "source", "half")
    resolved = (
        missing.join(side.toDF("query", "source", "left"), ["query", "source"]).join(side.toDF("candidate", "source", "right"), ["candidate", "source"])
        .select("query", "candidate", (F.col("score") + _dot("left", "right")).alias("score"))
    )
    exact = known.where(F.col("n") == SOURCES).select("query", "candidate", "score").unionByName(resolved)

    members = classes.select(F.col("id").alias("candidate"), F.explode("members").alias("vec_id"))
    # A class's own id may be a hash; ties are settled by the smallest member, which is known for all.
    firsts = classes.select(F.col("id").alias("candidate"), "first_id")
    best = _highest(exact.join(firsts, "candidate"), ["query"], k + 1, "score", "first_id").select("query", "candidate", "score")
    best = _highest(best.join(members, "candidate").select("query", "vec_id", "score").distinct(), ["query"], k + 1, "score", "vec_id").drop("rank")
    mine = asking.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
    found = mine.join(best, "query").where("vec_id <> query_id")
    return _highest(found, ["query_id", "query"], k, "score", "vec_id").select("query_id", "rank", "vec_id", "score")
