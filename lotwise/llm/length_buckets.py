"""Training batches from documents of like length, with the least padding.

1. Every document gets its token count; one longer than the longest sequence
   is divided into parts, so no token is lost.
2. A global histogram of lengths is small whatever the corpus: one count for
   each padded length.  Dynamic programming over it finds the bucket borders
   with the least padding in total.
3. Inside each bucket, sequences fill batches up to a budget of padded tokens.
   Places in a bucket come from counts of small groups of documents, so no
   task ever holds a bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import stored
from lotwise.llm.token_counts import count_tokens

LONGEST, STEP = 4096, 8
BUCKETS = 16
BATCH_TOKENS = 65_536
GROUP_ROWS = 100_000


def best_borders(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Up to ``buckets`` rising border lengths that pad the counted sequences least in all.

    Each sequence is padded to the next border; the borders are among
    ``lengths`` (rising), and the last is the greatest.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate(([0], np.cumsum(counts))).astype(float)
    # Padded tokens if lengths i to j - 1 share a bucket; the tokens themselves are the same for all choices.
    cost = lengths[None, :] * (rows[None, 1:] - rows[:n, None])
    cost[np.tril_indices(n, -1)] = np.inf
    best, chosen = cost[0], []
    for _ in range(1, min(buckets, n)):
        options = np.concatenate((np.zeros(1), best[:-1]))[:, None] + cost
        options[0] = cost[0]
        chosen.append(options.argmin(axis=0))
        best = options.min(axis=0)
    borders, end = [], n - 1
    for starts in reversed(chosen):
        borders.append(int(lengths[end]))
        end = int(starts[end]) - 1
        if end < 0:
            return borders[::-1]
    return [int(lengths[end]), *borders[::-1]]


def bucket_batches(
    documents: DataFrame,
    model_file: str,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """One row for each sequence of ``documents`` (``doc_id, text``), with its place in a batch.

    ``doc_id, part, first_token, n_tokens``: which tokens of the document, as
    the sentencepiece model in ``model_file`` gives them, the sequence holds;
    ``bucket_tokens``: the length it is padded to; ``batch, row``: its batch
    in that bucket and its row there, both from 0.  A batch has
    ``batch_tokens // bucket_tokens`` rows (at least one) and only the last
    one of a bucket may have fewer.  Documents without tokens (null or empty
    texts) have no sequence.  Repeated documents count separately.
    ``longest`` should be a multiple of 8.
    """
    counted = count_tokens(documents, model_file)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long")))
    sequences = counted.where("n_tokens > 0").select("doc_id", "n_tokens", starts.alias("first_token"))
    own = F.least(F.col("n_tokens") - F.col("first_token"), F.lit(longest))
    sequences = stored(
        sequences.select(
            "doc_id",
            (F.col("first_token") / longest).cast("int").alias("part"),
            "first_token",
            own.cast("int").alias("n_tokens"),
            (F.ceil(own / STEP) * STEP).cast("int").alias("padded"),
        ),
        "sequences",
    )
    histogram = sequences.groupBy("padded").agg(F.count("*").alias("n")).orderBy("padded").toPandas()
    borders = best_borders(histogram["padded"].to_numpy(), histogram["n"].to_numpy(), buckets)
    if not borders:
        return sequences.select("doc_id", "part", "first_token", "n_tokens", F.col("padded").alias("bucket_tokens"), F.lit(0).cast("long").alias("batch"), F.lit(0).alias("row"))
    bucket = F.element_at(F.filter(F.array(*map(F.lit, borders)), lambda b: b >= F.col("padded")), 1)
    groups = max(1, -(-int(histogram["n"].sum()) // group_rows))
    placed = sequences.withColumn("bucket_tokens", bucket).withColumn("group", F.pmod(F.xxhash64("doc_id", "part", "n_tokens"), F.lit(groups)))
    sizes = placed.groupBy("bucket_tokens", "group").agg(F.count("*").alias("size"))
    before = Window.partitionBy("bucket_tokens").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_tokens", "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("bucket_tokens", "group").orderBy("doc_id", "part")
    place = F.col("offset") + F.row_number().over(within) - 1
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    return (
        placed.join(offsets, ["bucket_tokens", "group"])
        .withColumn("place", place)
        .select(
            "doc_id", "part", "first_token", "n_tokens", "bucket_tokens",
            F.floor(F.col("place") / rows).alias("batch"), (F.col("place") % rows).cast("int").alias("row"),
        )
    )
