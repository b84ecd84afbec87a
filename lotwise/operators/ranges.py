"""Interval-overlap join on per-key number lines, without a quadratic join.

Both sides carry half-open intervals ``(lo, hi]`` on a line per key (a
product's units, in first-in first-out order).  Intervals are cut into
buckets of a per-key width, joined on ``(key, bucket)``, and each
overlapping pair is kept only in the bucket where the overlap starts, so
the join emits each pair once.  With the width set to the key's average
interval length, each interval lands in about two buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_width(intervals: DataFrame, key: str) -> DataFrame:
    """Per key: a bucket width near the average interval length (at least 1)."""
    return intervals.groupBy(F.col(key).alias("_wk")).agg(
        F.greatest(F.lit(1).cast("long"), F.ceil(F.sum(F.col("hi") - F.col("lo")) / F.count(F.lit(1)))).alias(
            "_width"
        )
    )


def _explode(df: DataFrame, key: str, lo: str, hi: str, widths: DataFrame) -> DataFrame:
    """One row per bucket an interval touches, with the key's bucket width."""
    w = df.join(widths, F.col(key) == F.col("_wk")).drop("_wk")
    first = F.floor(F.col(lo) / F.col("_width"))
    last = F.floor((F.col(hi) - 1) / F.col("_width"))
    return w.withColumn("_bucket", F.explode(F.sequence(first, last)))


def overlap_join(left: DataFrame, right: DataFrame, key: str, widths: DataFrame) -> DataFrame:
    """Pairs of overlapping intervals with ``overlap`` = the shared length.

    ``left`` and ``right`` hold ``key, lo, hi`` plus payload columns whose
    names do not clash.  ``widths`` comes from ``bucket_width``, usually
    computed on the side that changes least.
    """
    lft = _explode(
        left.withColumnRenamed("lo", "_llo").withColumnRenamed("hi", "_lhi"), key, "_llo", "_lhi", widths
    )
    rgt = (
        _explode(
            right.withColumnRenamed("lo", "_rlo").withColumnRenamed("hi", "_rhi").withColumnRenamed(key, "_rkey"),
            "_rkey",
            "_rlo",
            "_rhi",
            widths,
        )
        .withColumnRenamed("_bucket", "_rbucket")
        .drop("_width")
    )
    start = F.greatest(F.col("_llo"), F.col("_rlo"))
    # Both sides grow with the data: neither is sent to the driver for a broadcast.
    joined = lft.join(
        rgt.hint("merge"),
        (F.col(key) == F.col("_rkey"))
        & (F.col("_bucket") == F.col("_rbucket"))
        & (F.col("_llo") < F.col("_rhi"))
        & (F.col("_rlo") < F.col("_lhi")),
    ).filter(F.floor(start / F.col("_width")) == F.col("_bucket"))
    overlap = F.least(F.col("_lhi"), F.col("_rhi")) - start
    return joined.withColumn("overlap", overlap).drop(
        "_rkey", "_bucket", "_rbucket", "_width", "_llo", "_lhi", "_rlo", "_rhi"
    )
