"""Running sums that do not put a whole group into one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task; a key holding a third of the data makes that task the whole job.
``chunked_running_sums`` splits each key's rows into ordered chunks:

1. totals per (key, chunk) -- a partial aggregation, tiny output;
2. per key, a window over those totals gives each chunk its offset (a
   window over the small chunk table, not over the rows);
3. the running sum within (key, chunk), plus the offset.

The big side is shuffled once, by (key, chunk), so a hot key spreads over
as many tasks as it has chunks.  The offsets meet it by that shuffle too, so they
do not pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 1_000_000


def chunk_of(df: DataFrame, col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> Column:
    """An order-preserving chunk number for ``col`` (an integer column).

    Equal-width ranges of ``col``, as many as ``count / rows_per_chunk``;
    the range comes from one small global aggregate.
    """
    lo, hi, n = df.agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
    if n == 0 or lo is None:
        return F.lit(0).cast("long")
    chunks = max(1, -(-n // rows_per_chunk))
    width = max(1, -(-(hi - lo + 1) // chunks))
    return F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("long")


def chunked_running_sums(df: DataFrame, key: str, chunk: str, order: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Add for each ``out: value`` of ``sums`` the running sum ``out`` of ``value`` per ``key`` in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a key.
    """
    totals = df.groupBy(key, chunk).agg(*(F.sum(value).alias(f"_total_{out}") for out, value in sums.items()))
    before = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("_ok"),
        F.col(chunk).alias("_oc"),
        *(F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_offset_{out}") for out in sums),
    )
    within = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = df.join(offsets.hint("merge"), (F.col(key) == F.col("_ok")) & (F.col(chunk) == F.col("_oc")))
    running = {out: F.col(f"_offset_{out}") + F.sum(value).over(within) for out, value in sums.items()}
    return joined.withColumns(running).drop("_ok", "_oc", *(f"_offset_{out}" for out in sums))


def chunked_running_sum(
    df: DataFrame,
    key: str,
    chunk: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = running sum of the integers ``value`` per ``key`` in ``order``."""
    return chunked_running_sums(df, key, chunk, order, {out: value}).withColumn(out, F.col(out).cast("long"))
