"""The most frequent rows of a table of counts, small enough to broadcast."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES_PER_DOUBLING = 32


def commonest(counts: DataFrame, most: int) -> pa.Table:
    """The rows of ``counts`` with the highest ``n`` (1 or more), at most ``most`` of them.

    Nothing is sorted: counts fall into classes 2 % wide, whose sizes are
    known after one small aggregation, and whole classes are taken from the
    top while they fit.  Rows of the first class that does not fit stay out,
    so callers need an exact way for the rows that are missing.
    """
    size_class = F.floor(F.log2("n") * CLASSES_PER_DOUBLING).alias("size_class")
    sizes = counts.groupBy(size_class).agg(F.count(F.lit(1)).alias("rows")).collect()
    lowest, taken = None, 0
    for found in sorted(sizes, key=lambda r: -r.size_class):
        taken += found.rows
        if taken > most:
            break
        lowest = found.size_class
    return counts.where(size_class >= lowest if lowest is not None else F.lit(False)).toArrow()
