"""Pick or drop documents by id without shuffling their texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

FILTER_BITS = 26


class IdBitmap:
    """The ids in the one column of a table, as a broadcast bitmap of 8 MB whatever their number.

    All ids of the table pass its test, and few others do.  If the ids outgrow
    the bitmap, more others pass; exact steps after the test drop them.
    """

    def __init__(self, ids: DataFrame):
        name = ids.columns[0]
        places = ids.where(F.col(name).isNotNull()).select(self.place(name))
        blocks = places.groupBy(F.shiftright("place", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(0x7FFF)))
        bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
        for block, found in blocks.collect():
            bitmap[block] = np.frombuffer(found, np.uint8)
        self.bitmap = ids.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @staticmethod
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(1 << FILTER_BITS)).alias("place")

    def holds(self, places: np.ndarray) -> np.ndarray:
        return (self.bitmap.value[places >> 3] >> (places & 7)) & 1 == 1

    def test(self, name: str) -> Column:
        """The test as a column; false for null."""
        holds = F.arrow_udf(lambda places: pa.array(self.holds(places.to_numpy(zero_copy_only=False))), "boolean")
        return holds(self.place(name)) & F.col(name).isNotNull()


def without_ids(documents: DataFrame, rejected: DataFrame, name: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` whose id, in column ``name``, is null or not in ``rejected`` (the same column).

    Texts stay where they are read: only ids that pass the bitmap are
    compared exactly, and those passed by chance are few.
    """
    rejected = stored(rejected.select(name).distinct(), "rejected")
    test = IdBitmap(rejected).test
    by_chance = stored(documents.select(name).where(test(name)).distinct().join(rejected, name, "left_anti"), "by-chance")
    spared = documents.where(test(name)).join(by_chance, name, "left_semi").select(documents.columns)
    return documents.where(~test(name)).unionByName(spared)
