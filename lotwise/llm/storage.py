"""How operators read texts and keep intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import stored

__all__ = ["BATCH_SETTING", "limit_batches", "stored", "text_rows", "unused_name"]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of 4 MB, unless the session has a limit of its own.

    Otherwise a batch has ten thousand rows, however long their texts are.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, "4m")


def text_rows(documents: DataFrame) -> DataFrame:
    """``doc_id`` as long and ``text`` as string, read in batches of limited size."""
    limit_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until ``df`` has no such column in any case of letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
