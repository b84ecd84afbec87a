"""Readers for the files that people and systems hand in: .csv sheets and JSON Lines records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RECORD_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
"""How records write times: to the microsecond, with their offset from UTC."""


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """``sheet_id, line_no, line`` for every line of the ``.csv`` files in ``folder``.

    ``sheet_id`` is the file's name without ``.csv``; other files are ignored.
    Lines end at line feeds only, even inside quotes.  A byte order mark and
    carriage returns before line feeds are dropped.  Spark passes over files of
    zero bytes, so they have no row.  A sheet is one upload made by hand, so
    each file is read by one task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    text = F.regexp_replace(F.col("content").cast("string"), r"^\x{FEFF}", "")
    lines = files.select(
        F.regexp_extract("path", r"([^/]*)\.csv$", 1).alias("sheet_id"), F.posexplode(F.split(text, "\n")).alias("at", "raw")
    )
    return lines.select(
        "sheet_id", (F.col("at") + 1).cast("long").alias("line_no"), F.regexp_replace("raw", "\r+$", "").alias("line")
    )


def read_record_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``line, record, unreadable`` for every JSON line that is not blank.

    ``record`` has the columns of ``schema``, null where the line leaves them
    out.  ``unreadable`` marks lines that are no JSON object or hold a value
    of another type.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    columns = StructType([*schema.fields, StructField("_unreadable", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable", "timestampFormat": RECORD_TIMES}
    parsed = lines.select(F.col("value").alias("line"), F.from_json("value", columns, options).alias("record"))
    return parsed.withColumn("unreadable", F.col("record").isNull() | F.col("record._unreadable").isNotNull())
