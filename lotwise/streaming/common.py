"""Shared pieces of the streaming jobs: sources, idempotent sinks, runs.

Sinks are written with ``foreachBatch`` into one folder per micro-batch
(``batch=<id>``), overwritten if the batch is replayed after a failure, so
a restart from the checkpoint never posts a batch twice.  Readers of a
sink see the union of its batch folders.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.sources.schemas import TABLES
from lotwise.sources.tables import table_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever file system its URI names; false if it does not exist."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream with its fixed schema.

    A table stored as a folder is read as such; a single-file table is read
    from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def batch_path(sink: str, batch_id: int) -> str:
    """Where a sink keeps the rows of one micro-batch."""
    return os.path.join(sink, f"batch={batch_id}")


def kept_in(sink: str, batch_id: int, df: DataFrame) -> DataFrame:
    """Write what a micro-batch adds to ``sink`` and read it back, for outputs that other outputs are built from.

    A replayed batch replaces its own earlier attempt.
    """
    path = batch_path(sink, batch_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_writer(sinks: dict[str, str], build):
    """A ``foreachBatch`` function writing each output of ``build`` to its sink.

    ``build(batch_df, batch_id)`` returns a dict of DataFrames keyed like
    ``sinks``, without those it wrote itself with :func:`kept_in`; each is written to ``<sink>/batch=<id>`` with overwrite, so
    a replayed batch replaces its own earlier attempt.
    """

    def write(batch_df: DataFrame, batch_id: int) -> None:
        outputs = build(batch_df, batch_id)
        for key, df in outputs.items():
            df.write.mode("overwrite").parquet(batch_path(sinks[key], batch_id))

    return write


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written to a sink so far (empty when none)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or str(exc)) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
