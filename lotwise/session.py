"""Spark session helpers.

Jobs never hard-code cluster settings.  ``build_session`` is a convenience
for local runs and tests; on a cluster the caller supplies its own session.
``checkpoint_root`` reads the shared checkpoint folder the cluster names in
``spark.checkpoint.dir`` so that long lineages can be cut durably.
"""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast), Arrow for the
# few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "lotwise",
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the ledger jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session, whose one machine is the whole
    cluster, falls back to a fresh temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so an unset
    setting is an error there.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the whole cluster.
        root = tempfile.mkdtemp(prefix="lotwise-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that cut lineage"
        )
    return root


_own_folders: dict[str, str] = {}


def _make_until_exit(spark: SparkSession, folder: str) -> None:
    """Make ``folder``; it is removed when Python ends, or with the session's JVM if Python is cut short."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(at)
    files.deleteOnExit(at)

    def remove() -> None:
        with contextlib.suppress(Py4JError, OSError):  # the JVM has ended, and removed it
            files.delete(at, True)

    atexit.register(remove)


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh place for one table, in a folder of this session's own under the checkpoint root."""
    root = checkpoint_root(spark)
    if root not in _own_folders:
        folder = os.path.join(root, f"lotwise-{uuid.uuid4().hex}")
        _make_until_exit(spark, folder)
        _own_folders[root] = folder
    return os.path.join(_own_folders[root], f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read the columns they need instead of repeating the
    work, also after an executor is lost.
    """
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` between the rounds of an iterative operator.

    Plans then stay small, and a lost executor starts from the stored table
    rather than from the first round.  A checkpoint would not do: it hands on the
    optimizer's size estimate, which is a product for joins.  Over the rounds that
    becomes a number so long that planning takes minutes.
    """
    return stored(df, "round")
