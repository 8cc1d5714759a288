"""Session settings and the shared working folder.

Jobs that store tables, streaming checkpoints or spooled files write them
under one shared folder: the checkpoint folder the cluster names in
``spark.checkpoint.dir`` (or the one set on the SparkContext).  On a cluster
that folder lives on shared storage, so a lost executor or a restarted driver
finds every file again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: day boundaries in UTC, adaptive
# execution (partition coalescing and skew-join splitting at run time), and
# streaming state kept in RocksDB on local disk instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratingflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or from the SparkContext.  There is no
    fallback to a machine-local folder: on a cluster such a folder would not
    survive the loss of the machine that wrote it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate files that the calling job has just made with ``fresh_path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
