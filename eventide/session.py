"""Spark session settings and scratch folders shared by every job.

Jobs never create their own session: callers pass one in.  `build_session`
exists for command-line use and tests; on a cluster the session comes from
`spark-submit` and only the settings below that are unset get applied.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of event times, adaptive
# execution for shuffle sizing and skewed joins, and RocksDB for streaming
# state so that large keyed state spills to disk instead of the JVM heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "eventide",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh private
    folder; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="eventide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/eventide/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs, writers).

    On a cluster the package is normally installed on every node; when it is
    not, a zip of it is added with `addPyFile`, once per application.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    # The archive is a build artifact of the driver process; `addPyFile`
    # copies it to every executor, so no executor reads the driver's disk.
    archive = os.path.join(tempfile.mkdtemp(prefix="eventide-pkg-"), "eventide.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
