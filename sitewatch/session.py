"""Spark session helpers: session defaults, checkpoint and output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for.  Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions and turns a join
# into a broadcast only when the runtime size of a side is under the
# broadcast threshold, so no join below needs an unchecked broadcast hint.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Listing a few hundred partition folders is faster on the driver than
    # as a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

OUTPUT_DIR_CONF = "spark.sitewatch.outputDir"


def build_session(master: str | None = None, app_name: str = "sitewatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only when neither is set, as in a local test
    session, a fresh folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="sitewatch-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs called without an explicit output path write.

    ``spark.sitewatch.outputDir`` wins; otherwise a ``sitewatch-output``
    folder beside the checkpoint folder, which lives on shared storage on a
    cluster.
    """
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "sitewatch-output")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a writing job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for Python file access in tests."""
    return _strip_scheme(path)
