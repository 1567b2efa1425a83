"""Session helpers: a sensible default session and a place for job outputs.

Jobs never invent storage locations of their own on a cluster.  Outputs that a
job must keep (dictionaries, kept tables, the keyed store, quarantine tables)
go under an explicit ``work_dir`` argument; when a caller gives none, the
session's shared checkpoint folder (``spark.checkpoint.dir``) is used.  Only
when that setting is absent too, as in a local test session, is a private
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "cartwright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so Spark can coalesce small shuffle partitions,
    split skewed join partitions and switch join strategies at run time.  The
    session time zone is UTC because every timestamp in the data is UTC wall time.
    The number of shuffle partitions stays the cluster's own unless it is given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    A cluster names its shared folder in ``spark.checkpoint.dir``; it is read
    from the session and used as is.  Only a local session without one gets a
    private folder; on a cluster that would scatter files over the executors' disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cartwright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name for one run of one job, under the shared folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/cartwright-runs/{name}-{uuid.uuid4().hex[:12]}"
