"""Session settings and the shared work folder.

``work_dir`` is where jobs write their tables and streaming checkpoints.  It
lives under the folder the cluster names in ``spark.checkpoint.dir`` (a
shared file system on a cluster).  Only a local session without that setting
gets a fresh temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing locally."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a "
                "shared folder on the cluster"
            )
        root = tempfile.mkdtemp(prefix="tillroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root for tables written by jobs.

    With ``fresh=True`` the folder gets a unique run suffix, so concurrent or
    repeated runs never share state unless the caller passes the same path.
    """
    base = os.path.join(checkpoint_root(spark), "tillroll", *parts)
    if fresh:
        base = os.path.join(base, uuid.uuid4().hex)
    return base


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    switches joins to broadcast when a side turns out small at run time and
    splits skewed join partitions.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillroll")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
