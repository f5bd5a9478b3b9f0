"""Session helpers: scratch space for lineage cuts, job outputs and stream checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The session's setting wins. On a local master with no setting, a fresh temporary folder is
    registered, so tests and single-machine runs work. On a cluster the setting is required: a
    machine-local folder is not visible to other executors, and lost executors must be able to
    find what was written.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; ledgerloom keeps job state there"
            )
        root = tempfile.mkdtemp(prefix="ledgerloom-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A folder of its own under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def today_utc() -> str:
    """The current UTC date as ``YYYY-MM-DD``: the default load date of a run."""
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).date().isoformat()
