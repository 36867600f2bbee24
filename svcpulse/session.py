"""Where jobs keep their outputs and state.

Jobs that write (ingest, refresh, backfill, streams) put their output under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private folder of its own; a cluster session without it is an error, because
a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint root of the session, creating a local one if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="svcpulse-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), "svcpulse", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def utc_now() -> datetime:
    """The run's clock as a naive UTC wall-clock value (microsecond precision)."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
