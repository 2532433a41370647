"""Session helpers: where jobs keep their intermediate and output tables.

Jobs that cut lineage or write side tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session may fall back
to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context). When
    neither is set and the master is local, a new temporary folder is set;
    on a cluster an unset folder is an error, because machine-local folders
    are not shared between executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    name = "/".join(p.strip("/") for p in parts)
    return f"{checkpoint_root(spark)}/contrail/{name}/{uuid.uuid4().hex}"
