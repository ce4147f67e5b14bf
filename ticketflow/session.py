"""Where jobs keep their working state.

Streaming checkpoints, sink folders and materialised intermediates must live in
storage every executor can reach. The cluster names that place in
``spark.checkpoint.dir``; jobs read it from the session. Only a local-mode
session without the setting gets a private folder of its own, for tests and
laptops.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    On a local-mode session without the setting, a new private folder is
    created and registered as the checkpoint folder. Any other session without
    it is a configuration error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        # A remote (Spark Connect) session: only the configuration is visible.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="ticketflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"
