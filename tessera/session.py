"""Session helpers: where jobs keep the tables and checkpoints they write.

Jobs that cut lineage (rank iteration, stored fact tables, stream checkpoints) write under the
shared folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at storage
every executor can reach; only a local-mode session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by jobs of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        # A folder set with SparkContext.setCheckpointDir serves the same purpose.
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tessera-")
    return _LOCAL_ROOTS[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work root for one run of one job (not created here)."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
