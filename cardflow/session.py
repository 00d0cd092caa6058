"""Where jobs keep the tables and checkpoints they write.

Everything a job stores goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session with no such setting gets a
fresh temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints, and make
    sure Spark's own checkpoints (``DataFrame.checkpoint``) go there too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cardflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
