"""Session settings and shared folders.

Jobs that cut lineage or keep streaming progress need a folder every executor can reach. The
cluster names it in ``spark.checkpoint.dir``; jobs read it from the session. Only a local session
(as in tests) may leave it unset, and :func:`shared_root` then makes a private folder for it; on a
cluster an unset folder is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and job outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="gridcover-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Later stages then read a fixed result that survives lost executors, and the work behind
    ``df`` runs exactly once (an eager ``checkpoint()`` would compute it a second time to write it).
    """
    spark = df.sparkSession
    path = run_folder(spark, name) + "/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
