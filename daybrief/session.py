"""Where jobs keep their stored tables and checkpoints.

Stored tables and streaming checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private temporary
folder, which is then also set as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybrief-"))
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/daybrief/{job}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute df once into the shared checkpoint folder and continue from the stored copy.

    Used where several branches of one plan read the same intermediate result: without it each
    branch would recompute it, because column pruning gives the branches different plans that
    cannot share a shuffle. The copy keeps df's partitioning, so key-based work downstream needs
    no new shuffle, and it survives the loss of executors. df is cached while it is written so
    it is computed only once.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
