"""Where jobs put the tables they write.

Written tables (landed inputs, panel files, saved models, stream state) go under
the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor can read them and a lost executor loses nothing. Only a local-mode
session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        key = id(spark.sparkContext)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="skillpanel-")
        root = _LOCAL_FALLBACK[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's written tables, below the shared root."""
    return "/".join([shared_root(spark), "skillpanel", *parts])


def written(df: DataFrame) -> DataFrame:
    """The table's rows, written once below the shared root: a lost executor redoes none of the steps before."""
    shared_root(df.sparkSession)
    return df.checkpoint()
