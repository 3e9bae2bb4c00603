"""Where jobs write: fresh folders under the cluster's shared checkpoint folder.

Jobs never write over an input.  Every output goes to a new folder under the
folder named by ``spark.checkpoint.dir`` (shared storage on a cluster).  Only
in local mode, when that setting is absent, a private temporary folder is
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir() adds a per-application sub-folder.
            return current.rsplit("/", 1)[0]
        if not (sc.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="encore-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A folder path that no earlier run has used."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it
    back: later plans start from the stored rows, which cuts the lineage and
    survives the loss of executors."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
