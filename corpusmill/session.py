"""Where jobs put the files they write.

Jobs that publish output (splits, shards, statistics, streaming checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage that every executor can reach.  A fresh sub-folder is taken
for every run, so runs never overwrite one another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a
    private folder is created and registered as the checkpoint folder.  On a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="corpusmill-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write output")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used before a result is read by several jobs: later jobs read the table
    instead of recomputing the shuffles behind ``df``, the lineage is cut, and the
    files outlive any executor.  Unlike an RDD checkpoint, the rows are computed
    once (a reliable RDD checkpoint runs its input a second time to write it).
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
