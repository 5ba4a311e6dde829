"""Run-time helpers shared by the jobs: where to write.

Jobs that persist results or cut lineage write below the folder that the
cluster names in ``spark.checkpoint.dir``; that folder must be shared by all
executors (HDFS, object storage or a shared mount).  Only a local session may
fall back to a fresh temporary folder, which is then registered as its
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    Spark context).  When neither is set on a local session a new temporary
    folder is made and set as checkpoint folder; on a cluster an unset
    setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="factsheets-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def published_place(spark: SparkSession, job: str) -> str:
    """Where ``job`` publishes its result; the same folder in every run."""
    return f"{work_dir(spark)}/published/{job}"


def materialize(df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once to a new folder below the work folder and read it back.

    Later actions read the written rows instead of recomputing the plan,
    and the lineage is cut there, so a lost executor repeats no earlier
    stage.  Unlike ``checkpoint()``, the plan is evaluated only once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)

