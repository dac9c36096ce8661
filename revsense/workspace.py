"""Where jobs keep what they write: models, tables, checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it after a loss. Only a
local session without that setting gets a private temporary folder, which
is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), "revsense", f"{kind}-{uuid.uuid4().hex[:12]}")


def stable_folder(spark: SparkSession, kind: str, *parts: str) -> str:
    """A folder that several runs share (a model, a long-lived table)."""
    return os.path.join(work_root(spark), "revsense", kind, *parts)


def stage_table(df: DataFrame, kind: str = "staged") -> DataFrame:
    """Write ``df`` once as Parquet under the work root and return the stored copy.

    Used where a plan reads the same expensive input more than once: the
    input is computed once, the lineage is cut (a lost executor re-reads
    the files instead of recomputing), and each later pass reads only the
    columns it needs.
    """
    folder = new_folder(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
