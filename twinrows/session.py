"""Session-level helpers: the shared checkpoint folder and reliable checkpoints.

Some steps need a materialized intermediate whose contents must not change when
Spark recomputes it after losing an executor: range-partitioned sorts (their
bounds are sampled), iterative graph and matching rounds (their lineage grows
each round) and dense ids. Those steps use ``DataFrame.checkpoint()``, which
writes to the folder named by ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage; it is read from the session and only filled in with a
fresh local folder when Spark runs in local mode and nothing is set.

:func:`stored` does the same with Parquet files, so later reads take only the
columns they need; it suits tables that several later steps read in part.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="twinrows-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage before running this job")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint folder, for job outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from the files."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
