"""Session settings and shared folders for jobs.

Jobs receive the caller's SparkSession.  They pin the SQL time zone to UTC,
because every day, week and rendered timestamp in this package is a UTC one,
and they keep checkpoints and materialized tables under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialized tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, one fresh folder per application is created
    and used, because a local folder is shared by every task of a local
    session.  On a cluster an unset setting is an error: a machine-local
    folder would be invisible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs")
    root = tempfile.mkdtemp(prefix="chatdigest-")
    try:
        spark.conf.set(CHECKPOINT_CONF, root)
    except Exception:  # some sessions refuse changes to core settings at run time
        pass
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    _LOCAL_ROOTS[app] = root
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder that no earlier run used, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, path: str):
    """Write ``df`` to Parquet at ``path`` and return a DataFrame reading it.

    Cuts the lineage of long plans, keeps side-effecting stages (model calls,
    exports) from running twice, and survives executor loss because the result
    lives on shared storage rather than in executor memory.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
