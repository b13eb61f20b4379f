"""The shared folder where jobs keep what they write between steps.

The folder is the session's ``spark.checkpoint.dir``, which on a cluster names
shared storage every executor can reach.  Only when the session has none is a
folder under the catalog warehouse taken (and registered as the checkpoint
folder), never a machine-local temporary folder.  Each run writes below its
own fresh sub-folder, so runs never collide and nothing has to be deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the warehouse when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local = warehouse.startswith(("file:", "/"))
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse.rstrip('/')}/_rxlens_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/rxlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_time_now() -> dt.datetime:
    """The current UTC time to the second, used as a run time."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`run_folder` made earlier in the same run.

    Refuses any path outside the work root's own sub-folder, so nothing the
    caller passed in, a setting names, or the data points to can be removed.
    """
    own = f"{work_root(spark)}/rxlens/"
    if not path.startswith(own):
        raise ValueError(f"not a folder of this run: {path}")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
