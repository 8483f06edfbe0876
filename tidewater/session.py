"""Session-level helpers: the shared work folder and utility settings."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job-owned tables.

    Uses the cluster's ``spark.checkpoint.dir`` when set.  Only when it is
    unset (a local session) a fresh temporary folder is created and
    registered as the checkpoint folder for the rest of the session.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all nodes share")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    actual = spark.sparkContext.getCheckpointDir() or root
    return actual.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run."""
    root = work_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def free_shuffle_files(spark: SparkSession) -> None:
    """Have the executors delete the shuffle files of steps whose result is written.

    Spark does so once the driver's garbage collector finds that nothing refers to a shuffle, which may take
    half an hour; a job of many large steps would keep all of them on disk until then.
    """
    gc.collect()  # lets go of the JVM objects behind Python ones
    spark.sparkContext._jvm.System.gc()
