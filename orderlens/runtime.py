"""Where jobs keep their checkpoints, state versions and scratch tables.

Jobs that write (streams, incremental loads, quarantines) put their folders
under the shared checkpoint directory the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, which is then registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory (see module doc).

    Also makes sure the SparkContext checkpoints there, so
    ``DataFrame.checkpoint`` works when the folder was only named in the
    session configuration.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write state")
        root = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    root = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/orderlens/{name}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made by :func:`work_folder` in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
