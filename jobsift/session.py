"""Where jobs keep the files they write: the cluster's shared checkpoint folder.

A job that writes intermediate tables, snapshots or streaming checkpoints
puts them under ``spark.checkpoint.dir``, the folder that every executor can
reach.  The setting is read from the session.  Only a local-mode session
without that setting (a laptop or a test) gets a private folder made for it;
a cluster session without it is an error, because a machine-local folder
would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="jobsift-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/jobsift/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def ship_package_code() -> None:
    """Send this package's Python functions to executors by value.

    Functions that run on Python workers (batch inference, generators) are
    then pickled whole, so executors need not have the package installed.
    """
    import jobsift
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(jobsift)


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked of the Hadoop file system Spark uses.

    Returns None when the session offers no file-system access (a remote
    session); callers then fall back to reading and handling a missing path.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(path)
        return bool(target.getFileSystem(conf).exists(target))
    except Exception:  # no JVM gateway (remote session)
        return None
