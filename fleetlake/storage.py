"""Output folders and file-system listing.

Jobs that write (layouts, snapshots, stream sinks, checkpoints) put their
output under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can reach it and a lost executor loses nothing. When that
setting is absent and Spark runs in local mode, a private scratch folder is
created and registered as the checkpoint directory; on a cluster the setting
is required.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job output and checkpoints.

    ``spark.checkpoint.dir`` when the session names it, else the checkpoint
    directory already set on the context. In local mode with neither, a
    scratch folder is made and set as the context's checkpoint directory (the
    setting itself cannot change at run time).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors "
                "(for example on HDFS or an object store)"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{shared_root(spark)}/fleetlake/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


_intermediate: list[str] = []


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps read the stored rows instead of computing them again, also
    after an executor is lost. The folder goes when the program ends.
    """
    path = new_run_dir(df.sparkSession, job)
    if not _intermediate:
        atexit.register(_remove_intermediate)
    _intermediate.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove_intermediate() -> None:
    """Delete the folders that :func:`stored` made in this program, if its session is still there."""
    spark = SparkSession.getActiveSession()
    while _intermediate and spark is not None:
        fs, hpath, _ = _fs(spark, _intermediate.pop())
        fs.delete(hpath, True)
