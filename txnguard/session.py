"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC.

    Export times are UTC text; parsing them in another session zone would
    shift every epoch value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and written intermediate tables live here, so they survive
    the loss of an executor. When the setting is absent in local mode a
    fresh temporary folder is used; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="txnguard-ckpt-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one written table."""
    return f"{checkpoint_root(spark)}/txnguard/{name}-{uuid.uuid4().hex[:12]}"


def source_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Size, number of files and time of the last change of a table's file or folder.

    Results kept for later jobs carry it, so that changed data is read anew.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    total = files.getContentSummary(where)
    return total.getLength(), total.getFileCount(), files.getFileStatus(where).getModificationTime()
