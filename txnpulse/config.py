"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every compact time in the feeds (yyyyMMddHHmm, yyyyMMdd, ...) is a UTC
# wall-clock time, so the jobs parse and format in UTC.
JOB_TIME_ZONE = "UTC"

# Dimensions above this many rows, or this many bytes once cached, are joined
# with a shuffle instead of being broadcast to every task.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000
DEFAULT_BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which all bucket labels assume."""
    if spark.conf.get("spark.sql.session.timeZone", None) != JOB_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", JOB_TIME_ZONE)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints, ledgers and written tables.

    It is ``spark.checkpoint.dir`` when the cluster names one: a shared,
    fault-tolerant folder every executor can reach.  Only a local-mode
    session without that setting gets a fresh folder under the system
    temporary directory, which then becomes its checkpoint folder.
    """
    context = spark.sparkContext
    jdir = context._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="txnpulse-")
    if not jdir.isDefined():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names one file, on the file system that Spark uses for it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    return found is not None and len(found) == 1 and bool(found[0].isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Callers pass only folders that they wrote themselves in the same run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def cached_size_in_bytes(df: DataFrame) -> int:
    """Size Spark reports for a DataFrame's plan; exact for a materialized cache."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def committed_runs(spark: SparkSession, folder: str) -> list[str]:
    """Folders ``<folder>/run=*`` whose write committed (holding ``_SUCCESS``),
    sorted by name, found with one glob rather than one call per folder."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/run=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(f"{folder.rstrip('/')}/{st.getPath().getParent().getName()}" for st in found)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
                       max_bytes: int = DEFAULT_BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its size.

    The dimension is cached and counted once, which also gives its exact
    in-memory size; the broadcast then reads the cache.  A dimension over
    either limit is returned unmarked, so Spark plans a shuffle join and AQE
    can still split skewed partitions.
    """
    cached = df.cache()
    if cached.count() <= max_rows and cached_size_in_bytes(cached) <= max_bytes:
        return F.broadcast(cached)
    return cached
