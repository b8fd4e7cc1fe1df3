"""Session construction and the shared folders the jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "retention",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting protects joins against hot keys.  Timestamps are
    computed in UTC by every operator regardless of the session time zone, but
    UTC keeps displayed values consistent.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove checkpoint files of DataFrames that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming dedupe keeps one entry per customer; RocksDB holds such
        # state off the JVM heap and checkpoints it incrementally.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the session already checkpoints to, else the cluster's
    ``spark.checkpoint.dir``.  Where neither is set, a local session falls back
    to a folder inside the SQL warehouse; on a cluster that folder may lie on
    each machine's own disk, so the job stops with a message instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def input_version(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and modification times of all files under
    the paths: it changes whenever a table is rewritten."""
    digest = hashlib.sha256()
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at the path, in whichever store."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    if not exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, in whichever store it lies."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    checkpoint_root(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the
    checkpointed DataFrame: the data is computed once, later passes read it
    back, and lineage is cut so a lost executor does not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
