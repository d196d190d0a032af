"""Session helpers: time zone, checkpoint folder and a local session for tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so epoch arithmetic and window bounds are stable."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Returns None when the session has none; callers then require an explicit
    location instead of inventing a machine-local one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share for intermediate data.

    It is the one named in ``spark.checkpoint.dir``.  A local session that names none gets a temporary
    folder of its own; on a cluster, where no machine's own disk would do, the setting is required.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tideline-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Operators that read their input in several branches (a per-row pass and
    a summary of it, for example) then share one computation of it, instead
    of each branch re-running the scan, parse and shuffles upstream.  With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` on, Spark removes the
    files once nothing refers to them any more.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_location(spark: SparkSession, name: str, explicit: str | None = None) -> str:
    """Checkpoint folder for a streaming query: the explicit path, else one under the cluster's folder."""
    if explicit:
        return explicit
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(
            "no checkpoint location: pass one, or set spark.checkpoint.dir to a shared folder"
        )
    return os.path.join(root, "streams", name)


def use_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Keep streaming state in RocksDB (off-heap, incremental checkpoints) instead of the JVM heap.

    Set it before a query's first run: a checkpoint remembers its provider.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def local_session(app: str = "tideline", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off (for tests and examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TIDELINE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark
