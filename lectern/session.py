"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), UTC session time, no web
# UI, and streaming state kept in RocksDB (off the JVM heap), because the
# de-duplication state of the streaming jobs grows with the number of ids.
# Shuffle partitions are sized for the cluster by the caller.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "lectern",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``, or a checkpoint folder
    already set on the context).  Only a local-mode session without one gets
    a fresh private folder; on a cluster the setting is required, because a
    machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lectern-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names; a failed lookup is an error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lectern/{job}/{uuid.uuid4().hex}"


def size_shuffle_partitions(
    spark: SparkSession, root: str, target_bytes: int = 256 * 1024 * 1024, expansion: float = 3.0
) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the dataset folder and return it.

    Compressed Parquet grows when decoded and shuffled, so the folder size is
    scaled by ``expansion`` and divided into ``target_bytes`` pieces.  The
    count never drops below the cluster's default parallelism, so every core
    has work; adaptive execution then coalesces partitions that turn out
    small.  Only file-system metadata is read, not the data.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path).getLength()
    partitions = max(spark.sparkContext.defaultParallelism, -(-int(size * expansion) // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return partitions
