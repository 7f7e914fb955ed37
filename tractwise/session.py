"""Session construction and the shared work folder.

Jobs that write tables (tier records, the feature table, streaming state) put
them under the folder named by ``spark.checkpoint.dir``, which on a cluster
must be shared storage.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of results no longer referenced are removed by the cleaner.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming upsert state is one row per key; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tractwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions.

    A cluster session must name shared storage in ``spark.checkpoint.dir``;
    a machine-local folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tractwise-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: a ``tables`` folder beside the checkpoints."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/tractwise-tables"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one run of a job that writes output."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several later steps read.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached blocks, so a lost executor costs no recomputation of the
    whole upstream plan.  The rows are persisted while the checkpoint is
    written: an eager checkpoint counts the rows and then writes them, and
    without the persisted copy the write would compute the plan a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side code can open a local folder."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "ensure_checkpoint_dir", "work_root", "new_run_dir",
           "materialize", "local_path", "path_exists"]
