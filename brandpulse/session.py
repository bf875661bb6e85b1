"""Session settings and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that post times and window bounds are the same on every
# machine, adaptive execution for skewed hashtags, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.forceDeleteTempCheckpointLocation": "false",
}


def build_session(
    app_name: str = "brandpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above, plus any given ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder that iterative jobs checkpoint to and that job outputs go under.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without that setting
    gets a fresh folder of its own; a cluster session without it is an error, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brandpulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, the session's queries remove their shuffle files when they end.

    Otherwise these stay until the driver collects its garbage, and a job of many steps fills the
    disks with files that nothing reads again.  A DataFrame that is run twice is shuffled anew.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that size partitions for an input of ``input_bytes``.

    File splits and the adaptive target are ``partition_bytes`` each, and the initial shuffle
    width is the input divided by that, so that a full shuffle of the input still gives
    partitions that fit an executor's memory; adaptive execution then merges small ones and
    splits skewed ones.  At 100 TB and 256 MB this is about 400,000 partitions.
    """
    width = max(200, input_bytes // partition_bytes + 1)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match ``pattern`` on the storage the session reads from."""
    file_system, hadoop_path = _file_system(spark, pattern)
    return [status.getPath().toString() for status in file_system.globStatus(hadoop_path) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they have written themselves."""
    file_system, hadoop_path = _file_system(spark, path)
    file_system.delete(hadoop_path, True)
