"""Session settings and the shared folder for materialised tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
# On a large cluster set spark.sql.shuffle.partitions well above the number
# of cores (for example the shuffled bytes / 256 MB) and let adaptive
# execution coalesce small partitions towards the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "ringtrial",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Stored bytes of a table for which one more task sorts rows.
BYTES_PER_TASK = 4 << 20
# Spark gives a source whose size it can't tell a size near this.
UNKNOWN_BYTES = 1 << 60


def tasks_for(df: DataFrame) -> int:
    """How many tasks should share the rows of ``df``, so that a task's memory does not grow with the tables.

    At least ``spark.sql.shuffle.partitions``, and one for every
    ``BYTES_PER_TASK`` of the largest table that ``df`` is computed from.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    largest = max((size for size in sizes if size < UNKNOWN_BYTES), default=0)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-largest // BYTES_PER_TASK))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their materialised tables, stream checkpoints and quarantine
    output below it, so that lost executors never take state with them.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job state"
            )
        # In local mode every task runs on this machine, so a fresh local
        # folder is shared by all of them.
        location = tempfile.mkdtemp(prefix="ringtrial-")
        spark.sparkContext.setCheckpointDir(location)
        location = spark.sparkContext.getCheckpointDir() or location
    return location.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/ringtrial/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared folder and read back, so that later plans start from its files."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_folder`` created in this run, once its contents are no longer needed.

    Only paths below the shared folder's own ``ringtrial`` area are removed,
    never a path that came from an argument or the data.
    """
    root = f"{shared_folder(spark)}/ringtrial/"
    if not path.startswith(root) or len(path) <= len(root):
        raise ValueError(f"not a run folder: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
