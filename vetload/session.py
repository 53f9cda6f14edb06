"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from runtime sizes,
# splits skewed join partitions (a key holding a large share of the rows, such as the
# walk-in client, is cut into several tasks, even when that costs an extra shuffle) and
# coalesces small shuffle partitions; the session zone is UTC so that zone-free
# timestamps are never shifted. On a cluster, set spark.sql.shuffle.partitions high (for
# example, a few thousand for terabytes of lines) and let adaptive execution coalesce;
# on a busy shared cluster also set
# spark.sql.adaptive.coalescePartitions.parallelismFirst=false, so that small shuffles
# become a few partitions of the advisory size instead of many tiny tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vetload",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and reports.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset in a local
    session, a fresh temporary folder is made and registered as the checkpoint folder;
    on a cluster an unset folder is an error, since a machine-local folder is not shared
    by the executors.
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
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster "
                           "(for example on HDFS or an object store)")
    local = tempfile.mkdtemp(prefix="vetload-")
    sc.setCheckpointDir(local)
    return local
