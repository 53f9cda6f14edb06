"""Parquet snapshots of the sales fact.

A snapshot is a Snappy Parquet folder named ``dados_vendas_<YYYYmmdd_HHMMSS>`` (or a
given name) under a snapshot root. Writes are all-or-nothing: data lands in a hidden
staging folder (``_staging-...``, which Spark's readers skip) and is renamed into
place only after the write succeeded and produced rows. An earlier snapshot is never
replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vetload.functions.datetime import nanos_to_wall_clock

SNAPSHOT_PREFIX = "dados_vendas_"
TIMESTAMP_COLUMNS = ("DataCriacao", "DataExecucao")


class SnapshotExistsError(FileExistsError):
    """A snapshot with this name is already saved."""


def snapshot_name(run_time: dt.datetime | None = None) -> str:
    """``dados_vendas_<YYYYmmdd_HHMMSS>`` for the run time (now by default)."""
    return SNAPSHOT_PREFIX + (run_time or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    if fs.exists(q):
        raise SnapshotExistsError(dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p, q):
        raise OSError(f"could not move snapshot into place: {dst}")


def write_snapshot(df: DataFrame, root: str, name: str | None = None,
                   run_time: dt.datetime | None = None, skip_empty: bool = True,
                   partition_by: list[str] | None = None) -> str | None:
    """Save ``df`` as a Snappy Parquet snapshot under ``root``; return its path.

    The name is ``name`` or ``dados_vendas_<YYYYmmdd_HHMMSS>`` from ``run_time``. With
    ``skip_empty`` an empty result writes nothing and returns ``None``. A failed write
    leaves no snapshot behind; an existing snapshot of the same name is an error.
    """
    root = root.rstrip("/")
    if name is None:
        # A timestamped name is moved on by whole seconds until it is free, so a rerun
        # within the same second still writes a new snapshot.
        moment = run_time or dt.datetime.now()
        while path_exists(df.sparkSession, f"{root}/{snapshot_name(moment)}"):
            moment += dt.timedelta(seconds=1)
        name = snapshot_name(moment)
    final = f"{root}/{name}"
    if path_exists(df.sparkSession, final):
        raise SnapshotExistsError(final)
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    spark = df.sparkSession
    try:
        writer = df.write.mode("errorifexists").option("compression", "snappy")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        if skip_empty and spark.read.parquet(staging).isEmpty():
            _remove_own(spark, staging)
            return None
        _rename(spark, staging, final)
    except BaseException:
        _remove_own(spark, staging)
        raise
    return final


def read_snapshot(spark: SparkSession, path: str,
                  nanos_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Load a snapshot. Timestamps stored with nanosecond precision are supported.

    Spark cannot read nanosecond Parquet timestamps directly. When the plain read
    refuses them, the session is set to read nanoseconds as integers. On every read,
    timestamp columns (``nanos_columns``, by default ``DataCriacao`` and ``DataExecucao``)
    that come as integers become microsecond wall-clock timestamps.
    """
    try:
        df = spark.read.parquet(path)
        df.schema  # forces schema resolution
    except Exception as exc:  # the refusal names the Parquet type
        if "TIMESTAMP(NANOS" not in str(exc):
            raise
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        df = spark.read.parquet(path)
    wanted = nanos_columns if nanos_columns is not None else TIMESTAMP_COLUMNS
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        nanos_to_wall_clock(F.col(c)).alias(c) if c in wanted and isinstance(types[c], LongType) else F.col(c)
        for c in df.columns])


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Saved snapshots under ``root``: ``snapshot, path, modified`` (newest file time),
    newest first. Whatever lies directly under ``root`` is a snapshot, under any name;
    names starting with ``_`` or ``.`` are unfinished. Only file metadata is read."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(root)
    root = folder.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(folder).toString().rstrip("/")
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet")
             .load(root)
             .select("path", "modificationTime"))
    name = F.substring_index(F.expr(f"substring(path, {len(root) + 2})"), "/", 1)
    return (files.withColumn("snapshot", name)
            .where(~F.col("snapshot").rlike("^[_.]"))
            .groupBy("snapshot")
            .agg(F.max("modificationTime").alias("modified"))
            .select("snapshot", F.concat(F.lit(f"{root}/"), "snapshot").alias("path"), "modified")
            .orderBy(F.desc("modified"), F.desc("snapshot")))


def latest_snapshot_path(spark: SparkSession, root: str, n: int = 1) -> str:
    """Path of the n-th newest snapshot (1 = newest) by modification time."""
    if n < 1:
        raise ValueError("snapshots are counted from 1, the newest")
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no snapshot folder {root}")
    rows = list_snapshots(spark, root).limit(n).collect()
    if len(rows) < n:
        raise FileNotFoundError(f"fewer than {n} snapshot(s) under {root}")
    return rows[-1]["path"]


def read_latest_snapshot(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Load the n-th newest snapshot under ``root`` (the newest by default)."""
    return read_snapshot(spark, latest_snapshot_path(spark, root, n))
