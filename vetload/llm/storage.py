"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from vetload.session import work_dir


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Save a result as Parquet in the shared folder and return the saved rows.

    Cuts the lineage: a lost executor re-reads the file instead of repeating the work.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Hand a small file to all executors, present and later ones; returns its name.

    Tasks find the local copy with ``SparkFiles.get(name)``.
    """
    name = f"{name}-{hashlib.sha256(content).hexdigest()[:16]}"
    sc = spark.sparkContext
    path_of = sc._jvm.org.apache.hadoop.fs.Path
    path = path_of(f"{work_dir(spark)}/files/{name}")  # one place for one content: Spark refuses a second one
    files = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not files.exists(path):
        part = path_of(f"{work_dir(spark)}/files/{uuid.uuid4().hex}")
        out = files.create(part)
        out.write(content)
        out.close()
        files.rename(part, path)
    sc.addFile(path.toString())
    return name
