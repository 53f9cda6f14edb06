"""Snapshots, saved queries, exports and JDBC options."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import bag
from vetload.jobs import pipeline_jobs
from vetload.sources.jdbc import jdbc_options
from vetload.sources.saved_query import run_saved_query
from vetload.sources.snapshots import (
    SnapshotExistsError,
    latest_snapshot_path,
    read_latest_snapshot,
    read_snapshot,
    write_snapshot,
)
from vetload.sources.tables import read_table, read_tables


def test_snapshot_round_trip_names_and_codec(spark, small_dir, scratch):
    snap = read_table(spark, small_dir, "invoice_snapshot")
    t = dt.datetime(2024, 5, 6, 7, 8, 9)
    first = write_snapshot(snap, scratch, run_time=t)
    second = write_snapshot(snap, scratch, run_time=t)
    assert first.endswith("dados_vendas_20240506_070809")
    assert second.endswith("dados_vendas_20240506_070810")
    files = [f for f in os.listdir(first) if f.endswith(".parquet")]
    assert files and all(f.endswith(".snappy.parquet") for f in files)
    assert bag(read_snapshot(spark, first).collect()) == bag(snap.collect())
    with pytest.raises(SnapshotExistsError):
        write_snapshot(snap, scratch, name="dados_vendas_20240506_070809")


def test_empty_result_writes_no_snapshot(spark, small_dir, scratch):
    snap = read_table(spark, small_dir, "invoice_snapshot").limit(0)
    assert write_snapshot(snap, scratch) is None
    assert [d for d in os.listdir(scratch) if not d.startswith("_")] == []


def test_failed_write_leaves_nothing(spark, small_dir, scratch):
    snap = read_table(spark, small_dir, "invoice_snapshot")
    broken = snap.withColumn("Centro", F.when(F.col("IdCliente") > 0, F.raise_error(F.lit("made-up failure")))
                             .otherwise(F.col("Centro")))
    with pytest.raises(Exception):
        write_snapshot(broken, scratch, name="dados_vendas_broken")
    assert not os.path.exists(os.path.join(scratch, "dados_vendas_broken"))
    assert [d for d in os.listdir(scratch) if d.startswith("_staging")] == []


def test_latest_snapshot_by_modification_time(spark, small_dir, scratch):
    snap = read_table(spark, small_dir, "invoice_snapshot")
    write_snapshot(snap.limit(3), scratch, name="dados_vendas_20990101_000000")
    write_snapshot(snap, scratch, name="dados_vendas_20000101_000000")
    assert latest_snapshot_path(spark, scratch).endswith("dados_vendas_20000101_000000")
    assert latest_snapshot_path(spark, scratch, 2).endswith("dados_vendas_20990101_000000")
    assert read_latest_snapshot(spark, scratch).count() == snap.count()
    with pytest.raises(FileNotFoundError):
        latest_snapshot_path(spark, scratch, 3)


def test_nanosecond_snapshot(spark, scratch):
    path = os.path.join(scratch, "nanos.parquet")
    # made-up snapshot written with nanosecond timestamps, as pandas does
    table = pa.table({
        "Centro": ["BL", "RB"],
        "DataCriacao": pa.array([1_700_000_000_123_456_789, -1_000], type=pa.timestamp("ns")),
    })
    pq.write_table(table, path)
    rows = read_snapshot(spark, path).orderBy("Centro").collect()
    assert rows[0].DataCriacao == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    assert rows[1].DataCriacao == dt.datetime(1969, 12, 31, 23, 59, 59, 999999)


def test_saved_query_file(spark, small_dir, scratch):
    sql = os.path.join(scratch, "q.sql")
    with open(sql, "w", encoding="utf-8") as fh:
        fh.write("SELECT Sigla, count(*) AS n FROM company GROUP BY Sigla -- ção\n")
    out = run_saved_query(spark, read_tables(spark, small_dir, ["company"]), sql)
    assert out.count() == read_table(spark, small_dir, "company").select("Sigla").distinct().count()


def test_default_saved_query_is_the_extract(spark, small_dir):
    as_of = dt.datetime(2027, 1, 1)
    from vetload.plans.extracts import sales_extract
    tables = read_tables(spark, small_dir)
    saved = run_saved_query(spark, tables, args={"as_of": as_of})
    assert bag(saved.collect()) == bag(sales_extract(tables, as_of=as_of).collect())


def test_csv_and_parquet_exports_agree(spark, small_dir):
    parquet = pipeline_jobs.exported_matrices(spark, small_dir)
    csv = pipeline_jobs.exported_matrices_csv(spark, small_dir)

    def key(rows, strip):
        out = []
        for r in rows:
            name = r[0]
            if strip:
                name = name.split("_contagem_")[0] + "_Contagem" if "_contagem_" in name \
                    else name.split("_horas_")[0] + "_Horas"
            out.append((name, r[1], r[2], r[3]))
        return sorted(out)

    assert key(parquet.collect(), False) == key(csv.collect(), True)


def test_jdbc_options():
    opts = jdbc_options("jdbc:x://h/db", table="t", partition_column="id", lower_bound=1, upper_bound=100,
                        num_partitions=4, properties={"user": "u"})
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "4" and opts["fetchsize"] == "50000"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", query="select 1", partition_column="id", lower_bound=1, upper_bound=2,
                     num_partitions=2)
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db")
