"""Streams: results equal the batch jobs whatever the batches, order or restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from helpers import bag
from vetload.plans.extracts import sales_extract
from vetload.plans.prepare import prepare_sales
from vetload.plans.reports import class_reports
from vetload.sources.tables import SALES_TABLES, read_table, read_tables
from vetload.streaming.incremental import read_incremental_snapshot, start_incremental_snapshot
from vetload.streaming.workload_stream import read_latest_totals, start_workload_stream, write_totals

AS_OF = dt.datetime(2027, 1, 1)


def split_table(src_dir, dst_dir, name, parts, shuffle_rows=False):
    """Write a table as several files named <name>_<k>.parquet (arrival order reversed
    when shuffle_rows, so late rows come first)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    if shuffle_rows:
        table = table.take(list(reversed(range(n))))
    step = (n + parts - 1) // parts
    paths = []
    for k in range(parts):
        path = os.path.join(dst_dir, f"{name}_{k}.parquet")
        paths.append(path)
        pq.write_table(table.slice(k * step, step), path)
    return paths


def link_tables(src_dir, dst_dir, names):
    for t in names:
        os.symlink(os.path.join(src_dir, f"{t}.parquet"), os.path.join(dst_dir, f"{t}.parquet"))


def test_incremental_snapshot_with_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "tables")
    os.makedirs(src)
    link_tables(small_dir, src, [t for t in SALES_TABLES if t != "doc_line"])
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    parts = split_table(small_dir, staged, "doc_line", 4, shuffle_rows=True)
    snap, ckpt = os.path.join(scratch, "snap"), os.path.join(scratch, "ckpt")
    for batch in (parts[:2], parts[2:]):
        for p in batch:
            os.rename(p, os.path.join(src, os.path.basename(p)))
        q = start_incremental_snapshot(spark, src, snap, ckpt, as_of=AS_OF, max_files_per_trigger=1)
        q.awaitTermination()
    got = read_incremental_snapshot(spark, snap)
    want = sales_extract(read_tables(spark, small_dir), as_of=AS_OF)
    assert got.count() == want.count()
    assert bag(got.collect()) == bag(want.collect())
    # a rerun with nothing new changes nothing
    q = start_incremental_snapshot(spark, src, snap, ckpt, as_of=AS_OF)
    q.awaitTermination()
    assert read_incremental_snapshot(spark, snap).count() == want.count()


def test_streaming_report_with_restart_and_late_rows(spark, small_dir, scratch):
    src = os.path.join(scratch, "tables")
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    parts = split_table(small_dir, staged, "invoice_snapshot", 3, shuffle_rows=True)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for batch in (parts[:1], parts[1:]):
        for p in batch:
            os.rename(p, os.path.join(src, os.path.basename(p)))
        q = start_workload_stream(spark, src, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    got = read_latest_totals(spark, out)
    want = class_reports(prepare_sales(read_table(spark, small_dir, "invoice_snapshot")))
    assert bag(got.collect()) == bag(want.collect())


def test_saving_totals_keeps_a_task_for_each_state_partition(spark, scratch):
    task = F.udf(lambda: TaskContext.get().taskAttemptId(), "long").asNondeterministic()
    totals = spark.range(0, 40, 1, 20).selectExpr(
        "'Imagem' Classificacao", "string(id) Centro", "2024 Ano", "1 Mes", "cast(0 as decimal(14,2)) Total_Horas")
    write_totals(scratch)(totals.withColumn("Contagem", task()), 3)
    saved = read_latest_totals(spark, scratch).collect()
    assert sorted(int(r.Centro) for r in saved) == list(range(40))
    assert len({r.Contagem for r in saved}) == 20


def as_folder(spark, src_dir, dst_dir, name):
    """Write a table the way Spark does: a folder of part files."""
    spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).repartition(3).write.parquet(
        os.path.join(dst_dir, f"{name}.parquet"))


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    link_tables(small_dir, scratch, [t for t in SALES_TABLES if t != "doc_line"])
    for name in ("doc_line", "invoice_snapshot"):
        as_folder(spark, small_dir, scratch, name)
    snap, totals = os.path.join(scratch, "snap"), os.path.join(scratch, "totals")
    start_incremental_snapshot(spark, scratch, snap, snap + "_ckpt", as_of=AS_OF).awaitTermination()
    want = sales_extract(read_tables(spark, small_dir), as_of=AS_OF)
    assert bag(read_incremental_snapshot(spark, snap).collect()) == bag(want.collect())
    start_workload_stream(spark, scratch, totals, totals + "_ckpt").awaitTermination()
    want = class_reports(prepare_sales(read_table(spark, small_dir, "invoice_snapshot")))
    assert bag(read_latest_totals(spark, totals).collect()) == bag(want.collect())


def test_documents_may_arrive_after_the_start(spark, small_dir, scratch):
    src = os.path.join(scratch, "tables")
    os.makedirs(src)
    link_tables(small_dir, src, [t for t in SALES_TABLES if t not in ("doc_line", "doc_header")])
    headers = pq.read_table(os.path.join(small_dir, "doc_header.parquet"))
    lines = pq.read_table(os.path.join(small_dir, "doc_line.parquet"))
    header_file = os.path.join(src, "doc_header.parquet")
    pq.write_table(headers.slice(0, 0), header_file)
    pq.write_table(lines.slice(0, 0), os.path.join(src, "doc_line_0.parquet"))
    snap = os.path.join(scratch, "snap")
    query = start_incremental_snapshot(spark, src, snap, snap + "_ckpt", as_of=AS_OF, available_now=False,
                                       processing_time="1 second")
    try:
        query.processAllAvailable()
        assert read_incremental_snapshot(spark, snap).count() == 0
        pq.write_table(headers, header_file)
        pq.write_table(lines, os.path.join(scratch, "arriving"))
        os.rename(os.path.join(scratch, "arriving"), os.path.join(src, "doc_line_1.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    want = sales_extract(read_tables(spark, small_dir), as_of=AS_OF)
    assert bag(read_incremental_snapshot(spark, snap).collect()) == bag(want.collect())


def test_lines_wait_for_their_documents(spark, small_dir, scratch):
    src, staged = os.path.join(scratch, "tables"), os.path.join(scratch, "staged")
    os.makedirs(src + "/doc_header.parquet")
    os.makedirs(staged)
    link_tables(small_dir, src, [t for t in SALES_TABLES if t not in ("doc_line", "doc_header")])
    headers = split_table(small_dir, staged, "doc_header", 3)
    lines = split_table(small_dir, staged, "doc_line", 3)
    snap = os.path.join(scratch, "snap")

    def arrive(path, folder=""):
        os.rename(path, os.path.join(src, folder, os.path.basename(path)))
        start_incremental_snapshot(spark, src, snap, snap + "_ckpt", as_of=AS_OF).awaitTermination()
        return read_incremental_snapshot(spark, snap).count()

    os.rename(lines[0], os.path.join(src, os.path.basename(lines[0])))
    taken = [arrive(headers[2], "doc_header.parquet"), arrive(lines[1]), arrive(lines[2]),
             arrive(headers[0], "doc_header.parquet"), arrive(headers[1], "doc_header.parquet")]
    want = sales_extract(read_tables(spark, small_dir), as_of=AS_OF)
    assert taken[2] < taken[3] < taken[4] == want.count()  # documents alone bring rows in
    assert bag(read_incremental_snapshot(spark, snap).collect()) == bag(want.collect())
