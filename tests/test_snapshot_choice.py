"""Snapshots under any name, older snapshots, saved queries, and tables that lack a column."""

import os

import pytest

from vetload.functions.datetime import nanos_to_wall_clock, parse_timestamp_text
from vetload.operators.validate import InputError
from vetload.plans.reports import query_and_report, query_to_snapshot, workload_report
from vetload.sources.saved_query import run_saved_query
from vetload.sources.snapshots import read_latest_snapshot, write_snapshot
from vetload.sources.tables import read_table, read_tables


def test_named_and_older_snapshots(spark, small_dir, scratch):
    whole = read_table(spark, small_dir, "invoice_snapshot")
    root = os.path.join(scratch, "snapshots")
    write_snapshot(whole.limit(5), root)
    write_snapshot(whole, root, name="closing")
    os.utime(root + "/closing")
    for file in os.listdir(root + "/closing"):
        os.utime(f"{root}/closing/{file}", (4e9, 4e9))
    assert read_latest_snapshot(spark, root).count() == whole.count()
    assert read_latest_snapshot(spark, root, 2).count() == 5
    rows = workload_report(spark, snapshot_root=root, output_root=scratch, n=2).groupBy().sum("Contagem").first()[0]
    assert rows <= 5


def test_snapshot_from_a_saved_query(spark, small_dir, scratch):
    query = os.path.join(scratch, "own.sql")
    with open(query, "w", encoding="utf-8") as file:
        file.write("SELECT Id, Data FROM doc_header WHERE Data >= CAST(:start AS TIMESTAMP_NTZ)")
    tables = read_tables(spark, small_dir)
    saved = query_to_snapshot(tables, scratch + "/snapshots", query, {"start": "2024-01-01"})
    assert saved.count() == tables["doc_header"].filter("Data >= '2024-01-01'").count() > 0
    with pytest.raises(ValueError):
        run_saved_query(spark, tables, args={"as_of": "2024-02-30"})


def test_missing_column_is_named(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/invoice_snapshot.parquet").drop("Familia").write.parquet(f"{scratch}/invoice_snapshot.parquet")
    with pytest.raises(InputError, match="Familia"):
        read_table(spark, scratch, "invoice_snapshot")


def test_exact_microseconds_and_whole_text(spark):
    micros = [1_700_000_000_123_457 + 1_000_003 * i for i in range(2000)] + [-1, -1_000_001]
    df = spark.createDataFrame([(m, m * 1000 + 999) for m in micros], "micros long, nanos long")
    zero = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    got = df.select("micros", nanos_to_wall_clock("nanos").alias("t")).selectExpr(f"micros - timestampdiff(MICROSECOND, {zero}, t)")
    assert {r[0] for r in got.collect()} == {0}
    text = spark.createDataFrame([("2024-01-02 03:04:05\n",), ("2024-01-02 03:04:05",)], "t string")
    assert [r[0] is None for r in text.select(parse_timestamp_text("t")).collect()] == [True, False]


def test_report_from_an_own_query(spark, scratch):
    # made-up documents: two imaging lines within the dates, one on the day after them
    days = [("RB", "2024-01-05 00:00:00"), ("RB", "2024-01-31 00:00:00"), ("RB", "2024-02-01 00:00:00")]
    visits = spark.createDataFrame(days, "Centro string, Dia string").selectExpr("Centro", "CAST(Dia AS TIMESTAMP_NTZ) AS DataCriacao")
    tables = {"visits": visits}

    def saved(name, columns):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(f"SELECT Centro, DataCriacao, {columns} FROM visits WHERE DataCriacao "
                       "BETWEEN CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ)")
        return os.path.join(scratch, name)

    good, bad = saved("good.sql", "'Imagem' AS Secao, NULL AS Familia"), saved("bad.sql", "'Imagem' AS Secao")
    places = f"{scratch}/snapshots", f"{scratch}/reports"
    with pytest.raises(ValueError):
        query_and_report(tables, good, *places, start="2024-01-32")
    with pytest.raises(InputError, match="Familia"):
        query_and_report(tables, bad, *places)
    assert not os.path.exists(places[0])
    assert query_and_report(tables, good, *places, start="2025-01-01").count() == 0
    assert not os.listdir(places[0]) and not os.path.exists(places[1])
    rows = query_and_report(tables, good, *places, start="2024-01-01", end="2024-01-31", name="mine").collect()
    assert [(r.Classificacao, r.Centro, r.Periodo, r.Contagem) for r in rows] == [("Imagem", "RB", "2024-01", 2)]
    assert spark.read.parquet(f"{places[0]}/mine").count() == 2
    run = os.listdir(places[1])
    assert {"Imagem_Contagem", "Imagem_Horas"} <= set(os.listdir(f"{places[1]}/{run[0]}"))
