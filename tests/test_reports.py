"""Report rules and invariants."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import edge_tables
from vetload.operators.validate import InputError
from vetload.plans.extracts import sales_extract
from vetload.plans.prepare import prepare_sales
from vetload.plans.reports import class_reports, extract_and_report, overall_report, workload_report
from vetload.sources.exports import NameClashError
from vetload.sources.tables import read_table, read_tables

SNAP_SCHEMA = "Centro string, Secao string, Familia string, DataCriacao string"


def imaging_rows(spark):
    # made-up imaging lines: RB twice in January, BL in January and March, one without
    # a centre and one with an unreadable date
    return spark.createDataFrame([
        ("RB", "Imagem", "X", "2023-01-05 10:00:00"), ("RB", "Imagem", "X", "2023-01-20 10:00:00"),
        ("BL", "Imagem", "X", "2023-01-07 10:00:00"), ("BL", "Imagem", "X", "2023-03-07 10:00:00"),
        (None, "Imagem", "X", "2023-02-07 10:00:00"), ("BL", "Imagem", "X", "junk")], SNAP_SCHEMA)


def test_class_matrices(spark, scratch):
    long = workload_report(spark, snapshot=imaging_rows(spark), output_root=scratch,
                           run_time=dt.datetime(2024, 1, 1, 8, 0, 0))
    assert sorted((r.Centro, r.Periodo, r.Contagem, r.Total_Horas) for r in long.collect()) == [
        ("BL", "2023-01", 1, Decimal("0.67")), ("BL", "2023-03", 1, Decimal("0.67")),
        ("RB", "2023-01", 2, Decimal("1.00"))]
    run = os.path.join(scratch, "relatorio_por_classificacao_20240101_080000")
    counts = spark.read.parquet(os.path.join(run, "Imagem_Contagem"))
    hours = spark.read.parquet(os.path.join(run, "Imagem_Horas"))
    assert counts.columns == ["Centro", "2023-01", "2023-03"]
    assert [tuple(r) for r in counts.orderBy("Centro").collect()] == [("BL", 1, 1), ("RB", 2, 0)]
    assert [tuple(r) for r in hours.orderBy("Centro").collect()] == [
        ("BL", Decimal("0.67"), Decimal("0.67")), ("RB", Decimal("1.00"), Decimal("0.00"))]


def test_explicit_periods_fix_the_matrix_columns(spark, scratch):
    long = workload_report(spark, snapshot=imaging_rows(spark), output_root=scratch,
                           run_time=dt.datetime(2024, 1, 1, 8, 0, 0),
                           periods=["2023-02", "2023-01", "2023-02"])
    assert sorted(r.Periodo for r in long.collect()) == ["2023-01", "2023-01", "2023-03"]
    run = os.path.join(scratch, "relatorio_por_classificacao_20240101_080000")
    counts = spark.read.parquet(os.path.join(run, "Imagem_Contagem"))
    assert counts.columns == ["Centro", "2023-01", "2023-02"]
    assert [tuple(r) for r in counts.orderBy("Centro").collect()] == [("BL", 1, 0), ("RB", 2, 0)]
    with pytest.raises(ValueError, match="at least one period"):
        workload_report(spark, snapshot=imaging_rows(spark), output_root=scratch, periods=[])


def test_rejects_empty_or_missing_columns(spark, scratch):
    with pytest.raises(InputError, match="no rows"):
        workload_report(spark, snapshot=imaging_rows(spark).limit(0), output_root=scratch)
    with pytest.raises(InputError, match="Familia"):
        workload_report(spark, snapshot=imaging_rows(spark).drop("Familia"), output_root=scratch)


def test_name_clash_is_an_error(spark, scratch):
    rows = spark.createDataFrame([
        ("BL", "a", "b", "2023-01-05 10:00:00", "Cardiologia Geral A"),
        ("BL", "a", "b", "2023-01-05 10:00:00", "Cardiologia Geral B")], SNAP_SCHEMA + ", Classificacao string")
    with pytest.raises(NameClashError):
        workload_report(spark, snapshot=rows, output_root=scratch)


def test_classes_sum_to_overall_and_matrices_to_long(spark, small_dir, scratch):
    prepared = prepare_sales(sales_extract(read_tables(spark, small_dir)))
    by_class = class_reports(prepared).groupBy("Centro", "Ano", "Mes").agg(
        F.sum("Contagem").alias("c"), F.sum("Total_Horas").alias("h"))
    overall = overall_report(prepared).select("Centro", "Ano", "Mes", F.col("Contagem").alias("c"),
                                              F.col("Total_Horas").alias("h"))
    assert sorted(map(tuple, by_class.collect())) == sorted(map(tuple, overall.collect()))
    snap = read_table(spark, small_dir, "invoice_snapshot")
    long = workload_report(spark, snapshot=snap, output_root=scratch)
    total = long.agg(F.sum("Contagem"), F.sum("Total_Horas")).first()
    run = [d for d in os.listdir(scratch) if d.startswith("relatorio")][0]
    cells, hours = 0, Decimal(0)
    for name in os.listdir(os.path.join(scratch, run)):
        if name.startswith("_"):
            continue
        m = spark.read.parquet(os.path.join(scratch, run, name))
        s = sum(sum(r[1:]) for r in m.collect())
        if name.endswith("_Contagem"):
            cells += s
        else:
            hours += s
    assert cells == total[0] and hours == total[1]


def test_prepare_is_idempotent_and_partitioning_does_not_matter(spark, small_dir):
    snap = read_table(spark, small_dir, "invoice_snapshot")
    once = prepare_sales(snap)
    assert prepare_sales(once) is once
    a = sorted(map(tuple, class_reports(once).collect()))
    b = sorted(map(tuple, class_reports(prepare_sales(snap.repartition(7))).collect()))
    assert a == b


def test_prepare_keeps_existing_classes(spark):
    rows = imaging_rows(spark).withColumn("Classificacao", F.lit("Cardiologia"))
    out = prepare_sales(rows)
    assert {r.Classificacao for r in out.collect()} == {"Cardiologia"}
    assert {r.hora for r in out.collect()} == {Decimal("0.75")}


def test_empty_extract_writes_nothing(spark, scratch):
    snaps = os.path.join(scratch, "snaps")
    reports = os.path.join(scratch, "reports")
    out = extract_and_report(edge_tables(spark), snaps, reports, as_of=dt.datetime(2000, 1, 1))
    assert out.count() == 0
    assert not os.path.exists(snaps) or not [d for d in os.listdir(snaps) if not d.startswith("_")]
    assert not os.path.exists(reports)


def test_extract_and_report_equals_direct_report(spark, small_dir, scratch):
    tables = read_tables(spark, small_dir)
    as_of = dt.datetime(2027, 1, 1)
    direct = sorted(map(tuple, class_reports(prepare_sales(sales_extract(tables, as_of=as_of))).collect()))
    via = extract_and_report(tables, os.path.join(scratch, "s"), os.path.join(scratch, "r"), as_of=as_of)
    assert sorted(map(tuple, via.collect())) == direct
    assert len([d for d in os.listdir(os.path.join(scratch, "s")) if d.startswith("dados_vendas_")]) == 1


def test_end_to_end_with_fixed_periods(spark, small_dir, scratch):
    tables = read_tables(spark, small_dir)
    reports = os.path.join(scratch, "r")
    extract_and_report(tables, os.path.join(scratch, "s"), reports, as_of=dt.datetime(2027, 1, 1),
                       periods=["2024-06", "2023-01"])
    run = os.path.join(reports, os.listdir(reports)[0])
    matrices = [name for name in os.listdir(run) if not name.startswith("_")]
    assert matrices
    for name in matrices:
        assert spark.read.parquet(os.path.join(run, name)).columns == ["Centro", "2023-01", "2024-06"]
