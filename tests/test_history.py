"""Importing text snapshots, merging newer ones in, and refreshing saved reports."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import bag
from vetload.plans.history import (
    CREATION_MONTH,
    RECOMPUTED,
    import_snapshot,
    merge_history,
    newer_rows,
    parse_date_text,
    parse_sale_value,
    refresh_report,
    save_history,
    touched_months,
)
from vetload.plans.prepare import prepare_sales
from vetload.plans.reports import class_reports

TEXT = "DtDocumento string, DataCriacao string, DataExecucao string, ValorVenda string, Centro string, Secao string, Familia string"
TYPED = ("DtDocumento date, DataCriacao timestamp_ntz, DataExecucao timestamp_ntz, ValorVenda decimal(18,2), "
         "Centro string, Secao string, Familia string")


@pytest.mark.parametrize("text, value", [
    (None, "0"), ("", "0"), (" - ", "0"), ("R$", "0"), ("R$ 1.234,56", "1234.56"), ("12,5", "12.50"), ("\t7 ", "7"),
    ("-3.20", "-3.20"), ("R$R$ 5", "5"), ("1,234.56", None), ("1.234", None), ("1,2,3", None), ("n/d", None),
    ("12345678901234567", None), (".5", None), ("5.", None), ("--1", None)])
def test_sale_values(spark, text, value):
    got = spark.createDataFrame([(text,)], "v string").select(parse_sale_value("v")).first()[0]
    assert got == (None if value is None else Decimal(value))


def test_document_dates(spark):
    rows = [("29-02-2024",), ("29-02-2023",), ("1-02-2024",), ("01-02-2024 ",), ("01/02/2024",), ("2024-02-01",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_date_text("d")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 6


def test_rows_are_imported_or_set_aside(spark, scratch):
    good = ("05-01-2024", "2024-01-05 10:00:00 -03", None, "R$ 10,00", "RB", "Imagem", None)
    same = ("05-01-2024", "2024-01-05T10:00:00", None, "10", "RB", "Imagem", None)  # equal once typed
    bad = ("31-02-2024", "n/d", None, "10", "RB", "Imagem", None)
    late = ("05-01-2024", None, "2024-01-05 10:00", "-", "BL", None, None)
    df = spark.createDataFrame([good, good, same, bad, bad, late], TEXT)
    got = import_snapshot(df, f"{scratch}/ok", f"{scratch}/rejected", name="janeiro")
    assert [tuple(r)[:5] for r in got.collect()] == [
        (dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 10), None, Decimal("10.00"), "RB")]
    rejected = spark.read.parquet(f"{scratch}/rejected/janeiro")
    assert bag(rejected.collect()) == bag([(*bad, "DtDocumento, DataCriacao")] * 2 + [(*late, "DataExecucao")])


def test_nothing_is_written_for_a_part_without_rows(spark, scratch):
    good = spark.createDataFrame([("05-01-2024", None, None, None, None, None, None)], TEXT)
    assert import_snapshot(good, f"{scratch}/ok", f"{scratch}/rejected").count() == 1
    assert import_snapshot(good.limit(0), f"{scratch}/none", f"{scratch}/rejected").count() == 0
    assert not os.path.exists(f"{scratch}/rejected") and not os.listdir(f"{scratch}/none")


def sales(spark, rows):
    """Typed rows from (document date, creation time, centre)."""
    day = dt.datetime.fromisoformat
    return spark.createDataFrame([(day(d).date(), c and day(c), None, Decimal(1), centre, "Imagem", "X") for d, c, centre in rows], TYPED)


def test_newer_rows_replace_the_dates_they_cover(spark):
    older = sales(spark, [("2024-01-01", None, "A"), ("2024-01-02", None, "A"), ("2024-01-03", None, "A"), ("2024-01-05", None, "A")])
    newer = sales(spark, [("2024-01-02", None, "B"), ("2024-01-04", None, "B")])
    merged = merge_history(older, newer)
    want = [(dt.date(2024, 1, d), c) for d, c in [(1, "A"), (2, "B"), (4, "B"), (5, "A")]]
    assert sorted(merged.select("DtDocumento", "Centro").collect()) == want
    assert bag(merge_history(merged, newer).collect()) == bag(merged.collect())
    assert bag(merge_history(older, newer.limit(0)).collect()) == bag(older.collect())


def test_newer_times_show_the_clinics_clock(spark):
    row = ("31-01-2024", "2024-02-01 01:30:00+00:00", None, None, "B", None, None)
    zoned = spark.createDataFrame([row, row, ("?", *row[1:])], TEXT).withColumn(
        "DataCriacao", F.col("DataCriacao").cast("timestamp")).withColumn("ValorVenda", F.lit(None).cast("decimal(18,2)"))
    assert [(r.DtDocumento, r.DataCriacao, r.ValorVenda) for r in newer_rows(zoned).collect()] == [
        (dt.date(2024, 1, 31), dt.datetime(2024, 1, 31, 22, 30), Decimal(0))]


def test_refresh_recomputes_touched_months_only(spark, scratch):
    older = sales(spark, [("2024-01-10", "2024-01-10 08:00", "A"), ("2024-02-10", "2024-02-10 08:00", "A"),
                          ("2024-02-11", "2024-03-01 08:00", "A"), ("2024-04-01", "2024-04-01 08:00", "A"), ("2024-04-02", None, "A")])
    newer = sales(spark, [("2024-02-10", "2024-02-10 09:00", "B"), ("2024-02-12", "2024-02-12 08:00", "B")])
    saved = class_reports(prepare_sales(older))
    months = touched_months(older, newer)
    assert months == ["2024-02", "2024-03"]
    history = save_history(merge_history(older, newer), scratch)
    # a wrong saved figure shows which months are taken over
    report = refresh_report(saved.withColumn("Contagem", F.lit(77).cast("long")), history, months)
    assert sorted((r.Periodo, r.Centro, r.Contagem, r.Recalculado) for r in report.collect()) == [
        ("2024-01", "A", 77, False), ("2024-02", "B", 2, True), ("2024-04", "A", 77, False)]
    report = refresh_report(saved, history, months)
    anew = class_reports(prepare_sales(history.drop(CREATION_MONTH)))
    assert bag(report.drop(RECOMPUTED).collect()) == bag(anew.collect())
    again = refresh_report(report, history, touched_months(history.drop(CREATION_MONTH), newer))
    assert bag(again.drop(RECOMPUTED).collect()) == bag(anew.collect())


def test_refresh_reads_only_the_touched_months(spark, scratch):
    history = save_history(sales(spark, [(f"2024-0{m}-10", f"2024-0{m}-10 08:00", "A") for m in range(1, 8)]), scratch)
    report = refresh_report(class_reports(prepare_sales(history.drop(CREATION_MONTH))), history, ["2024-03"])
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [MesCriacao" in plan or "isnotnull(MesCriacao" in plan
