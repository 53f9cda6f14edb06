"""Census, line audit and report comparison on made-up rows."""

import datetime as dt
from decimal import Decimal

from builders import edge_tables, frame
from vetload.plans.audits import compare_reports, hospital_census, line_audit
from vetload.plans.extracts import sales_extract

D = dt.date
T = dt.datetime
REPORT = ("Classificacao string, Centro string, Ano int, Mes int, Periodo string, "
          "Contagem bigint, Total_Horas decimal(14,2)")


def test_census_fills_days_and_keeps_open_stays(spark):
    company = frame(spark, "company", [(1, "BL")])
    ward = frame(spark, "ward", [(5, "Enfermaria")])
    stays = frame(spark, "stay", [
        (1, 10, T(2023, 1, 1, 9), T(2023, 1, 3, 8), 1, 5),
        (2, 10, T(2023, 1, 1, 9), T(2023, 1, 3, 8), 1, 5),  # entered twice
        (3, 11, T(2023, 1, 3, 9), T(2023, 1, 3, 20), 1, 5),
        (4, 12, T(2023, 1, 6, 9), None, 1, 5),
        (5, 13, T(2023, 1, 7, 9), T(2023, 2, 1), 1, 5),  # still there on the last day
        (6, 14, T(2023, 1, 2), T(2023, 1, 1), 1, 5),
        (7, 15, None, T(2023, 1, 1), 1, 5),
        (8, 16, T(2023, 1, 9), None, 1, 5),
    ])
    rows = hospital_census(stays, company, ward, as_of=T(2023, 1, 8, 12)).collect()
    assert {r.Dia: (r.Estadias, r.Entradas, r.Saidas) for r in rows} == {
        D(2023, 1, 1): (1, 1, 0), D(2023, 1, 2): (1, 0, 0), D(2023, 1, 3): (2, 1, 2),
        D(2023, 1, 6): (1, 1, 0), D(2023, 1, 7): (2, 1, 0), D(2023, 1, 8): (2, 0, 0)}
    assert len(rows) == 6
    assert hospital_census(stays.limit(0), company, ward).count() == 0


def test_audit_accounts_for_every_line(spark):
    tables = edge_tables(spark)
    as_of = T(2024, 1, 1)
    rows = line_audit(tables, as_of=as_of).collect()
    assert sum(r.Linhas for r in rows) == tables["doc_line"].count()
    assert [(r.Centro, r.Linhas) for r in rows if r.Motivo == "sem_documento"] == [(None, 1)]
    taken = {r.Centro for r in rows if r.Motivo == "extraida"}
    assert taken == {r.Centro for r in sales_extract(tables, as_of=as_of).select("Centro").collect()}


def test_comparison_of_reports(spark):
    jan = ("Imagem", "BL", 2023, 1, "2023-01", 2, Decimal("1.00"))
    before = spark.createDataFrame([jan], REPORT)
    after = spark.createDataFrame([(*jan[:5], 3, Decimal("1.50")), ("Imagem", "BL ", *jan[2:])], REPORT)
    got = {r.Centro: (r.Contagem_Antes, r.Contagem_Depois, r.Dif_Contagem, r.Dif_Horas)
           for r in compare_reports(before, after).collect()}
    assert got == {"BL": (2, 3, 1, Decimal("0.50")), "BL ": (0, 2, 2, Decimal("1.00"))}
    assert all(r.Dif_Contagem == r.Dif_Horas == 0 for r in compare_reports(after, after).collect())
