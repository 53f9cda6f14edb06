"""Hours share of each class within a clinic's month and the top products by hours,
on hand-made rows."""

from decimal import Decimal

import pytest

from vetload.plans.indicators import class_hours_share, top_products_by_hours

LONG_SCHEMA = ("Classificacao string, Centro string, Ano int, Mes int, Periodo string, "
               "Contagem bigint, Total_Horas decimal(14,2)")


def test_share_and_change_from_previous_month(spark):
    d = Decimal
    # made-up report rows: imaging at BL in Jan, Feb and Apr (a gap in March), surgery at
    # BL in Feb, a month with zero hours at RB, and a row without a class
    rows = spark.createDataFrame([
        ("Imagem", "BL", 2023, 1, "2023-01", 2, d("1.00")),
        ("Imagem", "BL", 2023, 2, "2023-02", 3, d("1.50")),
        ("Cirurgia", "BL", 2023, 2, "2023-02", 1, d("4.50")),
        ("Imagem", "BL", 2023, 4, "2023-04", 1, d("0.50")),
        ("Imagem", "RB", 2023, 12, "2023-12", 1, d("0.00")),
        ("Imagem", "RB", 2024, 1, "2024-01", 1, d("0.75")),
        (None, "RB", 2024, 1, "2024-01", 1, d("0.25")),
    ], LONG_SCHEMA)
    out = {(r.Classificacao, r.Centro, r.Periodo): (r.hours_share, r.previous_hours, r.hours_change)
           for r in class_hours_share(rows).collect()}
    assert out == {
        ("Imagem", "BL", "2023-01"): (1.0, None, None),
        ("Imagem", "BL", "2023-02"): (0.25, d("1.00"), d("0.50")),
        ("Cirurgia", "BL", "2023-02"): (0.75, None, None),
        ("Imagem", "BL", "2023-04"): (1.0, None, None),
        ("Imagem", "RB", "2023-12"): (None, None, None),
        ("Imagem", "RB", "2024-01"): (0.75, d("0.00"), d("0.75")),
        (None, "RB", "2024-01"): (0.25, None, None),
    }


PREPARED_SCHEMA = "Centro string, Ano int, Mes int, CodProduto string, Produto string, hora decimal(4,2)"


def test_top_products_ranks_with_ties_broken_by_lines_then_code(spark):
    d = Decimal
    # made-up prepared lines at BL in January: P3 and P1 tie on hours but P3 has more
    # lines; P2 and P4 tie on hours and lines, so the lower code ranks first; P1 carries
    # two names; one line has no product code and one has no month
    rows = spark.createDataFrame([
        ("BL", 2023, 1, "P1", "Raio X", d("2.00")), ("BL", 2023, 1, "P1", "Radiografia", d("1.00")),
        ("BL", 2023, 1, "P3", "Ecografia", d("1.00")), ("BL", 2023, 1, "P3", "Ecografia", d("1.00")),
        ("BL", 2023, 1, "P3", "Ecografia", d("1.00")),
        ("BL", 2023, 1, "P4", "Consulta", d("0.50")), ("BL", 2023, 1, "P2", "Vacina", d("0.50")),
        ("BL", 2023, 1, None, "Sem codigo", d("9.00")), ("BL", 2023, None, "P9", "Sem mes", d("9.00")),
        ("RB", 2023, 1, "P5", None, None),
    ], PREPARED_SCHEMA)
    out = [(r.Centro, r.Periodo, r.rank, r.CodProduto, r.Produto, r.n_lines, r.hours)
           for r in top_products_by_hours(rows, n=3).orderBy("Centro", "rank").collect()]
    assert out == [
        ("BL", "2023-01", 1, "P3", "Ecografia", 3, d("3.00")),
        ("BL", "2023-01", 2, "P1", "Radiografia", 2, d("3.00")),
        ("BL", "2023-01", 3, "P2", "Vacina", 1, d("0.50")),
        ("RB", "2023-01", 1, "P5", None, 1, d("0.00")),
    ]
    with pytest.raises(ValueError):
        top_products_by_hours(rows, n=0)
