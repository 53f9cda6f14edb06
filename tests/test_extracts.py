"""Edge cases of the two sales extracts and the stays listing, on made-up rows."""

import datetime as dt
from decimal import Decimal

from builders import edge_tables, frame
from vetload.plans.extracts import PARAM_FACT_COLUMNS, SALES_FACT_COLUMNS, sales_extract, sales_extract_params, stays_extract

AS_OF = dt.datetime(2024, 6, 10, 12, 0)


def plain_rows(spark):
    return [r.asDict() for r in sales_extract(edge_tables(spark), as_of=AS_OF).collect()]


def param_rows(spark):
    return [r.asDict() for r in sales_extract_params(edge_tables(spark), end=dt.date(2024, 6, 10)).collect()]


def docs(rows):
    return sorted({r["Documento"] for r in rows if r.get("Documento")})


def test_columns(spark):
    t = edge_tables(spark)
    assert tuple(sales_extract(t, as_of=AS_OF).columns) == SALES_FACT_COLUMNS
    assert tuple(sales_extract_params(t).columns) == PARAM_FACT_COLUMNS


def test_document_filters(spark):
    rows = plain_rows(spark)
    labels = docs(rows)
    # annulled (2), NULL state (3), not an invoice (4), future (9), before start (10) are dropped
    for n in (2, 3, 4, 9, 10):
        assert not any(lbl.endswith(f"/{n}") for lbl in labels)
    # "fat " with state "p" is an invoice; a lower-case "p" line type is a product line
    assert "fat  A/5" in labels
    # orphan line (99) never appears
    assert all(not lbl.endswith("/99") for lbl in labels)


def test_price_and_product_rules(spark):
    rows = [r for r in plain_rows(spark) if r["Documento"] == "FAT A/1"]
    products = sorted(r["CodProduto"] for r in rows)
    # 3001 (anaesthesia section, exams family) is not clinical; 5001 has no price at the
    # centre; 6001 is neither; 2001 twice on the invoice counts once; 4001 matches twice, once
    assert products == ["CIR-1", "CON-1", "RX-1"]
    club = next(r for r in rows if r["CodProduto"] == "CON-1")
    assert club["PVP1"] == Decimal("80.00") and club["ValorTotal"] == Decimal("160.00000")
    assert club["DataExecucao"] == "2023-03-01 11:00:00"
    assert club["DataCriacao"] == "2023-03-01 10:00:05" and club["DtDocumento"] == "01-03-2023"
    surgery = next(r for r in rows if r["CodProduto"] == "CIR-1")
    assert surgery["ValorVenda"] is None and surgery["Secao"] == "Cardiologia"


def test_company_code_from_company_price_from_centre(spark):
    row = next(r for r in plain_rows(spark) if r["Documento"] == "FAT A/6")
    assert row["Centro"] == "BL" and row["PVP1"] == Decimal("80.00")


def test_null_series_gives_null_label_and_unknown_animal_falls_back(spark):
    rows = plain_rows(spark)
    assert any(r["Documento"] is None for r in rows)
    row8 = next(r for r in rows if r["Documento"] == "FAT A/8")
    assert row8["IdAnimal"] == 200
    row1 = next(r for r in rows if r["Documento"] == "FAT A/1")
    assert row1["IdAnimal"] == 100


def test_same_minute_invoices(spark):
    first = [r for r in plain_rows(spark) if r["Documento"] in ("FAT B/11", "FAT B/12")]
    assert len(first) == 2
    second = [r for r in param_rows(spark) if r["IdCliente"] == 1]
    assert len(second) == 1
    assert second[0]["DataCriacao"] == dt.datetime(2023, 3, 1, 10, 0)


def test_anaesthesia_kept_only_by_parameterised_extract(spark):
    assert not any(r["CodProduto"] == "ANE-1" for r in plain_rows(spark))
    assert any(r["CodProduto"] == "ANE-1" for r in param_rows(spark))


def test_end_date_is_midnight(spark):
    assert "FAT C/13" in docs(plain_rows(spark))
    assert not any(r["DtDocumento"] == "10-06-2024" for r in param_rows(spark))


def test_creation_rounding_changes_month(spark):
    row = next(r for r in param_rows(spark) if r["DtDocumento"] == "31-01-2023")
    assert row["DataCriacao"] == dt.datetime(2023, 2, 1, 0, 0)
    first = next(r for r in plain_rows(spark) if r["Documento"] == "FAT C/14")
    assert first["DataCriacao"] == "2023-01-31 23:59:45"


def test_stays_listing(spark):
    company = frame(spark, "company", [(1, "RB"), (2, "BL"), (5, "MA ")])
    ward = frame(spark, "ward", [(1, "Terapia Intensiva"), (2, "Enfermaria"), (3, "semi-intensiva")])
    T = dt.datetime
    stay = frame(spark, "stay", [
        (1, 10, T(2023, 1, 1), None, 2, 1), (2, 11, T(2024, 5, 1), None, 1, 1),
        (3, 12, None, None, 5, 3), (4, 12, T(2020, 1, 1), None, None, 2), (5, 13, T(2023, 6, 1), None, 99, 7)])
    rows = stays_extract(stay, company, ward).collect()
    assert [r.TipoZona for r in rows] == ["Inter", "Inter", "UTI", "Inter", "UTI"]
    assert [r.DataEntrada for r in rows][:4] == [T(2024, 5, 1), T(2023, 6, 1), T(2023, 1, 1), T(2020, 1, 1)]
    assert rows[-1].DataEntrada is None
