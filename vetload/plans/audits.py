"""Reports that account for what the other reports show.

``line_audit`` says for every invoice line whether the sales extract takes it or why it
is left out, ``compare_reports`` shows which months changed between two workload reports,
and ``hospital_census`` counts the animals in hospital on each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.text import code_equals
from vetload.operators.filters import ANNULLED_STATE, DEFAULT_START, INVOICE_TYPE, as_of_literal, ntz_literal
from vetload.operators.joins import PRODUCT_LINE, bounded_broadcast, join_stay_lookups, semi_join_either
from vetload.operators.rules import ward_type
from vetload.plans.indicators import STAY_IDENTITY

REPORT_KEYS = ("Classificacao", "Centro", "Ano", "Mes", "Periodo")


def line_audit(tables: dict[str, DataFrame], as_of: dt.datetime | str | None = None,
               start: dt.datetime | str = DEFAULT_START) -> DataFrame:
    """Lines and value per centre and ``Motivo``: ``extraida``, or the first reason against.

    Every row of ``doc_line`` counts once, repeats included, so ``Linhas`` sums to the
    table's row count. Lines without a document have no centre.
    """
    product = tables["product"]
    in_scope = semi_join_either(product, tables["product_group"]).select("Numero", F.lit(True).alias("clinico"))
    products = (product.select("Numero").join(in_scope, "Numero", "left")
                .select(F.col("Numero").alias("NumeroProduto"), F.lit(True).alias("existe"), "clinico"))
    priced = (tables["price_list"].select("NumeroProduto", "IdCentro").distinct()
              .join(bounded_broadcast(products), "NumeroProduto", "left").withColumn("tem_preco", F.lit(True)))
    company = tables["company"].select(F.col("Id").alias("IdEmpresa"), F.col("Sigla").alias("Centro"))
    headers = tables["doc_header"].select(
        F.col("Id").alias("IdCabecalhoDocumentoVenda"), "Documento", "Estado", "Data", "IdCentro", "IdEmpresa",
        F.lit(True).alias("tem_documento"))
    lines = (tables["doc_line"].select("IdCabecalhoDocumentoVenda", "TipoLinha", "NumeroProduto", "ValorTotal")
             .join(headers, "IdCabecalhoDocumentoVenda", "left")
             .join(bounded_broadcast(company), "IdEmpresa", "left")
             .join(bounded_broadcast(priced), ["NumeroProduto", "IdCentro"], "left"))

    def fails(condition):
        return ~F.coalesce(condition, F.lit(False))

    reason = (F.when(F.col("tem_documento").isNull(), "sem_documento")
              .when(fails(code_equals("TipoLinha", PRODUCT_LINE)), "nao_produto")
              .when(fails(code_equals("Documento", INVOICE_TYPE)), "nao_fatura")
              .when(fails(~code_equals("Estado", ANNULLED_STATE)), "anulada")
              .when(fails(F.col("Data").between(ntz_literal(start), as_of_literal(as_of))), "fora_do_periodo")
              .when(F.col("tem_preco").isNull(), "sem_preco")
              .when(F.col("existe").isNull(), "sem_produto")
              .when(F.col("clinico").isNull(), "fora_do_ambito")
              .otherwise("extraida"))
    return lines.groupBy("Centro", reason.alias("Motivo")).agg(
        F.count(F.lit(1)).alias("Linhas"),
        F.coalesce(F.sum("ValorTotal"), F.lit(0)).cast("decimal(28,2)").alias("Valor"))


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts and hours of two per-class reports side by side, and after minus before.

    One row per class, centre and month found in either; a missing row counts as zero.
    """
    def side(report: DataFrame, is_after: bool) -> DataFrame:
        return report.select(*REPORT_KEYS, "Contagem", "Total_Horas", F.lit(is_after).alias("depois"))

    def total(column: str, is_after: bool):
        return F.coalesce(F.sum(F.when(F.col("depois") == is_after, F.col(column))), F.lit(0))

    out = side(before, False).unionByName(side(after, True)).groupBy(*REPORT_KEYS).agg(
        total("Contagem", False).alias("Contagem_Antes"), total("Contagem", True).alias("Contagem_Depois"),
        total("Total_Horas", False).cast("decimal(14,2)").alias("Horas_Antes"),
        total("Total_Horas", True).cast("decimal(14,2)").alias("Horas_Depois"))
    return out.select(
        *REPORT_KEYS, "Contagem_Antes", "Contagem_Depois",
        (F.col("Contagem_Depois") - F.col("Contagem_Antes")).alias("Dif_Contagem"), "Horas_Antes", "Horas_Depois",
        (F.col("Horas_Depois") - F.col("Horas_Antes")).cast("decimal(15,2)").alias("Dif_Horas"))


def hospital_census(stay: DataFrame, company: DataFrame, ward: DataFrame,
                    as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stays present, admissions and discharges per day, centre and ward type.

    A stay is present from its day of admission to that of discharge, both included; open
    stays up to ``as_of`` (the run time by default). Stays entered twice count once; those
    without an admission, admitted after ``as_of`` or discharged before admission are left out.

    A stay adds at most three rows (it begins, is discharged, is gone), whatever its length;
    days in between are filled in after these are summed per day.
    """
    now = as_of_literal(as_of)
    valid = (F.col("DataEntrada") <= now) & F.coalesce(F.col("DataSaida") >= F.col("DataEntrada"), F.lit(True))
    stays = join_stay_lookups(stay.dropDuplicates(list(STAY_IDENTITY)).where(valid), company, ward)
    left = F.coalesce(F.col("DataSaida") <= now, F.lit(False))
    last_day = F.to_date(F.when(left, F.col("DataSaida")).otherwise(now))

    def event(day, change: int, admitted: int, discharged):
        return F.struct(day.alias("Dia"), F.lit(change).alias("change"), F.lit(admitted).alias("admitted"),
                        discharged.alias("discharged"))

    none = F.lit(0)
    events = F.array(event(F.to_date("DataEntrada"), 1, 1, none), event(last_day, 0, 0, left.cast("int")),
                     event(F.date_add(last_day, 1), -1, 0, none))
    group = ["Unidade", "TipoZona"]
    days = (stays.select("Unidade", ward_type("Zona", "Unidade").alias("TipoZona"), F.inline(events))
            .groupBy(*group, "Dia").agg(*[F.sum(c).alias(c) for c in ("change", "admitted", "discharged")]))
    in_order = Window.partitionBy(*group).orderBy("Dia")
    spans = (days.withColumn("Estadias", F.sum("change").over(in_order))
             .withColumn("until", F.date_sub(F.lead("Dia").over(in_order), 1)).where("Estadias > 0"))
    filled = spans.withColumn("first", F.col("Dia")).withColumn("Dia", F.explode(F.sequence("first", "until")))

    def on_first(column: str):
        return F.when(F.col("Dia") == F.col("first"), F.col(column)).otherwise(F.lit(0)).cast("long")

    return filled.select("Dia", *group, "Estadias", on_first("admitted").alias("Entradas"),
                         on_first("discharged").alias("Saidas"))
