"""An animal's care over time: what was invoiced during its hospital stays, and whether it
came back after surgery.

Both first reduce an animal's rows to one per day, so that an animal number shared by very
many rows costs no more than the days it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.text import clean_text
from vetload.operators.filters import as_of_literal, filter_invoices
from vetload.operators.joins import join_header_lines, join_known_animal, join_stay_lookups, resolve_animal
from vetload.operators.rules import CLASS_COLUMN, SURGERY, ward_type
from vetload.plans.indicators import STAY_IDENTITY

RETURN_FAMILY = "Retorno"


def stay_billing(tables: dict[str, DataFrame], as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every hospital stay with the invoice lines of its animal from the days of the stay.

    Stays and their days are those of the hospital census; of stays entered twice the
    lowest ``Id`` stands. A line belongs to one stay at most: of several on its day, the one
    admitted last, then the lowest ``Id``. Stays never billed have 0 lines.
    """
    now = as_of_literal(as_of)
    valid = (F.col("DataEntrada") <= now) & F.coalesce(F.col("DataSaida") >= F.col("DataEntrada"), F.lit(True))
    stays = (tables["stay"].where(valid).groupBy(*STAY_IDENTITY).agg(F.min("Id").alias("Id"))
             .withColumn("first_day", F.to_date("DataEntrada"))
             .withColumn("last_day", F.to_date(F.least(F.coalesce("DataSaida", now), now))))
    # of stays with the same days, only the one preferred can have lines
    preferred = F.max_by(F.struct(*stays.columns), F.struct("DataEntrada", -F.col("Id")))
    candidates = (stays.where("NumeroAnimal is not null").groupBy("NumeroAnimal", "first_day", "last_day")
                  .agg(preferred.alias("stay")))

    headers = join_known_animal(filter_invoices(tables["doc_header"]).select("Id", "Data", "NumeroAnimal"),
                                tables["animal"], "NumeroAnimal", "AnimalDocumento").drop("NumeroAnimal")
    lines = tables["doc_line"].select("IdCabecalhoDocumentoVenda", "TipoLinha", "NumeroAnimal", "ValorTotal")
    days = (join_header_lines(headers, lines)
            .groupBy(resolve_animal().alias("NumeroAnimal"), F.to_date("Data").alias("day"))
            .agg(F.count(F.lit(1)).alias("Linhas"), F.sum("ValorTotal").alias("Valor")))
    billed = (days.join(candidates, "NumeroAnimal").where("day between first_day and last_day")
              .groupBy("NumeroAnimal", "day")
              .agg(F.max_by(F.struct("stay", "Linhas", "Valor"), F.struct("stay.DataEntrada", -F.col("stay.Id"))).alias("b"))
              .select("b.stay.*", "b.Linhas", "b.Valor"))
    unbilled = stays.withColumn("Linhas", F.lit(0).cast("long")).withColumn("Valor", F.lit(0).cast(billed.schema["Valor"].dataType))
    totals = (unbilled.unionByName(billed).groupBy(*stays.columns)
              .agg(F.sum("Linhas").alias("Linhas"), F.sum("Valor").cast("decimal(28,2)").alias("Valor")))
    return join_stay_lookups(totals, tables["company"], tables["ward"]).select(
        "Id", "NumeroAnimal", "Unidade", ward_type("Zona", "Unidade").alias("TipoZona"),
        (F.datediff("last_day", "first_day") + 1).cast("long").alias("Dias"), "Linhas", "Valor")


def surgery_followup(prepared: DataFrame) -> DataFrame:
    """Surgeries per centre and month, and how many were followed by a return visit.

    All surgery rows of an animal at one centre on one day are one surgery. Its return visit
    is the animal's first one, at any centre, on a later day but before the day of its next
    surgery. Rows without an animal, centre or creation time are left out.
    """
    is_surgery = F.col(CLASS_COLUMN) == SURGERY
    is_return = clean_text("Familia") == RETURN_FAMILY
    days = (prepared.where("IdAnimal is not null and Centro is not null and DataCriacao is not null").where(is_surgery | is_return)
            .groupBy("IdAnimal", F.to_date("DataCriacao").alias("day"))
            .agg(F.collect_set(F.when(is_surgery, F.col("Centro"))).alias("centres"), F.max(is_return).alias("returned")))
    # from the last day back, the smallest day so far is the next one
    later = Window.partitionBy("IdAnimal").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    surgeries = (days.withColumn("next_surgery", F.min(F.when(F.size("centres") > 0, F.col("day"))).over(later))
                 .withColumn("next_return", F.min(F.when(F.col("returned"), F.col("day"))).over(later))
                 .withColumn("Centro", F.explode("centres")))
    in_time = F.coalesce(F.col("next_return") < F.col("next_surgery"), F.col("next_return").isNotNull())
    wait = F.when(in_time, F.datediff("next_return", "day"))
    return (surgeries.groupBy("Centro", F.year("day").alias("Ano"), F.month("day").alias("Mes"))
            .agg(F.count(F.lit(1)).alias("Cirurgias"), F.count(wait).alias("Com_Retorno"), F.avg(wait).alias("Media_Dias")))
