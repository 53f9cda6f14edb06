"""Further workload indicators: hospital occupancy, late invoice entry, sales value,
each class's share of a clinic's monthly hours, and the products taking most hours.

Each is one grouped aggregate on a few low-cardinality keys (centre, class or ward
type, month), so partial aggregation keeps the shuffle at one row per group and task.
The hours share and the top products then run their windows over that aggregate,
whose size is bounded by classes (or products) x centres x months, not by the fact
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.text import period_label
from vetload.operators.filters import filter_invoices
from vetload.operators.joins import bounded_broadcast, join_stay_lookups
from vetload.operators.rules import ward_type

# Columns that identify a hospital stay apart from its id: a stay entered twice under a
# new id repeats all of them.
STAY_IDENTITY = ("NumeroAnimal", "DataEntrada", "DataSaida", "IdCentro", "IdZona")
# Days after the document date from which an invoice counts as entered late.
LATE_ENTRY_DAYS = 7
# Products listed per centre and month in the top-products report.
TOP_PRODUCTS = 5


def stay_occupancy(stay: DataFrame, company: DataFrame, ward: DataFrame) -> DataFrame:
    """Hospital stays per centre, ward type and month of admission.

    Stays entered twice (same animal, times, centre and ward under a new id) count once.
    ``n_stays`` stays, ``n_animals`` distinct animals, ``n_open`` stays not yet
    discharged, ``n_invalid`` stays discharged before admission, ``nights`` calendar
    nights of the other discharged stays. Stays without an admission time are left out.
    """
    unique = stay.dropDuplicates(list(STAY_IDENTITY))
    stays = join_stay_lookups(unique, company, ward).withColumn("TipoZona", ward_type("Zona", "Unidade"))
    valid_closed = F.col("DataSaida").isNotNull() & (F.col("DataSaida") >= F.col("DataEntrada"))
    nights = F.datediff(F.to_date("DataSaida"), F.to_date("DataEntrada"))
    out = (stays.where(F.col("DataEntrada").isNotNull())
           .groupBy("Unidade", "TipoZona", F.year("DataEntrada").alias("Ano"), F.month("DataEntrada").alias("Mes"))
           .agg(F.count(F.lit(1)).alias("n_stays"),
                F.count_distinct("NumeroAnimal").alias("n_animals"),
                F.count(F.when(F.col("DataSaida").isNull(), 1)).alias("n_open"),
                F.count(F.when(F.col("DataSaida") < F.col("DataEntrada"), 1)).alias("n_invalid"),
                F.coalesce(F.sum(F.when(valid_closed, nights)), F.lit(0)).cast("long").alias("nights")))
    return out.select("Unidade", "TipoZona", "Ano", "Mes", period_label("Ano", "Mes").alias("Periodo"),
                      "n_stays", "n_animals", "n_open", "n_invalid", "nights")


def late_entries(headers: DataFrame, company: DataFrame, days: int = LATE_ENTRY_DAYS) -> DataFrame:
    """Invoices per centre and month of the document date, and how many were entered late.

    An invoice is late when its creation time is more than ``days`` days after its
    document date. ``max_lag_days`` is the longest lag in whole days (NULL when no
    invoice of the group has a creation time).
    """
    comp = bounded_broadcast(company.select(F.col("Id").alias("IdEmpresa"), F.col("Sigla").alias("Centro")))
    # Wall-clock difference in microseconds, computed on the zone-free values.
    lag = F.timestamp_diff("MICROSECOND", F.col("Data"), F.col("DataCriacao"))
    day = 86_400_000_000
    docs = filter_invoices(headers).join(comp, on="IdEmpresa", how="left").withColumn("lag", lag)
    out = (docs.groupBy("Centro", F.year("Data").alias("Ano"), F.month("Data").alias("Mes"))
           .agg(F.count(F.lit(1)).alias("n_documents"),
                F.count(F.when(F.col("lag") > F.lit(days * day), 1)).alias("n_late"),
                F.floor(F.max("lag") / F.lit(day)).cast("long").alias("max_lag_days")))
    return out.select("Centro", "Ano", "Mes", period_label("Ano", "Mes").alias("Periodo"),
                      "n_documents", "n_late", "max_lag_days")


def sales_value_report(prepared: DataFrame) -> DataFrame:
    """Sale value, list value and discounts per class, centre and month of creation.

    Rows whose class, centre, year or month is NULL are left out.
    """
    keys = ("Classificacao", "Centro", "Ano", "Mes")
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    out = (prepared.where(cond).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_lines"),
                F.coalesce(F.sum("ValorVenda"), F.lit(0)).alias("sale_value"),
                F.coalesce(F.sum("ValorTotal"), F.lit(0)).alias("list_value"),
                F.coalesce(F.sum("DescontoRS"), F.lit(0)).alias("discount")))
    return out.select(*keys, period_label("Ano", "Mes").alias("Periodo"), "n_lines",
                      F.col("sale_value").cast("decimal(28,2)").alias("sale_value"),
                      F.col("list_value").cast("decimal(38,5)").alias("list_value"),
                      F.col("discount").cast("decimal(28,2)").alias("discount"))


def class_hours_share(long_report: DataFrame) -> DataFrame:
    """Each class's share of its centre's hours in a month, and the change from the month before.

    Takes the per-class long report (``Classificacao, Centro, Ano, Mes, Periodo,
    Contagem, Total_Horas``) and adds ``hours_share``, the class's hours over all
    classes' hours at that centre and month (NULL when those total 0);
    ``previous_hours``, the same class and centre's hours in the previous calendar
    month (NULL when it has no row there); and ``hours_change``, the difference.
    """
    month_no = F.col("Ano") * 12 + F.col("Mes")
    centre_month = Window.partitionBy("Centro", "Ano", "Mes")
    series = Window.partitionBy("Classificacao", "Centro").orderBy("Ano", "Mes")
    total = F.sum("Total_Horas").over(centre_month)
    prev_month = F.lag(month_no).over(series)
    previous = F.when(prev_month == month_no - 1, F.lag("Total_Horas").over(series))
    out = long_report.select(
        "Classificacao", "Centro", "Ano", "Mes", "Periodo", "Contagem", "Total_Horas",
        F.when(total != 0, F.col("Total_Horas").cast("double") / total.cast("double")).alias("hours_share"),
        previous.cast("decimal(14,2)").alias("previous_hours"))
    return out.withColumn("hours_change", (F.col("Total_Horas") - F.col("previous_hours")).cast("decimal(15,2)"))


def top_products_by_hours(prepared: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the most standard hours per centre and month of creation.

    Products are told apart by ``CodProduto``; ``Produto`` is the first of the names the
    code carries. Ties in hours go to the product with more lines, then to the lower
    code, so the list is the same on every run. Lines without a centre, year, month or
    product code are left out. ``rank`` counts from 1.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = ("Centro", "Ano", "Mes")
    cond = F.col("CodProduto").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    per_product = (prepared.where(cond).groupBy(*keys, "CodProduto")
                   .agg(F.min("Produto").alias("Produto"), F.count(F.lit(1)).alias("n_lines"),
                        F.coalesce(F.sum("hora"), F.lit(0)).cast("decimal(14,2)").alias("hours")))
    order = Window.partitionBy(*keys).orderBy(F.desc("hours"), F.desc("n_lines"), F.asc("CodProduto"))
    ranked = per_product.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(*keys, period_label("Ano", "Mes").alias("Periodo"), "rank", "CodProduto", "Produto",
                         "n_lines", "hours")
