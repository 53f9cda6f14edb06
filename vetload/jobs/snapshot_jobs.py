"""Jobs over a saved text-format snapshot (the ``invoice_snapshot`` table).

Each job takes a session and the folder holding the tables (``<name>.parquet``) and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.datetime import (
    month_from_text,
    month_text_to_int,
    parse_timestamp_text,
    year_from_text,
    year_text_to_int,
)
from vetload.functions.text import output_name, parse_money, strip_zone_suffix
from vetload.operators import aggregates as agg
from vetload.operators.profiling import column_profile
from vetload.operators.rules import CLASS_COLUMN, service_class, standard_hours
from vetload.operators.validate import REQUIRED_FOR_CLASSES, require_columns
from vetload.plans.prepare import normalise_timestamps, prepare_sales
from vetload.plans.reports import workload_report
from vetload.session import work_dir
from vetload.sources.exports import COUNT_SUFFIX, HOURS_SUFFIX, NameClashError
from vetload.sources.tables import read_table, table_path

SNAPSHOT = "invoice_snapshot"


def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT)


def prepared_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_sales(load_snapshot(spark, tables_dir))


def snapshot_monthly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per clinic and month of creation, ordered by year, month and clinic."""
    return agg.monthly_count(prepared_snapshot(spark, tables_dir))


def snapshot_monthly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard hours per clinic and month of creation."""
    return agg.monthly_hours(prepared_snapshot(spark, tables_dir))


def snapshot_count_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinic x period matrix of row counts, 0 in empty cells."""
    return agg.period_pivot(snapshot_monthly_count(spark, tables_dir), agg.COUNT)


def snapshot_sorted_monthly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts ordered by year, month and clinic."""
    return agg.sort_monthly(snapshot_monthly_count(spark, tables_dir))


def snapshot_sorted_hours_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinic x period matrix of hours, periods in time order, clinics in order."""
    return agg.sort_matrix(agg.period_pivot(snapshot_monthly_hours(spark, tables_dir), agg.HOURS_TOTAL))


def snapshot_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per service class, largest first."""
    snap = load_snapshot(spark, tables_dir)
    return agg.class_distribution(snap.withColumn(CLASS_COLUMN, service_class("Secao", "Familia")))


def snapshot_hours_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct hour values and mean hours of the snapshot."""
    return agg.hours_summary(prepared_snapshot(spark, tables_dir))


def snapshot_mean_hours_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean standard hours per service class."""
    return agg.mean_hours_by_class(prepared_snapshot(spark, tables_dir))


def snapshot_distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service classes present, in order."""
    snap = load_snapshot(spark, tables_dir)
    return agg.distinct_classes(snap.withColumn(CLASS_COLUMN, service_class("Secao", "Familia")))


def snapshot_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, NULLs, range and distinct count of every snapshot column."""
    return column_profile(load_snapshot(spark, tables_dir))


def validated_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot, after checking it has rows and the class columns."""
    return require_columns(load_snapshot(spark, tables_dir), REQUIRED_FOR_CLASSES)


def snapshot_prepared_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preparation applied twice; the second pass leaves the first's result unchanged."""
    return prepare_sales(prepared_snapshot(spark, tables_dir))


def snapshot_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone suffixes cut, creation time parsed, integer year and month added."""
    return normalise_timestamps(load_snapshot(spark, tables_dir))


def snapshot_workload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report over the saved snapshot; matrices go under the work folder."""
    return workload_report(spark, snapshot=table_path(tables_dir, SNAPSHOT),
                           output_root=f"{work_dir(spark)}/reports")


def snapshot_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot without repeated rows."""
    return agg.distinct_rows(load_snapshot(spark, tables_dir))


def snapshot_year_month_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month read straight from each distinct creation-time text."""
    texts = load_snapshot(spark, tables_dir).select("DataCriacao").distinct()
    return texts.select("DataCriacao", year_from_text("DataCriacao").alias("Ano"),
                        month_from_text("DataCriacao").alias("Mes"))


def snapshot_coerced_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month text of each distinct creation time, forced to integers."""
    texts = load_snapshot(spark, tables_dir).select("DataCriacao").distinct()
    return texts.select("DataCriacao", year_text_to_int("DataCriacao").alias("Ano"),
                        month_text_to_int("DataCriacao").alias("Mes"))


def snapshot_service_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service class of each distinct section and family pair."""
    pairs = load_snapshot(spark, tables_dir).select("Secao", "Familia").distinct()
    return pairs.withColumn(CLASS_COLUMN, service_class("Secao", "Familia"))


def snapshot_standard_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and standard hours of each distinct section, family and centre."""
    keys = load_snapshot(spark, tables_dir).select("Secao", "Familia", "Centro").distinct()
    classed = keys.withColumn(CLASS_COLUMN, service_class("Secao", "Familia"))
    return classed.withColumn("hora", standard_hours(CLASS_COLUMN, "Secao", "Familia", "Centro"))


def snapshot_output_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report dataset names of each class present; a name clash is an error."""
    classes = snapshot_distinct_classes(spark, tables_dir)
    names = classes.select(CLASS_COLUMN, output_name(CLASS_COLUMN, COUNT_SUFFIX).alias("nome_contagem"),
                           output_name(CLASS_COLUMN, HOURS_SUFFIX).alias("nome_horas"))
    clashes = (names.groupBy("nome_contagem").count().where(F.col("count") > 1).limit(1).collect())
    if clashes:
        raise NameClashError(f"several classes map to {clashes[0][0]!r}")
    return names


def snapshot_zone_suffix_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct creation-time text with its zone suffix cut."""
    texts = load_snapshot(spark, tables_dir).select("DataCriacao").where(F.col("DataCriacao").isNotNull()).distinct()
    return texts.select("DataCriacao", strip_zone_suffix("DataCriacao").alias("Limpa"))


def snapshot_money_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sale value text parsed as money (failures are 0)."""
    texts = load_snapshot(spark, tables_dir).select("ValorVenda").distinct()
    return texts.select("ValorVenda", parse_money("ValorVenda").alias("Valor"))


def snapshot_parsed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct creation-time text parsed as wall-clock time (NULL when bad)."""
    texts = load_snapshot(spark, tables_dir).select("DataCriacao").where(F.col("DataCriacao").isNotNull()).distinct()
    return texts.select("DataCriacao", parse_timestamp_text("DataCriacao").alias("Parsed"))
