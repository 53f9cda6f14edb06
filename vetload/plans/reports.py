"""Workload reports: per-class and overall clinic-by-month counts and hours.

A run makes one pass over the prepared fact: a single grouped aggregate on
``(Classificacao, Centro, Ano, Mes)`` with partial aggregation before the shuffle.
That long table is written to the run folder (cutting lineage, so a lost executor
never forces a rescan of the fact) and every matrix is pivoted from it. The long
table is bounded by classes x centres x months, so the matrices cost almost nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vetload.operators.aggregates import (
    CENTRE,
    CLASS,
    COUNT,
    HOURS_TOTAL,
    PERIOD,
    class_slice,
    matrix_from_cells,
    period_cells,
    workload_totals,
)
from vetload.operators.filters import DEFAULT_START_DATE
from vetload.operators.validate import REQUIRED_FOR_CLASSES, require_columns
from vetload.plans.extracts import sales_extract, sales_extract_params
from vetload.plans.prepare import prepare_sales
from vetload.session import work_dir
from vetload.sources.exports import (
    COUNT_SUFFIX,
    HOURS_SUFFIX,
    OVERALL_COUNT_NAME,
    OVERALL_HOURS_NAME,
    csv_names,
    dataset_names,
    run_folder_name,
    write_matrices,
)
from vetload.sources.saved_query import run_saved_query
from vetload.sources.snapshots import path_exists, read_latest_snapshot, read_snapshot, write_snapshot

CLASS_REPORT_SCHEMA = StructType([
    StructField(CLASS, StringType()), StructField(CENTRE, StringType()),
    StructField("Ano", IntegerType()), StructField("Mes", IntegerType()),
    StructField(PERIOD, StringType()), StructField(COUNT, LongType()),
    StructField(HOURS_TOTAL, DecimalType(14, 2)),
])
LONG_FOLDER = "_long"


def class_reports(prepared: DataFrame) -> DataFrame:
    """Per class: line counts and summed hours by centre, year and month of creation."""
    return workload_totals(prepared, by_class=True)


def overall_report(prepared: DataFrame) -> DataFrame:
    """Line counts and summed hours by centre, year and month across all classes."""
    return workload_totals(prepared, by_class=False)


@dataclass
class ReportRun:
    """What a report run wrote: the long table, and matrix folders by dataset name."""

    long_path: str | None
    run_dir: str | None
    datasets: dict[str, str] = field(default_factory=dict)


def write_class_matrices(long_report: DataFrame, run_dir: str, fmt: str = "parquet",
                         stamp: str | None = None, periods: list[str] | None = None) -> dict[str, str]:
    """Write a count and an hours matrix per class from a per-class long report.

    Each class's matrix has its own centres as rows and only the periods present in that
    class as columns, in time order, with 0 in empty cells. Given ``periods``
    (``"YYYY-MM"``), every matrix has exactly those columns instead, so the schema stays
    the same from run to run; rows of other periods are left out of the matrices. Parquet
    datasets are named ``<class[:15]>_Contagem`` / ``_Horas``; CSV files
    ``<class>_contagem_<stamp>.csv`` / ``_horas_<stamp>.csv``. Returns dataset name -> path.
    """
    pairs = long_report.select(CLASS, PERIOD).where(F.col(CLASS).isNotNull()).distinct().collect()
    by_class: dict[str, list[str]] = {}
    for r in pairs:
        by_class.setdefault(r[0], []).append(r[1])
    classes = sorted(by_class)
    if fmt == "csv":
        names = csv_names(classes, stamp or dt.datetime.now().strftime("%Y%m%d_%H%M%S"))
    else:
        names = dataset_names(classes)
    if not classes:
        return {}
    types = {f.name: f.dataType for f in long_report.schema.fields}
    cells = period_cells(long_report, [CLASS, CENTRE], [COUNT, HOURS_TOTAL]).cache()
    try:
        matrices: dict[str, DataFrame] = {}
        for value, pick in ((COUNT, 0), (HOURS_TOTAL, 1)):
            for label in classes:
                matrices[names[label][pick]] = matrix_from_cells(
                    cells.where(F.col(CLASS) == label), value,
                    _column_periods(periods) or sorted(by_class[label]), types[value])
        return write_matrices(matrices, run_dir, fmt)
    finally:
        cells.unpersist()


def _column_periods(periods: list[str] | None) -> list[str] | None:
    """An explicit period list, de-duplicated and in time order, or None."""
    if periods is None:
        return None
    if not periods:
        raise ValueError("an explicit period list needs at least one period")
    return sorted(set(periods))


def write_overall_matrices(long_overall: DataFrame, run_dir: str, fmt: str = "parquet",
                           periods: list[str] | None = None) -> dict[str, str]:
    """Write ``Contagem_por_Periodo`` and ``Horas_por_Periodo`` from an overall long report.

    ``periods`` fixes the matrix columns as in :func:`write_class_matrices`.
    """
    periods = _column_periods(periods) or sorted(
        r[0] for r in long_overall.select(PERIOD).distinct().collect() if r[0] is not None)
    types = {f.name: f.dataType for f in long_overall.schema.fields}
    cells = period_cells(long_overall, [CENTRE], [COUNT, HOURS_TOTAL])
    matrices = {}
    for value, name in ((COUNT, OVERALL_COUNT_NAME), (HOURS_TOTAL, OVERALL_HOURS_NAME)):
        if periods:
            matrices[name] = matrix_from_cells(cells, value, periods, types[value])
        else:
            matrices[name] = long_overall.select(CENTRE).limit(0)
    return write_matrices(matrices, run_dir, fmt, suffix=".csv" if fmt == "csv" else "")


def report_from_prepared(spark: SparkSession, prepared: DataFrame, output_root: str,
                         run_time: dt.datetime | None = None, fmt: str = "parquet",
                         periods: list[str] | None = None) -> tuple[DataFrame, ReportRun]:
    """Aggregate once, save the long table, write the matrices; return the long table.

    The per-class matrices are written; when no class has rows, the overall pair is
    written instead. ``periods`` fixes the matrix columns (the long table keeps every
    period).
    """
    periods = _column_periods(periods)
    moment = run_time or dt.datetime.now()
    while path_exists(spark, f"{output_root.rstrip('/')}/{run_folder_name(moment)}"):
        moment += dt.timedelta(seconds=1)
    run_dir = f"{output_root.rstrip('/')}/{run_folder_name(moment)}"
    long_path = f"{run_dir}/{LONG_FOLDER}"
    class_reports(prepared).write.mode("errorifexists").option("compression", "snappy").parquet(long_path)
    long_report = spark.read.parquet(long_path)
    stamp = (run_time or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
    datasets = write_class_matrices(long_report, run_dir, fmt, stamp, periods)
    if not datasets:
        overall = overall_report(prepared)
        datasets = write_overall_matrices(overall, run_dir, fmt, periods)
    return long_report, ReportRun(long_path, run_dir, datasets)


def _report_root(spark: SparkSession, output_root: str | None) -> str:
    return output_root or f"{work_dir(spark)}/reports"


def workload_report(spark: SparkSession, snapshot: DataFrame | str | None = None,
                    snapshot_root: str | None = None, output_root: str | None = None,
                    run_time: dt.datetime | None = None, fmt: str = "parquet",
                    periods: list[str] | None = None, n: int = 1) -> DataFrame:
    """The flagship job: load a snapshot, classify and prepare it, and report.

    ``snapshot`` is a DataFrame or a path; without it the newest snapshot under
    ``snapshot_root`` is read, or the ``n``-th newest. An empty input, or one lacking
    ``Secao`` or ``Familia``, is rejected. Writes one count and one hours matrix per class under a run folder of
    ``output_root`` and returns the per-class long report
    (``Classificacao, Centro, Ano, Mes, Periodo, Contagem, Total_Horas``). ``periods``
    fixes the matrix columns for a schema that stays the same across runs.
    """
    if snapshot is None:
        if snapshot_root is None:
            raise ValueError("name a snapshot or a snapshot root")
        df = read_latest_snapshot(spark, snapshot_root, n)
    elif isinstance(snapshot, str):
        df = read_snapshot(spark, snapshot)
    else:
        df = snapshot
    require_columns(df, REQUIRED_FOR_CLASSES)
    long_report, _ = report_from_prepared(spark, prepare_sales(df), _report_root(spark, output_root),
                                          run_time, fmt, periods)
    return long_report


def _empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CLASS_REPORT_SCHEMA)


def extract_to_snapshot(tables: dict[str, DataFrame], snapshot_root: str, name: str | None = None,
                        as_of: dt.datetime | str | None = None,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Run the sales extract once, save it as a snapshot and return the saved rows.

    The rows are read back from the snapshot, so the source tables are scanned once.
    An empty extract writes nothing and returns no rows.
    """
    fact = sales_extract(tables, as_of=as_of)
    spark = fact.sparkSession
    path = write_snapshot(fact, snapshot_root, name=name, run_time=run_time)
    if path is None:
        return fact.limit(0)
    return read_snapshot(spark, path)


def query_to_snapshot(tables: dict[str, DataFrame], snapshot_root: str, query_path: str | None = None,
                      args: dict[str, object] | None = None, name: str | None = None,
                      run_time: dt.datetime | None = None) -> DataFrame:
    """Run a saved query with its named parameters, save the result as a snapshot and
    return the saved rows. Without a path the bundled sales extract runs."""
    result = run_saved_query(next(iter(tables.values())).sparkSession, tables, query_path, args)
    path = write_snapshot(result, snapshot_root, name=name, run_time=run_time)
    return result.limit(0) if path is None else read_snapshot(result.sparkSession, path)


def query_and_report(tables: dict[str, DataFrame], query_path: str, snapshot_root: str, output_root: str | None = None,
                     start: dt.date | str = DEFAULT_START_DATE, end: dt.date | str | None = None,
                     name: str | None = None, run_time: dt.datetime | None = None, fmt: str = "parquet",
                     periods: list[str] | None = None) -> DataFrame:
    """Run a user's own saved query between two dates, save its result and report from it.

    The query has the named parameters ``:start`` and ``:end`` (today by default). Text that
    is no ISO date is an error, and so is a result without ``Secao`` or ``Familia``; both
    are found before anything is written. An empty result saves and writes nothing and
    returns no rows.
    """
    dates = {"start": start, "end": end or dt.date.today()}
    args = {k: dt.date.fromisoformat(str(v)).isoformat() for k, v in dates.items()}
    spark = next(iter(tables.values())).sparkSession
    result = require_columns(run_saved_query(spark, tables, query_path, args), REQUIRED_FOR_CLASSES, allow_empty=True)
    path = write_snapshot(result, snapshot_root, name=name, run_time=run_time)
    if path is None:
        return _empty_report(spark)
    return workload_report(spark, path, output_root=output_root, run_time=run_time, fmt=fmt, periods=periods)


def extract_and_report(tables: dict[str, DataFrame], snapshot_root: str, output_root: str | None = None,
                       as_of: dt.datetime | str | None = None, run_time: dt.datetime | None = None,
                       name: str | None = None, fmt: str = "parquet",
                       periods: list[str] | None = None) -> DataFrame:
    """End to end from the source tables: extract, save a snapshot, prepare, report.

    The report is computed from the saved snapshot, not from the source tables. An empty
    extract saves and writes nothing and returns no rows. ``periods`` fixes the matrix
    columns as in :func:`write_class_matrices`.
    """
    fact = sales_extract(tables, as_of=as_of)
    spark = fact.sparkSession
    path = write_snapshot(fact, snapshot_root, name=name, run_time=run_time)
    if path is None:
        return _empty_report(spark)
    long_report, _ = report_from_prepared(spark, prepare_sales(read_snapshot(spark, path)),
                                          _report_root(spark, output_root), run_time, fmt, periods)
    return long_report


def extract_params_and_report(tables: dict[str, DataFrame], snapshot_root: str,
                              output_root: str | None = None, start: dt.date | str | None = None,
                              end: dt.date | str | None = None, run_time: dt.datetime | None = None,
                              name: str | None = None, fmt: str = "parquet",
                              periods: list[str] | None = None) -> DataFrame:
    """End to end with the parameterised extract (date parameters, creation time rounded
    to the minute): extract, save a snapshot, prepare, report. ``periods`` fixes the
    matrix columns as in :func:`write_class_matrices`."""
    kwargs = {"end": end}
    if start is not None:
        kwargs["start"] = start
    fact = sales_extract_params(tables, **kwargs)
    spark = fact.sparkSession
    path = write_snapshot(fact, snapshot_root, name=name, run_time=run_time)
    if path is None:
        return _empty_report(spark)
    long_report, _ = report_from_prepared(spark, prepare_sales(read_snapshot(spark, path)),
                                          _report_root(spark, output_root), run_time, fmt, periods)
    return long_report


__all__ = [
    "ReportRun", "class_reports", "class_slice", "extract_and_report", "extract_params_and_report",
    "extract_to_snapshot", "overall_report", "query_and_report", "query_to_snapshot", "report_from_prepared", "workload_report",
    "write_class_matrices", "write_overall_matrices", "COUNT_SUFFIX", "HOURS_SUFFIX",
]
