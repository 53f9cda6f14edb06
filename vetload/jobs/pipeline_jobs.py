"""End-to-end jobs: extracts, prepared facts, reports, storage and streams.

Each job takes a session and the folder holding the source tables and returns a
DataFrame. Snapshots, reports and stream checkpoints go under the session's shared
work folder (``spark.checkpoint.dir``), each run in a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.operators.aggregates import CENTRE, PERIOD, class_slice
from vetload.plans import indicators
from vetload.plans import reports as R
from vetload.plans.audits import compare_reports, hospital_census, line_audit
from vetload.plans.care import stay_billing, surgery_followup
from vetload.plans.extracts import sales_extract, sales_extract_params, stays_extract
from vetload.plans.indicators import late_entries, sales_value_report, stay_occupancy
from vetload.plans.planning import procedure_peaks, workload_forecast
from vetload.plans.prepare import prepare_sales
from vetload.session import work_dir
from vetload.sources.exports import read_matrix
from vetload.sources.saved_query import run_saved_query
from vetload.sources.snapshots import read_snapshot, write_snapshot
from vetload.sources.tables import SALES_TABLES, STAY_TABLES, read_tables, table_path
from vetload.streaming.incremental import read_incremental_snapshot, start_incremental_snapshot
from vetload.streaming.workload_stream import read_latest_totals, start_workload_stream


def _run_folder(spark: SparkSession, kind: str) -> str:
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def clinical_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct sales fact, document dates 2023-01-01 to the run time."""
    return sales_extract(read_tables(spark, tables_dir, SALES_TABLES))


def clinical_sales_by_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameterised sales fact with default dates (2023-01-01 to today)."""
    return sales_extract_params(read_tables(spark, tables_dir, SALES_TABLES))


def hospital_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay with centre code, ward name and ward type, newest admission first."""
    t = read_tables(spark, tables_dir, STAY_TABLES)
    return stays_extract(t["stay"], t["company"], t["ward"])


def sales_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract once, save a timestamped snapshot, return the saved rows."""
    return R.extract_to_snapshot(read_tables(spark, tables_dir, SALES_TABLES),
                                 _run_folder(spark, "snapshots"))


def prepared_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact prepared for reporting (class, hours, year, month)."""
    return prepare_sales(clinical_sales(spark, tables_dir))


def sales_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class counts and hours by clinic and month of the prepared sales fact."""
    return R.class_reports(prepared_sales(spark, tables_dir))


def sales_overall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and hours by clinic and month across all classes; writes the overall matrices."""
    prepared = prepared_sales(spark, tables_dir)
    run_dir = _run_folder(spark, "reports")
    long_path = f"{run_dir}/_long_overall"
    R.overall_report(prepared).write.option("compression", "snappy").parquet(long_path)
    overall = spark.read.parquet(long_path)
    R.write_overall_matrices(overall, run_dir)
    return overall


def imaging_slice(spark: SparkSession, tables_dir: str, label: str = "Imagem") -> DataFrame:
    """The per-class report rows of one class (imaging by default)."""
    return class_slice(sales_class_report(spark, tables_dir), label)


def sales_extract_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract, save a snapshot, prepare it and write per-class matrices."""
    return R.extract_and_report(read_tables(spark, tables_dir, SALES_TABLES),
                                _run_folder(spark, "snapshots"), _run_folder(spark, "reports"))


def product_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved query over all product lines, its result saved and reported per class."""
    tables = read_tables(spark, tables_dir, ("doc_header", "doc_line", "company", "product", "product_group"))
    return R.query_and_report(tables, "product_lines_query.sql", _run_folder(spark, "snapshots"), _run_folder(spark, "reports"))


def sales_extract_by_dates_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameterised extract, saved, prepared and reported per class."""
    return R.extract_params_and_report(read_tables(spark, tables_dir, SALES_TABLES),
                                       _run_folder(spark, "snapshots"), _run_folder(spark, "reports"))


def saved_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bundled saved query (the sales extract) run by Spark SQL over the tables."""
    return run_saved_query(spark, read_tables(spark, tables_dir, SALES_TABLES))


def _matrices_long(spark: SparkSession, datasets: dict[str, str], fmt: str) -> DataFrame:
    """Written matrices read back and unpivoted to ``dataset, Centro, Periodo, valor``."""
    parts = []
    for name, path in sorted(datasets.items()):
        m = read_matrix(spark, path, fmt)
        periods = [c for c in m.columns if c != CENTRE]
        if not periods:
            continue
        long = m.unpivot(CENTRE, periods, PERIOD, "valor").select(
            F.lit(name).alias("dataset"), F.col(CENTRE).cast("string").alias(CENTRE), PERIOD,
            F.col("valor").cast("decimal(20,2)").alias("valor"))
        parts.append(long)
    if not parts:
        return spark.createDataFrame([], "dataset string, Centro string, Periodo string, valor decimal(20,2)")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exported_matrices(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write each class's count and hours matrices of the saved snapshot under a run
    folder, then read them back as ``dataset, Centro, Periodo, valor``."""
    snap = read_snapshot(spark, table_path(tables_dir, "invoice_snapshot"))
    _, run = R.report_from_prepared(spark, prepare_sales(snap), _run_folder(spark, "reports"), fmt=fmt)
    return _matrices_long(spark, run.datasets, fmt)


def exported_matrices_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`exported_matrices`, written as CSV files with a header."""
    return exported_matrices(spark, tables_dir, fmt="csv")


def snapshot_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the snapshot table as a new timestamped Snappy Parquet snapshot and read it back."""
    snap = read_snapshot(spark, table_path(tables_dir, "invoice_snapshot"))
    path = write_snapshot(snap, _run_folder(spark, "snapshots"))
    return read_snapshot(spark, path) if path else snap.limit(0)


def saved_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved invoice snapshot (nanosecond timestamps are handled)."""
    return read_snapshot(spark, table_path(tables_dir, "invoice_snapshot"))


def incremental_sales_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the invoice lines into a fresh snapshot until all are consumed; return it."""
    base = _run_folder(spark, "streams")
    query = start_incremental_snapshot(spark, tables_dir, f"{base}/snapshot", f"{base}/checkpoint")
    query.awaitTermination()
    return read_incremental_snapshot(spark, f"{base}/snapshot")


def streamed_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the snapshot rows into running per-class totals; return the final table."""
    base = _run_folder(spark, "streams")
    query = start_workload_stream(spark, tables_dir, f"{base}/totals", f"{base}/checkpoint")
    query.awaitTermination()
    return read_latest_totals(spark, f"{base}/totals")


def hospital_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, animals, open stays and nights per centre, ward type and admission month."""
    t = read_tables(spark, tables_dir, STAY_TABLES)
    return stay_occupancy(t["stay"], t["company"], t["ward"])


def late_invoice_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per centre and month, and those entered more than a week late."""
    t = read_tables(spark, tables_dir, ("doc_header", "company"))
    return late_entries(t["doc_header"], t["company"])


def sales_value_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale value, list value and discounts per class, centre and month of the prepared extract."""
    return sales_value_report(prepared_sales(spark, tables_dir))


def class_hours_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's share of its clinic's monthly hours in the prepared extract, and the
    change in its hours from the previous calendar month."""
    return indicators.class_hours_share(R.class_reports(prepared_sales(spark, tables_dir)))


def top_products_by_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the most standard hours per clinic and month of the prepared extract."""
    return indicators.top_products_by_hours(prepared_sales(spark, tables_dir))


def hospital_census_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays present, admissions and discharges per day, centre and ward type."""
    t = read_tables(spark, tables_dir, STAY_TABLES)
    return hospital_census(t["stay"], t["company"], t["ward"])


def audited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line accounted for: in the sales extract, or the first reason against."""
    names = ("doc_header", "doc_line", "company", "price_list", "product", "product_group")
    return line_audit(read_tables(spark, tables_dir, names))


def snapshot_against_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workload report of the saved snapshot compared with that of a fresh extract."""
    return compare_reports(R.class_reports(prepare_sales(saved_snapshot(spark, tables_dir))),
                           sales_class_report(spark, tables_dir))


def busiest_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most procedures under way at once, per centre, class and day of the prepared extract."""
    return procedure_peaks(prepared_sales(spark, tables_dir))


def forecast_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard hours expected per class and centre for six months, beside those reported since."""
    return workload_forecast(R.class_reports(prepare_sales(saved_snapshot(spark, tables_dir))))


def billed_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hospital stay with what was invoiced for its animal meanwhile."""
    return stay_billing(read_tables(spark, tables_dir, ("stay", "company", "ward", "doc_header", "doc_line", "animal")))


def surgery_return_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surgeries per centre and month of the prepared extract, and those followed by a return visit."""
    return surgery_followup(prepared_sales(spark, tables_dir))
