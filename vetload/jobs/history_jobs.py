"""Jobs over saved snapshots of different ages: import, merge, and refreshed reports.

Each job takes a session and the folder holding the tables and returns the saved rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.datetime import drop_timezone
from vetload.plans.history import (
    CLINIC_ZONE,
    CREATION_MONTH,
    import_snapshot,
    merge_history,
    newer_rows,
    refresh_report,
    save_history,
    touched_months,
)
from vetload.plans.prepare import prepare_sales
from vetload.plans.reports import class_reports
from vetload.session import work_dir
from vetload.sources.snapshots import read_snapshot, write_snapshot
from vetload.sources.tables import read_table


def _older_and_newer(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The imported older snapshot, without the document labels that the newer one lacks, and the newer."""
    older = read_table(spark, tables_dir, "invoice_snapshot").drop("Documento")
    return (import_snapshot(older, f"{folder}/imported", f"{folder}/rejected"),
            newer_rows(read_table(spark, tables_dir, "zoned_snapshot")))


def imported_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older text snapshot in typed columns, each row once; unreadable rows are set aside."""
    folder = f"{work_dir(spark)}/history/{uuid.uuid4().hex}"
    return import_snapshot(read_table(spark, tables_dir, "invoice_snapshot"), f"{folder}/imported", f"{folder}/rejected")


def merged_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older snapshot with the dates that the newer one covers replaced by it."""
    folder = f"{work_dir(spark)}/history/{uuid.uuid4().hex}"
    older, newer = _older_and_newer(spark, tables_dir, folder)
    return save_history(merge_history(older, newer), f"{folder}/merged").drop(CREATION_MONTH)


def refreshed_workload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report on the older snapshot, merge the newer one in, and recompute the months it touches."""
    folder = f"{work_dir(spark)}/history/{uuid.uuid4().hex}"
    older, newer = _older_and_newer(spark, tables_dir, folder)
    report = class_reports(prepare_sales(older))
    before = write_snapshot(report, f"{folder}/reports", name="before", skip_empty=False)
    history = save_history(merge_history(older, newer), f"{folder}/merged")
    refreshed = refresh_report(read_snapshot(spark, before), history, touched_months(older, newer))
    return read_snapshot(spark, write_snapshot(refreshed, f"{folder}/reports", name="refreshed", skip_empty=False))


def newer_snapshot_in_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newer snapshot, whose times are instants, with the clinics' local times instead."""
    return drop_timezone(read_table(spark, tables_dir, "zoned_snapshot"), CLINIC_ZONE)
