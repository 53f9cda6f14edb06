"""Per-class clinic-by-month counts and hours, maintained while snapshot rows stream in.

Each row is prepared on its own (class, hours, year and month are per-row
expressions), then a streaming aggregate keeps one running count and hours total per
``(Classificacao, Centro, Ano, Mes)``. There is no watermark: a late row for an old
month updates that month. The state is bounded by classes x centres x months, not
by the number of rows, so keeping every group is cheap.

The state store lives in the checkpoint folder, so a restarted query resumes from the
last committed batch without counting a row twice. Each batch writes the complete
current table to its own ``batch_id=<n>`` folder (a replay overwrites it); readers
take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.text import period_label
from vetload.operators.aggregates import CENTRE, CLASS, COUNT, HOURS, HOURS_TOTAL, MONTH, PERIOD, YEAR
from vetload.plans.prepare import prepare_sales
from vetload.sources.tables import stream_table

BATCH_PARTITION = "batch_id"
TOTALS_FILES = 8  # of a batch, at most
REPORT_COLUMNS = (CLASS, CENTRE, YEAR, MONTH, PERIOD, COUNT, HOURS_TOTAL)


def running_totals(snapshot_rows: DataFrame) -> DataFrame:
    """Streaming aggregate of prepared rows; rows with a NULL key are left out."""
    prepared = prepare_sales(snapshot_rows)
    keep = (F.col(CLASS).isNotNull() & F.col(CENTRE).isNotNull() & F.col(YEAR).isNotNull()
            & F.col(MONTH).isNotNull())
    return (prepared.where(keep)
            .groupBy(CLASS, CENTRE, YEAR, MONTH)
            .agg(F.count(F.lit(1)).alias(COUNT),
                 F.coalesce(F.sum(HOURS), F.lit(0)).cast("decimal(14,2)").alias(HOURS_TOTAL)))


def write_totals(output_path: str):
    """The ``foreachBatch`` function that saves the complete table of one batch."""
    def write(totals: DataFrame, batch_id: int) -> None:
        (totals.select(CLASS, CENTRE, YEAR, MONTH, period_label(YEAR, MONTH).alias(PERIOD), COUNT, HOURS_TOTAL)
         # a shuffle, as coalesce would run all state partitions in its few tasks
         .repartition(TOTALS_FILES, CENTRE, YEAR, MONTH)
         .write.mode("overwrite").option("compression", "snappy")
         .parquet(f"{output_path.rstrip('/')}/{BATCH_PARTITION}={batch_id}"))
    return write


def start_workload_stream(spark: SparkSession, tables_dir: str, output_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None):
    """Start the streaming report over ``invoice_snapshot`` files; return the query."""
    rows = stream_table(spark, tables_dir, "invoice_snapshot", max_files_per_trigger)
    writer = (running_totals(rows).writeStream
              .outputMode("complete")
              .foreachBatch(write_totals(output_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest complete table written by the streaming report."""
    stored = spark.read.parquet(output_path)
    newest = stored.agg(F.max(BATCH_PARTITION)).first()[0]
    return stored.where(F.col(BATCH_PARTITION) == newest).select(*REPORT_COLUMNS)
