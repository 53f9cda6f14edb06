"""Keep the sales snapshot current while invoice lines arrive as a stream.

Each micro-batch of new lines is joined with the other source tables as they stand,
projected to the sales fact and made distinct. Rows already in the snapshot are then
removed with a NULL-safe anti-join before the batch is appended.

Exactly once, across stops and restarts:

* progress (which files were consumed) lives in the query's checkpoint folder;
* a batch writes only its own partitions (``batch_id=<n>``) in dynamic-overwrite
  mode, so a batch replayed after a crash replaces its earlier partial output;
* the anti-join reads only rows of earlier batches.

A product line may arrive before its document. Lines whose document is not there yet wait
beside the snapshot, and every later batch takes them up again. New documents start a batch
of their own, so a waiting line needs no further line to be found.

The anti-join never scans the whole snapshot: the snapshot is partitioned by document
month, and a fact row can only repeat a row of the same document month, so only the
months present in the batch are read (a short, bounded list of partition values).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.operators.filters import DEFAULT_START
from vetload.operators.joins import FAMILY_KEYWORDS, SECTION_KEYWORDS, product_lines
from vetload.plans.extracts import SALES_FACT_COLUMNS, sales_extract
from vetload.sources.tables import SCHEMAS, SALES_TABLES, read_tables, stream_table

MONTH_PARTITION = "doc_month"
BATCH_PARTITION = "batch_id"
DATA_FOLDER = "data"
EMPTY_FOLDER = "empty"
WAITING_FOLDER = "waiting"


def document_month(dt_documento: str = "DtDocumento"):
    """``yyyy-MM`` of a ``dd-MM-yyyy`` document date, the snapshot's partition value."""
    c = F.col(dt_documento)
    return F.coalesce(F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2)), F.lit("none"))


def _null_safe_match(left: DataFrame, right: DataFrame, columns: Iterable[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_rows(batch_facts: DataFrame, existing: DataFrame | None,
             columns: tuple[str, ...] = SALES_FACT_COLUMNS) -> DataFrame:
    """Distinct rows of a batch that are not already in ``existing`` (NULLs equal)."""
    batch = batch_facts.select(*columns).distinct()
    if existing is None:
        return batch
    old = existing.select(*columns)
    return batch.join(old, _null_safe_match(batch, old, columns), "left_anti")


def _stored(spark: SparkSession, data_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(data_path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _existing_rows(spark: SparkSession, data_path: str, months: list[str], batch_id: int) -> DataFrame | None:
    stored = _stored(spark, data_path)
    return None if stored is None else stored.where(F.col(MONTH_PARTITION).isin(months) & (F.col(BATCH_PARTITION) < batch_id))


def lines_without_document(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Product lines whose document is not among ``headers``."""
    known = headers.select(F.col("Id").alias("IdCabecalhoDocumentoVenda"))
    return product_lines(lines).join(known, "IdCabecalhoDocumentoVenda", "left_anti").select(*SCHEMAS["doc_line"].names)


def make_batch_writer(read_others: Callable[[], dict[str, DataFrame]], snapshot_path: str,
                      as_of: dt.datetime | str | None, start: dt.datetime | str,
                      section_keywords: Iterable[str], family_keywords: Iterable[str]):
    """The ``foreachBatch`` function that appends one batch of lines to the snapshot.

    ``read_others`` gives the other source tables; each batch reads them anew, so lines
    meet documents, prices and clients that arrived after the stream was started. Every
    batch has a folder of its own, which a replay of the batch replaces. Waiting lines lie
    in two folders in turn: a batch reads the one that the batch before it wrote.
    """
    data_path = f"{snapshot_path.rstrip('/')}/{DATA_FOLDER}"
    waiting_path = f"{snapshot_path.rstrip('/')}/{WAITING_FOLDER}"

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        waiting = _stored(spark, f"{waiting_path}/{(batch_id + 1) % 2}") if batch_id else None
        lines = lines if waiting is None else lines.unionByName(waiting)
        batch_tables = read_others() | {"doc_line": lines}
        # the same listing of documents decides what is extracted and what waits
        (lines_without_document(lines, batch_tables["doc_header"])
         .write.mode("overwrite").parquet(f"{waiting_path}/{batch_id % 2}"))
        facts = (sales_extract(batch_tables, as_of=as_of, start=start, section_keywords=section_keywords,
                               family_keywords=family_keywords)
                 .withColumn(MONTH_PARTITION, document_month()))
        facts = facts.persist()
        try:
            months = [r[0] for r in facts.select(MONTH_PARTITION).distinct().collect()]
            if not months:  # an unpartitioned file keeps the columns of an empty snapshot
                (facts.select(*SALES_FACT_COLUMNS).limit(0).write.mode("overwrite")
                 .parquet(f"{snapshot_path.rstrip('/')}/{EMPTY_FOLDER}"))
            existing = _existing_rows(spark, data_path, months, batch_id)
            fresh = new_rows(facts.select(*SALES_FACT_COLUMNS, MONTH_PARTITION), existing,
                             SALES_FACT_COLUMNS + (MONTH_PARTITION,))
            # Rebalance by month: each month's new rows land in few files, and adaptive
            # execution splits a month that is unusually large instead of giving it one task.
            (fresh.hint("rebalance", MONTH_PARTITION)
             .write.mode("overwrite").option("partitionOverwriteMode", "static")
             .option("compression", "snappy")
             .partitionBy(MONTH_PARTITION).parquet(f"{data_path}/{BATCH_PARTITION}={batch_id}"))
        finally:
            facts.unpersist()

    return write_batch


def start_incremental_snapshot(spark: SparkSession, tables_dir: str, snapshot_path: str,
                               checkpoint_path: str, as_of: dt.datetime | str | None = None,
                               start: dt.datetime | str = DEFAULT_START,
                               section_keywords: Iterable[str] = SECTION_KEYWORDS,
                               family_keywords: Iterable[str] = FAMILY_KEYWORDS,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True, processing_time: str | None = None):
    """Start the stream that appends new invoice lines to the snapshot; return the query.

    ``doc_line`` files arriving in ``tables_dir`` are the stream, and new ``doc_header`` files
    start a batch too; each batch reads the other tables as they then stand. With ``available_now`` the query processes what is there and stops.
    """
    others = [t for t in SALES_TABLES if t != "doc_line"]
    lines = stream_table(spark, tables_dir, "doc_line", max_files_per_trigger)
    arrivals = stream_table(spark, tables_dir, "doc_header", max_files_per_trigger).where(F.lit(False))
    lines = lines.unionByName(arrivals.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["doc_line"])))
    writer = (lines.writeStream
              .foreachBatch(make_batch_writer(lambda: read_tables(spark, tables_dir, others), snapshot_path, as_of, start,
                                              section_keywords, family_keywords))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_incremental_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The snapshot's rows, without its partition columns; none if no line was taken yet."""
    base = snapshot_path.rstrip("/")
    stored = _stored(spark, f"{base}/{DATA_FOLDER}")
    if stored is None:
        stored = spark.read.parquet(f"{base}/{EMPTY_FOLDER}")
    return stored.select(*SALES_FACT_COLUMNS)
