"""One sales history from snapshots of different ages, and reports kept up to date with it.

An older job saved its snapshots as text; :func:`import_snapshot` reads them into typed
columns and sets unreadable rows aside. A newer job saves typed rows with times as instants.
:func:`merge_history` lets a newer snapshot replace the dates that it covers, and
:func:`refresh_report` then recomputes a saved workload report only for the months of
creation that the merge touched. Saved histories lie in a folder for each such month, so a
refresh reads no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vetload.functions.datetime import drop_timezone, parse_timestamp_text
from vetload.functions.text import period_label, strip_white_space, strip_zone_suffix
from vetload.operators.aggregates import PERIOD
from vetload.plans.prepare import CREATED, EXECUTED, SALE_VALUE, fill_zero, prepare_sales
from vetload.plans.reports import class_reports
from vetload.sources.snapshots import write_snapshot

DOCUMENT_DATE = "DtDocumento"
REASON = "Motivo"
CREATION_MONTH = "MesCriacao"
RECOMPUTED = "Recalculado"
CLINIC_ZONE = "America/Sao_Paulo"


def parse_date_text(c: Column | str) -> Column:
    """``dd-MM-yyyy`` text as a date; any other text and impossible dates give NULL."""
    text = F.col(c) if isinstance(c, str) else c
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), iso.try_cast("date"))


def parse_sale_value(c: Column | str) -> Column:
    """Money text as ``decimal(18,2)``; NULL if it can't be read.

    ``R$`` and outer white space don't count. With a comma in it, points separate thousands
    and the comma is the decimal mark: ``"R$ 1.234,56"`` is 1234.56. NULL, an empty text and
    ``-`` stand for zero.
    """
    text = F.col(c) if isinstance(c, str) else c
    text = strip_white_space(F.replace(F.coalesce(text, F.lit("")), F.lit("R$"), F.lit("")))
    text = F.when(text.contains(","), F.translate(text, ",.", ".")).otherwise(text)
    readable = text.rlike(r"^[+-]?[0-9]{1,16}(\.[0-9]{1,2})?\z")
    return F.when(text.isin("", "-"), F.lit(0).cast("decimal(18,2)")).when(readable, text.try_cast("decimal(18,2)"))


def read_text_rows(df: DataFrame) -> DataFrame:
    """Each row of a text snapshot as ``texto`` (as stored), ``linha`` (typed) and ``Motivo``.

    ``Motivo`` names the columns whose text can't be read, or is NULL. Columns other than
    the two times, the document date and the sale value pass unchanged into ``linha``.
    """
    typed = {
        DOCUMENT_DATE: parse_date_text(DOCUMENT_DATE),
        CREATED: parse_timestamp_text(strip_zone_suffix(CREATED)),
        EXECUTED: parse_timestamp_text(EXECUTED),
        SALE_VALUE: parse_sale_value(SALE_VALUE),
    }
    unread = F.concat_ws(", ", *(F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in typed.items()))
    return df.select(F.struct(*df.columns).alias("texto"),
                     F.struct(*(typed.get(c, F.col(c)).alias(c) for c in df.columns)).alias("linha"),
                     F.nullif(unread, F.lit("")).alias(REASON))


def import_snapshot(df: DataFrame, snapshot_root: str, rejected_root: str, name: str | None = None) -> DataFrame:
    """Save the distinct typed rows of a text snapshot; returns the saved rows.

    Rows with an unreadable text are saved as they are under ``rejected_root``, repeats
    included, with the reason in ``Motivo``. The snapshot is read once, and a second time
    only if it has such rows. Nothing is saved for a part without rows.
    """
    seen = Observation()
    read = read_text_rows(df)
    counted = read.observe(seen, F.count_if(F.col(REASON).isNotNull()).alias("rejected"))
    typed = counted.filter(F.col(REASON).isNull()).select("linha.*").distinct()
    path = write_snapshot(typed, snapshot_root, name=name)
    if seen.get["rejected"]:
        write_snapshot(read.filter(F.col(REASON).isNotNull()).select("texto.*", REASON), rejected_root, name=name)
    return typed.limit(0) if path is None else df.sparkSession.read.schema(typed.schema).parquet(path)


def newer_rows(df: DataFrame, zone: str = CLINIC_ZONE) -> DataFrame:
    """A zone-aware snapshot in the types of an imported one: distinct rows with wall-clock times.

    Missing sale values are zero; rows without a readable document date are left out.
    """
    dated = fill_zero(drop_timezone(df, zone)).withColumn(DOCUMENT_DATE, parse_date_text(DOCUMENT_DATE))
    return dated.filter(F.col(DOCUMENT_DATE).isNotNull()).distinct()


def covered_dates(newer: DataFrame) -> Column:
    """Whether a row's document date lies within those of ``newer``, first and last included.

    False for a row without a date, and for all rows if ``newer`` has none.
    """
    first, last = newer.agg(F.min(DOCUMENT_DATE), F.max(DOCUMENT_DATE)).first()
    return F.lit(False) if first is None else F.coalesce(F.col(DOCUMENT_DATE).between(F.lit(first), F.lit(last)), F.lit(False))


def merge_history(older: DataFrame, newer: DataFrame) -> DataFrame:
    """All ``newer`` rows, and the ``older`` ones dated outside the span that those cover.

    Both have distinct rows, and so has the result. Merging the same newer rows into it
    again changes nothing.
    """
    return older.filter(~covered_dates(newer)).unionByName(newer)


def save_history(history: DataFrame, root: str, name: str | None = None) -> DataFrame:
    """Save a history with a folder for each month of creation; returns the saved rows.

    They have the month as text in one more column, ``MesCriacao``.
    """
    monthly = history.withColumn(CREATION_MONTH, period_label(F.year(CREATED), F.month(CREATED)))
    path = write_snapshot(monthly.hint("rebalance", CREATION_MONTH), root, name=name, partition_by=[CREATION_MONTH])
    return monthly.limit(0) if path is None else history.sparkSession.read.schema(monthly.schema).parquet(path)


def touched_months(older: DataFrame, newer: DataFrame) -> list[str]:
    """Months of creation of all newer rows and of the older rows that they replace.

    There are no more than calendar months, so the driver can hold them.
    """
    month = period_label(F.year(CREATED), F.month(CREATED)).alias(PERIOD)
    months = newer.select(month).union(older.filter(covered_dates(newer)).select(month)).distinct()
    return sorted(r[0] for r in months.collect() if r[0] is not None)


def refresh_report(saved: DataFrame, history: DataFrame, months: list[str]) -> DataFrame:
    """The workload report of a saved ``history``, recomputed for some months only.

    ``saved`` is the report from before the merge and gives all other months.
    ``Recalculado`` tells which rows are new.
    """
    again = class_reports(prepare_sales(history.filter(F.col(CREATION_MONTH).isin(months)).drop(CREATION_MONTH)))
    kept = saved.drop(RECOMPUTED).filter(~F.col(PERIOD).isin(months))
    return kept.withColumn(RECOMPUTED, F.lit(False)).unionByName(again.withColumn(RECOMPUTED, F.lit(True)))
