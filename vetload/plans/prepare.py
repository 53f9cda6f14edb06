"""Preparing the sales fact for reporting, and cleaning text-format snapshots.

Both are single projections: no shuffle, and nothing runs until the result is used
(except the zone-suffix detection of :func:`normalise_timestamps`, one aggregate pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from vetload.functions.datetime import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    as_wall_clock,
    coerce_int,
    format_timestamp,
    month_of,
    parse_timestamp_text,
    year_of,
)
from vetload.functions.text import looks_zoned, strip_zone_suffix
from vetload.operators.rules import CLASS_COLUMN, HOURS_COLUMN, service_class, standard_hours
from vetload.operators.validate import REQUIRED_FOR_CLASSES, require_columns

SALE_VALUE = "ValorVenda"
CREATED = "DataCriacao"
EXECUTED = "DataExecucao"


def fill_zero(df: DataFrame, columns: tuple[str, ...] = (SALE_VALUE,)) -> DataFrame:
    """Replace missing values with zero in the listed columns that exist.

    A numeric column gets a 0 of its own type; a text column gets ``"0"``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name in columns and isinstance(types[name], NumericType):
            out.append(F.coalesce(F.col(name), F.lit(0).cast(types[name])).alias(name))
        elif name in columns and isinstance(types[name], StringType):
            out.append(F.coalesce(F.col(name), F.lit("0")).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def prepare_sales(df: DataFrame, created_format: str | None = None) -> DataFrame:
    """Prepare a sales fact for reporting.

    Missing sale values become zero; ``DataCriacao`` becomes a wall-clock timestamp
    (text is parsed as ISO text, or with the Spark pattern ``created_format``; bad text
    gives NULL) and ``Ano``/``Mes`` are its year and month;
    ``Classificacao`` is added unless present, then ``hora``. An input that already has
    ``hora`` is returned unchanged, so preparing twice equals preparing once.
    """
    if HOURS_COLUMN in df.columns:
        return df
    if CLASS_COLUMN not in df.columns:
        require_columns(df, REQUIRED_FOR_CLASSES, allow_empty=True)
    out = fill_zero(df)
    if CREATED in out.columns:
        out = out.withColumn(CREATED, as_wall_clock(out, CREATED, fmt=created_format))
    if CLASS_COLUMN not in out.columns:
        out = out.withColumn(CLASS_COLUMN, service_class("Secao", "Familia"))
    if CREATED in out.columns:
        out = out.withColumn("Ano", year_of(CREATED)).withColumn("Mes", month_of(CREATED))
    centre = "Centro" if "Centro" in out.columns else None
    return out.withColumn(HOURS_COLUMN, standard_hours(CLASS_COLUMN, "Secao", "Familia", centre))


def zoned_text_columns(df: DataFrame) -> list[str]:
    """Text columns in which any non-NULL value contains ``-03``, ``+00`` or ``GMT``.

    One aggregate pass over the table (partial aggregation, one row per partition).
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return []
    flags = df.agg(*[F.coalesce(F.bool_or(looks_zoned(c)), F.lit(False)).alias(c) for c in text_cols]).first()
    return [c for c in text_cols if flags[c]]


def normalise_timestamps(df: DataFrame, treated: list[str] | None = None) -> DataFrame:
    """Clean a text-format snapshot.

    Zone suffixes are cut from every text column that carries them (detected over the
    whole column unless ``treated`` names the columns); ``DataCriacao`` is then parsed as
    wall-clock time (NULL when it fails); ``DataExecucao`` stays text; ``Ano`` and ``Mes``
    are the creation year and month, 2023 and 1 when the time is missing.
    """
    if treated is None:
        treated = zoned_text_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in treated:
            c = strip_zone_suffix(c)
        if name == CREATED:
            if isinstance(types[name], StringType):
                c = parse_timestamp_text(c)
            elif isinstance(types[name], TimestampType):
                c = c.cast("timestamp_ntz")
        elif name == EXECUTED and isinstance(types[name], (TimestampType, TimestampNTZType)):
            c = format_timestamp(c)
        if name in ("Ano", "Mes"):
            if CREATED in df.columns:
                continue
            c = coerce_int(c, DEFAULT_YEAR if name == "Ano" else DEFAULT_MONTH)
        cols.append(c.alias(name))
    out = df.select(*cols)
    if CREATED in out.columns:
        out = (out.withColumn("Ano", F.coalesce(year_of(CREATED), F.lit(DEFAULT_YEAR)))
               .withColumn("Mes", F.coalesce(month_of(CREATED), F.lit(DEFAULT_MONTH))))
    return out
