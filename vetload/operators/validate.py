"""Input checks and by-name column choices.

All checks read the schema only, except the emptiness test, which reads at most one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

REQUIRED_FOR_CLASSES = ("Secao", "Familia")
CENTRE_COLUMN = "Centro"
CENTRE_HINTS = ("centr", "unit")
MEASURE_COLUMN = "hora"
MEASURE_HINTS = ("hora", "time", "duracao")
MEASURE_FALLBACK = "ValorVenda"
CLASS_COLUMN = "Classificacao"


class InputError(ValueError):
    """The input cannot be processed: it is empty or lacks a required column."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """The required columns that ``df`` lacks, in the order given."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_FOR_CLASSES,
                    allow_empty: bool = False) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`InputError` when a required column is
    missing (naming it) or, unless ``allow_empty``, when ``df`` has no rows."""
    missing = missing_columns(df, required)
    if missing:
        raise InputError(f"missing required column(s): {', '.join(missing)}; "
                         f"available: {', '.join(df.columns)}")
    if not allow_empty and df.isEmpty():
        raise InputError("input has no rows")
    return df


def resolve_centre(columns: Iterable[str]) -> str:
    """The column that identifies the clinic: ``Centro``, else the first column whose name
    contains ``centr`` or ``unit`` in any case, else ``Classificacao``."""
    columns = list(columns)
    if CENTRE_COLUMN in columns:
        return CENTRE_COLUMN
    for name in columns:
        low = name.lower()
        if any(h in low for h in CENTRE_HINTS):
            return name
    return CLASS_COLUMN


def resolve_measure(schema: StructType) -> tuple[str, bool]:
    """The column summed as hours and whether its values need parsing as money text.

    ``hora``, else the first column whose name contains ``hora``, ``time`` or ``duracao``
    in any case, else ``ValorVenda``, else the first numeric column.
    """
    names = [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    chosen = None
    if MEASURE_COLUMN in names:
        chosen = MEASURE_COLUMN
    else:
        for name in names:
            if any(h in name.lower() for h in MEASURE_HINTS):
                chosen = name
                break
    if chosen is None and MEASURE_FALLBACK in names:
        chosen = MEASURE_FALLBACK
    if chosen is None:
        for f in schema.fields:
            if isinstance(f.dataType, NumericType):
                chosen = f.name
                break
    if chosen is None:
        raise InputError("no column can serve as the hours measure")
    return chosen, not isinstance(types[chosen], NumericType)
