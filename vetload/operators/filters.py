"""Row filters on documents, product groups and stays.

Date filters compare the bare column with literals so that Catalyst pushes them
into the Parquet scan; code comparisons ignore case and trailing spaces, as the
source database does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.text import code_equals, code_in, contains_any

INVOICE_TYPE = "FAT"
ANNULLED_STATE = "A"
DEFAULT_START = dt.datetime(2023, 1, 1)
DEFAULT_START_DATE = dt.date(2023, 1, 1)


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal (a date means its midnight)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The run time: the given value, or the current local time fixed once per query."""
    return F.localtimestamp() if as_of is None else ntz_literal(as_of)


def is_invoice(kind: Column | str = "Documento", state: Column | str = "Estado") -> Column:
    """An invoice (``FAT``) that is not annulled (``A``); NULL type or state fails."""
    return code_equals(kind, INVOICE_TYPE) & ~code_equals(state, ANNULLED_STATE)


def filter_invoices(headers: DataFrame) -> DataFrame:
    """Keep invoices that are not annulled; all columns pass unchanged."""
    return headers.where(is_invoice("Documento", "Estado"))


def filter_date_range(df: DataFrame, column: str = "Data",
                      start: dt.datetime | str = DEFAULT_START,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """Keep rows with ``start <= column <= as_of``; as_of defaults to the run time."""
    c = F.col(column)
    return df.where((c >= ntz_literal(start)) & (c <= as_of_literal(as_of)))


def filter_date_params(df: DataFrame, column: str = "Data",
                       start: dt.date | str = DEFAULT_START_DATE,
                       end: dt.date | str | None = None) -> DataFrame:
    """Keep rows between two dates taken as midnights; end defaults to today.

    A row timed later than midnight on the end day is dropped.
    """
    c = F.col(column)
    end_ts = F.current_date().cast("timestamp_ntz") if end is None else ntz_literal(
        end if isinstance(end, (dt.date, dt.datetime)) else dt.date.fromisoformat(str(end)))
    start_ts = ntz_literal(start if isinstance(start, (dt.date, dt.datetime))
                           else dt.date.fromisoformat(str(start)))
    return df.where((c >= start_ts) & (c <= end_ts))


def filter_like_any(df: DataFrame, column: str, keywords: Iterable[str]) -> DataFrame:
    """Keep rows whose text contains any keyword, ignoring case; NULL never matches."""
    return df.where(contains_any(column, keywords))


def filter_in_list(df: DataFrame, column: str, values: Iterable[str], negate: bool = False) -> DataFrame:
    """Keep rows whose code is (or with ``negate`` is not) in the list, ignoring case and
    trailing spaces. A NULL code is dropped either way."""
    cond = code_in(column, values)
    return df.where(~cond if negate else cond)
