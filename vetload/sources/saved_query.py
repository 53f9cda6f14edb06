"""Queries kept as UTF-8 ``.sql`` files, run by Spark SQL over registered tables.

Two queries are bundled beside this module and found by their file name: the sales extract
(``sales_extract_query.sql``, the default), with named parameters ``:start`` and ``:as_of``, and
all product lines (``product_lines_query.sql``), with ``:start`` and ``:end``.
"""

from __future__ import annotations

import datetime as dt
import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from vetload.sources.tables import register_views

DEFAULT_QUERY = "sales_extract_query.sql"
DEFAULT_ARGS = {"start": "2023-01-01 00:00:00", "as_of": ""}


def read_query_text(spark: SparkSession, path: str | None = None) -> str:
    """The text of a saved query: a bundled one by its file name (the sales extract when no
    path is given), a local file, or a file on the cluster's file system."""
    bundled = resources.files("vetload.sources").joinpath(path or DEFAULT_QUERY)
    if os.path.basename(path or DEFAULT_QUERY) == (path or DEFAULT_QUERY) and bundled.is_file():
        return bundled.read_text(encoding="utf-8")
    if os.path.exists(path):
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    return spark.read.option("wholetext", "true").option("encoding", "UTF-8").text(path).first()[0]


def run_saved_query(spark: SparkSession, tables: dict[str, DataFrame], path: str | None = None,
                    args: dict[str, object] | None = None) -> DataFrame:
    """Register ``tables`` as views and run the saved query with named parameters.

    For the bundled sales extract, ``args`` may set ``start`` and ``as_of`` (timestamps or
    text); an empty ``as_of`` means the run time. Text that is no date or timestamp is an
    error.
    """
    register_views(tables)
    text = read_query_text(spark, path)
    params = dict(DEFAULT_ARGS) if path is None else {}
    for key, value in (args or {}).items():
        params[key] = value.isoformat(sep=" ") if isinstance(value, (dt.datetime, dt.date)) else value
    if path is None:
        for key in DEFAULT_ARGS:
            if params[key]:
                dt.datetime.fromisoformat(str(params[key]))
    return spark.sql(text, args=params or None)
