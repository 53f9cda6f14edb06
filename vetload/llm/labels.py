"""Labelled rows for training: a fixed split by id and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept out of training: a fifth of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def training_rows(documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                  id_col: str = "doc_id", balanced: bool = False) -> DataFrame:
    """At most ``max_rows`` labelled documents that are not held out, chosen by hash.

    The documents' columns and ``label`` (double, 0 or 1). ``balanced`` takes at most half
    of the rows from each label. The chosen ids are few, so they are sent to the documents
    rather than the other way round.
    """
    known = (labels.filter(F.col(label_col).isNotNull() & ~held_out(id_col))
             .select(F.col(id_col), F.col(label_col).cast("double").alias("label")))

    def first(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(F.xxhash64(id_col), id_col).limit(n)

    if balanced:
        chosen = first(known.filter("label = 1"), max_rows // 2).union(first(known.filter("label = 0"), max_rows // 2))
    else:
        chosen = first(known, max_rows)
    return documents.drop("label").join(F.broadcast(chosen), id_col)
