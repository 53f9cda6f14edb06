"""Clustering of vectors around centroids, with exact integer arithmetic.

Every vector is kept twice in a row: in full, and as one small cell number per dimension.
For each centroid, tables give the least and greatest squared distance that a cell allows in
its dimension; their sums over a vector's cells enclose its distance to the centroid. Full
vectors are compared only with the centroids whose intervals overlap that of the nearest
one, so the cells decide how much work is done, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.llm.storage import write_and_read

LARGEST = 1 << 27  # components below it keep squared distances within 64 bits
SLICE = 1024  # vectors compared at a time


@dataclass
class Clusters:
    """``centroids``, one row of integers each, and ``members``: id, ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame


def integer_vectors(df: DataFrame, dimensions: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``vector``: ``floor(scale * x)`` of each component.

    Rows whose vector is NULL, has another length or a NULL or non-finite component are left out.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (df.filter(F.size(vector_col) == dimensions).filter(whole)
            .select(id_col, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


class Cells:
    """A grid of ``2 ** bits`` cells in each dimension, of about equal shares of a sample.

    The first and last cell lie outside the sample and have no outer border.
    """

    def __init__(self, sample: np.ndarray, bits: int):
        marks = np.floor(np.quantile(sample, np.linspace(0, 1, (1 << bits) - 1), axis=0)).astype(np.int64).T
        marks[:, -1] += 1  # the sample's largest value is inside
        self.marks = marks

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell number of each component."""
        cells = [np.searchsorted(m, column, side="right") for m, column in zip(self.marks, vectors.T)]
        return np.stack(cells, axis=1).astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> np.ndarray:
        """Least, then greatest squared distance to each centroid, by dimension and cell."""
        edge = np.full((len(self.marks), 1), 4 * LARGEST)
        low = np.concatenate([-edge, self.marks], axis=1)[:, :, None]
        high = np.concatenate([self.marks - 1, edge], axis=1)[:, :, None]
        at = centroids.T[:, None, :]
        least = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        return np.concatenate([least, np.maximum(abs(at - low), abs(at - high)) ** 2], axis=2)


def nearest_centroids(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray,
                      bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (ties: the first), its squared distance, and how many were compared in full."""
    k = len(centroids)
    total = np.zeros((len(cells), 2 * k), np.int64)
    for d, table in enumerate(bounds):
        total += table[cells[:, d]]
    least, most = total[:, :k], total[:, k:]
    rows, candidates = np.nonzero(least <= most.min(axis=1, keepdims=True))
    found = np.full((len(cells), k), np.iinfo(np.int64).max)
    found[rows, candidates] = ((vectors[rows] - centroids[candidates]) ** 2).sum(axis=1)
    nearest = found.argmin(axis=1)
    return nearest, found[np.arange(len(cells)), nearest], len(rows)


def _matrix(column: pa.Array, kind: type, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, dimensions)


def _approximated(vectors: DataFrame, cells: Cells, id_col: str) -> DataFrame:
    """``id_col``, ``cells`` and ``vector``, the last two packed as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                if abs(rows).max() >= LARGEST:
                    raise ValueError(f"a scaled component is {LARGEST} or more; distances would not fit in 64 bits")
                packed = [pa.array([row.tobytes() for row in m], pa.binary()) for m in (cells.of(rows), rows.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *packed], [id_col, "cells", "vector"])

    return vectors.mapInArrow(run, f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, cells binary, vector binary")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
    """Ids, full vectors, nearest centroids and distances, ``SLICE`` rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            ids, cells, vectors = batch.slice(at, SLICE).columns
            vectors = _matrix(vectors, np.int32, centroids.shape[1])
            yield ids, vectors, *nearest_centroids(_matrix(cells, np.uint8, centroids.shape[1]), vectors, centroids, bounds)[:2]


def _moved(saved: DataFrame, centroids: np.ndarray, cells: Cells) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    bounds = cells.bounds(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, nearest, _ in _assigned(batches, centroids, bounds):
            order = np.argsort(nearest, kind="stable")
            present, first, n = np.unique(nearest[order], return_index=True, return_counts=True)
            counts[present] += n
            sums[present] += np.add.reduceat(vectors[order], first, axis=0, dtype=np.int64)
        present = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": present, "n": counts[present], "sums": pa.array(sums[present].tolist(), pa.list_(pa.int64()))})

    totals = saved.mapInArrow(run, "cluster long, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n"), *(F.sum(F.col("sums")[d]) for d in range(centroids.shape[1])))
    centroids = centroids.copy()
    for cluster, n, *sums in totals.collect():  # a row for each centroid at most
        centroids[cluster] = np.array(sums) // n
    return centroids


def cluster_vectors(vectors: DataFrame, first: Column, n_clusters: int, rounds: int, id_col: str = "vec_id",
                    bits: int = 6, sample_rows: int = 2000) -> Clusters:
    """Clusters of :func:`integer_vectors`, after so many ``rounds`` of assigning and moving centroids.

    The vectors with the smallest values of ``first`` (NULL last; ties by components) are
    the first centroids; fewer vectors than ``n_clusters`` give fewer clusters. The cells
    are fitted to the ``sample_rows`` smallest, which decides speed only. Repeated rows and
    ids each count; an empty table gives no clusters.
    """
    sample = [r.vector for r in vectors.orderBy(first.asc_nulls_last(), "vector").limit(max(sample_rows, n_clusters)).collect()]
    kind = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance long"
    if not sample:
        return Clusters(np.zeros((0, 0), np.int64), vectors.sparkSession.createDataFrame([], kind))
    cells, centroids = Cells(np.array(sample), bits), np.array(sample[:n_clusters])
    saved = write_and_read(_approximated(vectors, cells, id_col), "approximated")
    for _ in range(rounds):
        centroids = _moved(saved, centroids, cells)
    bounds = cells.bounds(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distances in _assigned(batches, centroids, bounds):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distances)], [id_col, "cluster", "distance"])

    return Clusters(centroids, saved.mapInArrow(run, kind))
