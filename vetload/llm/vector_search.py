"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

A code is cut into segments of 16 bits, each with its own index. With s segments, codes
within distance s(r + 1) - 1 of a query agree with it up to r bits in at least one segment,
so looking up all segment values up to radius r finds them all. The radius grows until the
k-th distance found is covered by that guarantee.

Vectors are searched by long codes, one bit for each of many random planes; the nearest
codes are then put in order by the vectors' true distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16
MASKS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), r)], np.int64) for r in range(SEGMENT_BITS + 1)]
QUERIES_AT_ONCE = 64
SCAN_SHARE = 16  # once a radius looks at more than this part of all codes, looking at each of them is less work


def search_codes(ids: np.ndarray, codes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """The k nearest codes for each query other than its own id; ties go to smaller ids.

    Codes and queries are rows of 64-bit words. Returns rows of query, distance, id and
    place, where query and place are positions in the input.
    """
    parts, asked = codes.view("<u2").astype(np.int64), queries.view("<u2").astype(np.int64)
    segments = parts.shape[1]
    indexes = []
    for own in parts.T:
        order = np.argsort(own, kind="stable")
        indexes.append((order, np.searchsorted(own[order], np.arange((1 << SEGMENT_BITS) + 1))))
    found = [np.empty((0, 4), np.int64)]

    def verify(q: np.ndarray, c: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Add candidates to the best rows and keep k for each query."""
        apart = ids[c] != query_ids[q]
        q, c = q[apart], c[apart]
        distance = np.bitwise_count(codes[c] ^ queries[q]).sum(axis=1, dtype=np.int64)
        rows = np.concatenate((best, np.stack((q, distance, ids[c], c), axis=1)))
        rows = rows[np.lexsort(rows.T[::-1])]
        rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))] if len(rows) else rows
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        return rows[np.arange(len(rows)) - first < k]

    def near(q: int) -> np.ndarray:
        """Places of all codes up to the k-th distance from a query."""
        distance = np.bitwise_count(codes ^ queries[q]).sum(axis=1, dtype=np.int64)
        others = distance[ids != query_ids[q]]
        return np.flatnonzero(distance <= np.partition(others, k - 1)[k - 1]) if len(others) > k else np.arange(len(codes))

    for at in range(0, len(queries), QUERIES_AT_ONCE):
        active, best = np.arange(at, min(at + QUERIES_AT_ONCE, len(queries))), found[0]
        for r in range(SEGMENT_BITS + 1):
            values = [(asked[active, s][:, None] ^ MASKS[r]).ravel() for s in range(segments)]
            counts = [starts[v + 1] - starts[v] for v, (_, starts) in zip(values, indexes)]
            if (sum(n.sum() for n in counts) + sum(map(len, values))) * SCAN_SHARE >= len(codes) * len(active):
                places = [near(q) for q in active]
                best = verify(np.repeat(active, [len(p) for p in places]), np.concatenate(places), best)
                break
            for v, n, (order, starts) in zip(values, counts, indexes):
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[v], n)
                best = verify(np.repeat(np.repeat(active, len(MASKS[r])), n), order[place], best)
            covered = best[best[:, 1] <= segments * (r + 1) - 1, 0]
            active = active[np.bincount(covered - at, minlength=QUERIES_AT_ONCE)[active - at] < k]
            if not len(active):
                break
        found.append(best)
    return np.concatenate(found)


def _search_in_shards(base: DataFrame, queries: DataFrame, k: int, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                      distance_type: str, shard_rows: int, block_rows: int) -> DataFrame:
    """Search every block of queries in every shard of ``base`` and keep the k nearest of all shards.

    Both have columns ``id``, ``kind`` (only rows of one kind are compared) and ``value``.
    """
    base, queries = (df.filter("id is not null").distinct() for df in (base, queries))
    shards = max(1, math.ceil(base.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    def run(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []}, dtype="int64")
        return search(own, asked)

    group = ["shard", "block", "kind"]
    found = (dealt(base, "shard", shards, "block", blocks).groupBy(*group)
             .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*group))
             .applyInPandas(run, f"query_id long, neighbour_id long, distance {distance_type}"))
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                  shard_rows: int = 100_000, block_rows: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``neighbour_id`` and ``distance`` in bits.

    Both inputs have a whole-numbered id and a 64-bit ``code``. A query never finds its own
    id. Rows without an id are left out; a repeated id is found once for each distance that
    its codes have.
    """
    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, query_ids = own["id"].to_numpy(), asked["id"].to_numpy()
        rows = search_codes(ids, own[["value"]].to_numpy().view(np.uint64), query_ids, asked[["value"]].to_numpy().view(np.uint64), k)
        return pd.DataFrame({"query_id": query_ids[rows[:, 0]], "neighbour_id": rows[:, 2], "distance": rows[:, 1]})

    base, queries = (df.select(F.col(id_col).alias("id"), F.lit(0).alias("kind"), F.col("code").alias("value")) for df in (codes, queries))
    return _search_in_shards(base, queries, k, search, "long", shard_rows, block_rows)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, bits: int = 1024, candidates: int = 200,
                    id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 5,
                    shard_rows: int = 50_000, block_rows: int = 50_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``neighbour_id`` and the Euclidean ``distance`` of the nearest vectors.

    In each shard the ``candidates`` nearest codes of ``bits`` bits (a multiple of 64) are
    found exactly and ordered by true distance. More of either find more of the true
    neighbours. Only vectors of the same length are compared. NULL and empty vectors and
    rows without an id are left out, missing and infinite numbers count as zero. A query
    never finds its own id; a repeated id is found once for each distance that it has.
    """
    def matrix(values: pd.Series) -> np.ndarray:
        return np.nan_to_num(np.stack([np.asarray(v, np.float64) for v in values]), posinf=0, neginf=0)

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, query_ids = own["id"].to_numpy(), asked["id"].to_numpy()
        x, y = matrix(own["value"]), matrix(asked["value"])
        planes = np.random.default_rng(seed).normal(size=(x.shape[1], bits))

        def codes(rows: np.ndarray) -> np.ndarray:
            return np.concatenate([np.packbits(rows[i : i + 4096] @ planes > 0, axis=1) for i in range(0, len(rows), 4096)]).view(np.uint64)

        found = search_codes(ids, codes(x), query_ids, codes(y), max(k, candidates))
        q, neighbour, place = found[:, 0], found[:, 2], found[:, 3]
        distance = np.concatenate([np.sqrt(((x[place[i : i + 65536]] - y[q[i : i + 65536]]) ** 2).sum(axis=1))
                                   for i in range(0, max(1, len(q)), 65536)])
        out = pd.DataFrame({"query_id": query_ids[q], "neighbour_id": neighbour, "distance": distance})
        out = out.drop_duplicates().sort_values(["query_id", "distance", "neighbour_id"])
        return out[out.groupby("query_id").cumcount() < k]

    base, queries = (df.select(F.col(id_col).alias("id"), F.size(vector_col).alias("kind"), F.col(vector_col).alias("value"))
                     .filter("kind > 0") for df in (vectors, queries))
    return _search_in_shards(base, queries, k, search, "double", shard_rows, block_rows)
