"""Clusters equal a plain computation with whole numbers, whatever the cells."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vetload.llm.centroids import Cells, cluster_vectors, integer_vectors, nearest_centroids
from vetload.llm.jobs import clustered_vectors


def plain_clusters(vectors, centroids, rounds):
    """Members [(cluster, distance)] and centroids after the rounds."""
    vectors, centroids = np.array(vectors), np.array(centroids)
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            for k in set(nearest.tolist()):
                centroids[k] = vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
    return list(zip(nearest.tolist(), distances.min(axis=1).tolist())), centroids


@pytest.mark.parametrize("bits", [2, 4, 6])
def test_cells_never_change_the_nearest(bits):
    rng = np.random.default_rng(bits)
    centres = rng.integers(-300, 300, (12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.integers(-40, 40, (3000, 16))
    vectors[:5] *= 1000  # far outside the sample
    cells, centroids = Cells(vectors[100:600], bits), np.concatenate([centres, centres[:2]])
    nearest, distance, compared = nearest_centroids(cells.of(vectors), vectors, centroids, cells.bounds(centroids))
    want = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (nearest == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()
    if bits > 2:
        assert compared < 0.4 * want.size  # most centroids are ruled out by the cells


def test_small_table_with_odd_rows(spark):
    rows = [(i, [float(i % 7), float(i % 5) / 3, -0.001], 1) for i in range(60)]
    rows += [(3, [3.0, 1.0, -0.001], 1)] * 4 + [(None, [1.0, 1.0, 1.0], 1)]
    odd = [(90, None, 1), (91, [1.0], 1), (92, [1.0, None, 2.0], 1), (93, [1.0, math.nan, 2.0], 1), (94, [math.inf, 0.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(integer_vectors(df, 3, 256), F.col("vec_id"), n_clusters=6, rounds=3)
    vectors = [[math.floor(256 * x) for x in v] for _, v, _ in rows]
    start = sorted(((i is None, i, v) for (i, _, _), v in zip(rows, vectors)), key=lambda x: (x[0], x[1] or 0, x[2]))
    members, centroids = plain_clusters(vectors, [v for _, _, v in start[:6]], 3)
    assert (found.centroids == centroids).all()
    assert sorted(map(str, map(tuple, found.members.collect()))) == sorted(str((i, *m)) for (i, _, _), m in zip(rows, members))


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])] * 2, "vec_id long, embedding array<float>")
    found = cluster_vectors(integer_vectors(df, 2, 1), F.col("vec_id"), n_clusters=40, rounds=2)
    assert found.centroids.tolist() == [[1, 2], [1, 2]] and [tuple(r) for r in found.members.collect()] == [(1, 0, 0)] * 2
    assert cluster_vectors(integer_vectors(df, 3, 1), F.col("vec_id"), n_clusters=4, rounds=2).members.count() == 0


def test_job_on_odd_rows(spark, odd_dir):
    rows = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
            if r.embedding is not None and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)}
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    members, centroids = plain_clusters([rows[i] for i in ids], [rows[i] for i in ids[:40]], 5)
    got = {r.vec_id: r for r in clustered_vectors(spark, odd_dir).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == dict(zip(ids, members))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    for r in got.values():
        assert r.centroid_sha256 == digests[r.cluster] and r.inertia == sum(d for _, d in members)
        assert r.cluster_inertia == sum(d for k, d in members if k == r.cluster)
