"""Neighbours equal a brute-force search, ties included."""

import random

import numpy as np

from vetload.llm.vector_search import nearest_codes, nearest_vectors


def test_same_as_brute_force(spark):
    rng = random.Random(7)
    codes = {}
    for i in range(3000):
        near = codes[rng.randrange(i)] if i and rng.random() < 0.7 else rng.getrandbits(64)
        codes[i] = near ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randint(0, 12))})
    rows = [(i, c - (1 << 64) if c >> 63 else c, "clash") for i, c in codes.items()]
    df = spark.createDataFrame(rows, "vec_id long, code long, rank string")
    got = {}
    for r in nearest_codes(df, df.filter("vec_id % 20 = 0"), k=7, shard_rows=1100, block_rows=60).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.distance, r.neighbour_id)
    assert set(got) == set(range(0, 3000, 20))
    for q, found in got.items():
        want = sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:7]
        assert [found[n] for n in range(1, 8)] == want


def test_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 64)).astype(np.float32)  # without clusters, the hardest case
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(df, df.filter("vec_id % 20 = 0"), shard_rows=1500, block_rows=90).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.neighbour_id, r.distance))
    assert set(found) == set(range(0, 4000, 20))
    hits = 0
    for q, rows in found.items():
        distance = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(axis=1))
        assert [n for n, _, _ in sorted(rows)] == list(range(1, 11))
        assert all(abs(distance[i] - d) < 1e-9 for _, i, d in rows)
        hits += len({i for _, i, _ in rows} & set(np.argsort(distance)[1:11].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.5, None]), (4, [float("nan"), 1.0]), (5, [0.5, 0.0]), (6, [0.5, 0.0]), (6, [0.5, 0.0]),
            (7, [0.5]), (None, [0.5, 0.0]), (8, [float("inf"), 3.0])]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, distance string")
    found = nearest_vectors(vectors, vectors.filter("vec_id in (2, 5, 7) or vec_id is null")).orderBy("rank").collect()
    assert [(r.query_id, r.neighbour_id) for r in found] == [(5, 3), (5, 6), (5, 4), (5, 8)]
    assert [r.distance for r in found] == [0, 0, 1.25 ** 0.5, 9.25 ** 0.5]
    assert nearest_vectors(vectors.limit(0), vectors).count() == nearest_vectors(vectors, vectors.limit(0)).count() == 0


def test_null_and_repeated_ids(spark):
    codes = spark.createDataFrame([(None, 1), (1, 0), (2, 3), (2, 3), (2, 7), (20, 1), (20, 1)], "vec_id long, code long")
    found = nearest_codes(codes, codes.filter("vec_id = 20 or vec_id is null"), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(20, 1, 1, 1), (20, 2, 2, 1), (20, 3, 2, 2)]
