"""Text quality by a factorisation machine over hashed words and structure statistics.

The score of a text is a linear term plus the products of all pairs of its features, each
weighed by the inner product of two short vectors. The sum over all pairs needs linear
time only: half of (squared sum minus sum of squares), dimension by dimension.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vetload.llm.labels import training_rows

BUCKETS = 1 << 16
MAX_CACHED = 400_000
# Classes of bytes whose share in a text is a feature.
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>{}[]~^=_+\\/@", b"0123456789", b"!?", b".,;:", b" ", b"\n")
N_STATISTICS = len(BYTE_CLASSES) + 7


class _Buckets(dict):
    def __missing__(self, word: str) -> int:
        at = N_STATISTICS + crc32(word.encode()) % BUCKETS
        if len(self) < MAX_CACHED and len(word) < 100:
            self[word] = at
        return at


_buckets = _Buckets()
_CLASS_TABLE = np.array([[b in c for c in BYTE_CLASSES] for b in range(256)], np.float64)


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; ``n_chars`` is the stored length, if known."""
    text = text or ""
    raw = np.frombuffer(text.encode(), np.uint8)
    words = text.lower().split()
    counts = Counter(words)
    lines = text.split("\n")
    n, size = max(1, len(words)), max(1, len(raw))
    # how much of the text repeats: distinct neighbours are nearly as many as words in prose
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    statistics = np.concatenate((
        np.minimum(1.0, 4 * (np.bincount(raw, minlength=256) @ _CLASS_TABLE) / size),
        [1.0, math.log1p(len(words)) / 10, len(counts) / n, pairs, 1 - len(set(lines)) / len(lines),
         min(1.0, len(text) / n / 20), math.log1p(max(0.0, n_chars or 0.0)) / 12]))
    values = np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)))
    places = np.fromiter(map(_buckets.__getitem__, counts), np.int64, len(counts))
    return (np.concatenate((np.arange(N_STATISTICS), places)),
            np.concatenate((statistics, values / max(1e-9, math.sqrt(values @ values)))))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one per feature
    vectors: np.ndarray  # features x dimensions

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        scaled = self.vectors[places] * values[:, None]
        pairs = (scaled.sum(axis=0) ** 2 - (scaled ** 2).sum(axis=0)).sum() / 2
        z = self.bias + self.weights[places] @ values + pairs
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, float]], dimensions: int = 6, rounds: int = 40,
        rate: float = 0.05, shrink: float = 1e-5, seed: int = 1) -> FactorisationMachine:
    """Train on (places, values, label) rows with Adam; no rows give a constant score of 0.5."""
    size = N_STATISTICS + BUCKETS
    theta = np.random.default_rng(seed).normal(0, 0.02, (size, dimensions + 1)).astype(np.float32)
    theta[:, 0] = 0
    bias = 0.0
    if rows:
        places = np.concatenate([r[0] for r in rows])
        values = np.concatenate([r[1] for r in rows]).astype(np.float32)
        labels = np.array([r[2] for r in rows])
        starts = np.cumsum([0, *(len(r[0]) for r in rows[:-1])])
        row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        used, places = np.unique(places, return_inverse=True)
        own = theta[used]
        mean, spread = np.zeros_like(own), np.zeros_like(own)
        for step in range(1, rounds + 1):
            scaled = own[places] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            squares = np.add.reduceat(scaled[:, 1:] ** 2, starts)
            z = bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2
            wrong = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(rows)).astype(np.float32)
            bias -= rate * float(wrong.sum())
            sums[:, 0] = 1
            scaled[:, 0] = 0
            slope = (sums[row] - scaled) * (values * wrong[row])[:, None]
            gradient = np.stack([np.bincount(places, slope[:, d], len(used)) for d in range(dimensions + 1)], axis=1) + shrink * own
            mean = 0.9 * mean + 0.1 * gradient
            spread = 0.999 * spread + 0.001 * gradient ** 2
            own -= (rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        theta[used] = own
    return FactorisationMachine(bias, theta[:, 0].copy(), theta[:, 1:].copy())


def train_quality_model(documents: DataFrame, labels: DataFrame, label_col: str = "quality",
                        max_rows: int = 2500) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents that are not held out, at most half of each label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(*x) for x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0].astype("<i4").tobytes() for f in found], pa.binary()),
                 pa.array([f[1].astype("<f4").tobytes() for f in found], pa.binary()), batch.column(2)], ["places", "values", "label"])

    rows = training_rows(documents, labels, label_col, max_rows, balanced=True).selectExpr("text", "cast(n_chars as double)", "label")
    found = rows.mapInArrow(run, "places binary, values binary, label double").collect()
    ordered = sorted(found, key=lambda r: (r.places, r.values, r.label))  # the same model whatever order rows come in
    return fit([(np.frombuffer(r.places, "<i4"), np.frombuffer(r["values"], "<f4"), r.label) for r in ordered])


def score_quality(documents: DataFrame, model: FactorisationMachine, id_col: str = "doc_id") -> DataFrame:
    """One row per input row: the id and ``score``, from 0 to 1, higher for better texts.

    Reads ``text`` and ``n_chars``, each of which may be NULL; a NULL text is scored as an
    empty one. Other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in batches:
            scores = [score(*features(*x)) for x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = documents.selectExpr(f"`{id_col}`", "text", "cast(n_chars as double)")
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
