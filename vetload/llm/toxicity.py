"""Toxicity by averaged subword embeddings and a linear softmax, trained together.

A word is the bag of its character n-grams, so a misspelling shares most vectors with the
word it stands for. A passage is the average of its n-gram vectors; a text scores as its
most toxic passage, so a few insults count in a long text as they do in a short one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vetload.llm.labels import training_rows

BUCKETS = 1 << 17
PASSAGE_WORDS = 4
MIN_TEXTS = 10  # an n-gram found in fewer training texts is not learned
MAX_CACHED = 400_000
EDGE_MARKS = ".,;:!?*&%$#|\"'()[]<>"


def subwords(word: str) -> list[int]:
    """Buckets of a word's character n-grams of three to six letters, with its ends marked."""
    w = f"<{word.strip(EDGE_MARKS)}>"
    return [crc32(w[i : i + n].encode()) % BUCKETS for n in (3, 4, 5, 6) for i in range(len(w) - n + 1)] or [crc32(w.encode()) % BUCKETS]


def _passages(n_words: int) -> list[int]:
    """Starts of passages of about equal length, at least half a full passage each."""
    parts = max(1, round(n_words / PASSAGE_WORDS))
    return [n_words * i // parts for i in range(parts)]


def fit(texts: list[str], labels: list[float], dimensions: int = 4, rounds: int = 25, rate: float = 0.15,
        shrink: float = 1e-5, seed: int = 1) -> np.ndarray:
    """The toxicity of each bucket: its vector times the difference of the softmax weights.

    Vectors and softmax are trained together with Adam; each text teaches through its most
    toxic passage. No texts give zeros, that is a score of 0.5 at the bias.
    """
    if not texts:
        return np.zeros(BUCKETS + 1)
    numbers: dict[str, int] = {}
    sequence, starts, owner, first, n_words = [], [], [], [], []
    for t, text in enumerate(texts):
        words = text.lower().split() or [""]
        n_words.append(len(words))
        first.append(len(starts))
        starts += [len(sequence) + p for p in _passages(len(words))]
        owner += [t] * (len(starts) - len(owner))
        sequence += [numbers.setdefault(w, len(numbers)) for w in words]
    grams = [subwords(w) for w in numbers]
    spans = np.array([len(g) for g in grams])
    word_of = np.repeat(np.arange(len(grams)), spans)
    gram = np.concatenate([np.array(g) for g in grams])
    del grams
    pairs = np.unique(np.repeat(np.arange(len(texts)), n_words) * len(numbers) + np.array(sequence))
    texts_with = np.bincount(pairs % len(numbers), minlength=len(numbers))
    known = np.bincount(gram, texts_with[word_of], BUCKETS)[gram] >= MIN_TEXTS
    used, gram = np.unique(gram[known], return_inverse=True)
    word_of = word_of[known]
    sequence, starts = np.array(sequence), np.array(starts)
    ends = np.append(starts[1:], len(sequence))
    share = 1 / np.add.reduceat(spans[sequence], starts)
    y, owner, first = np.array(labels), np.array(owner), np.array(first)

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), dimensions))
    softmax = rng.normal(0, 1, (dimensions, 2))
    bias = np.log([1 - y.mean() + 1e-3, y.mean() + 1e-3])
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    for step in range(1, rounds + 1):
        word = np.stack([np.bincount(word_of, vectors[gram, d], len(numbers)) for d in range(dimensions)], axis=1)
        passage = np.add.reduceat(word[sequence], starts) * share[:, None]
        logits = passage @ softmax + bias
        margin = logits[:, 1] - logits[:, 0]
        best = np.lexsort((-margin, owner))[first]  # the most toxic passage of each text
        p = 1 / (1 + np.exp(-np.clip(margin[best], -30, 30)))
        wrong = (p - y) / len(y)
        slope = np.stack((-wrong, wrong), axis=1)
        to_passage = (slope @ softmax.T) * share[best, None]
        lengths = ends[best] - starts[best]
        member = np.repeat(np.arange(len(best)), lengths)
        place = np.arange(len(member)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[best], lengths)
        to_word = np.stack([np.bincount(sequence[place], to_passage[member, d], len(numbers)) for d in range(dimensions)], axis=1)
        to_vectors = np.stack([np.bincount(gram, to_word[word_of, d], len(used)) for d in range(dimensions)], axis=1) + shrink * vectors
        gradients = (to_vectors, passage[best].T @ slope, slope.sum(axis=0))
        for x, gradient, moments in zip((vectors, softmax, bias), gradients, state):
            moments[0] = 0.9 * moments[0] + 0.1 * gradient
            moments[1] = 0.999 * moments[1] + 0.001 * gradient ** 2
            x -= rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-9)
    out = np.zeros(BUCKETS + 1)
    out[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    out[BUCKETS] = bias[1] - bias[0]
    return out


def train_toxicity_model(documents: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 2000) -> np.ndarray:
    """Fit on at most ``max_rows`` labelled documents that are not held out, half of them toxic if so many are."""
    rows = training_rows(documents, labels, label_col, max_rows, balanced=True).selectExpr("coalesce(text, '') as text", "label").collect()
    rows.sort()
    return fit([r.text for r in rows], [r.label for r in rows])


class _Words(dict):
    """Maps a word to its summed toxicity (real part) and number of n-grams (imaginary part)."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.toxicity = model.tolist()

    def __missing__(self, word: str) -> complex:
        grams = subwords(word)
        value = complex(sum([self.toxicity[g] for g in grams]), len(grams))
        if len(self) < MAX_CACHED and len(word) < 100:
            self[word] = value
        return value


def score_toxicity(documents: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score``, from 0 to 1, higher for more toxic texts.

    NULL and empty texts are scored as one empty word. Other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Words(shared.value)
        bias = float(shared.value[BUCKETS])

        def score(text: str | None) -> float:
            words = (text or "").lower().split() or [""]
            values = np.fromiter(map(table.__getitem__, words), np.complex128, len(words))
            passages = np.add.reduceat(values, _passages(len(words)))
            z = bias + float((passages.real / passages.imag).max())
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

        for batch in batches:
            scores = [score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
