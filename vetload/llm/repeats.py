"""Passages that occur more than once in a corpus, found by sorting sampled suffixes.

A full suffix array of a corpus has a row per byte. Like difference-cover sorting, this
operator sorts a sample of the suffixes and places the others by the next sampled one:

1. Sampled positions are set by the text that follows them, so equal passages are sampled
   at equal places, at most ``gap`` bytes apart.
2. Each sampled suffix is named twice: by a short prefix that every repeated passage
   starting in the gap before it must share, and by the long one that also holds the gap.
   The suffixes are sorted by both names and each is compared with its neighbours. A
   suffix alone with its short name has no repeats; one that shares its long name has
   nothing but repeats.
3. The remaining suffixes, those of gaps where only the short name is shared (ends and
   edits of passages), are named by their own first ``length`` bytes and compared again.

Names are 64-bit hashes of whole prefixes. Matches never cross texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vetload.llm.storage import write_and_read

GRAM = 8  # bytes that decide whether a position is a mark


class Sampling:
    """How positions are sampled for passages of ``length`` bytes, 100 at least.

    A passage must decide by itself which of its first ``gap`` positions are sampled, so
    ``gap``, ``reach`` (how far ahead a mark counts) and a gram fit in it together.
    """

    def __init__(self, length: int):
        if length < 100:
            raise ValueError("repeated passages must have 100 bytes at least")
        self.length = length
        self.gap = length * 4 // 25
        self.reach = 5 * self.gap
        self.mark_share = self.gap * 13 // 16  # one position in so many is a mark
        self.short = length - self.gap + 1


def sampled_positions(text: bytes, sampling: Sampling) -> np.ndarray:
    """Sampled positions, in order, for passages that lie within the text.

    Marks are positions whose next eight bytes have a small hash. Sampled are marks, the
    positions a multiple of ``gap`` before the next mark, and every position without a
    mark within ``reach``.
    """
    n, gap, reach = len(text) - sampling.short + 1, sampling.gap, sampling.reach
    if len(text) < sampling.length:
        return np.empty(0, np.int64)
    grams = np.ndarray((len(text) - GRAM + 1,), "<u8", text, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    marks = np.flatnonzero(grams ^ (grams >> np.uint64(32)) < np.uint64((1 << 64) // sampling.mark_share))
    ends = np.append(marks, len(text) + reach + 1)
    ahead = np.repeat(ends, np.diff(ends, prepend=-1))[:n] - np.arange(n)
    return np.flatnonzero((ahead > reach) | (ahead % gap == 0))


def _signed(names: list[int]) -> pa.Array:
    return pa.array(np.array(names, np.uint64).view(np.int64))


def _named_suffixes(batches: Iterator[pa.RecordBatch], sampling: Sampling) -> Iterator[pa.RecordBatch]:
    length = sampling.length
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            at = sampled_positions(text, sampling)
            before = np.append(-1, at[:-1])
            inside = before[: len(at)] < len(text) - length  # a passage fits in that starts in the gap
            at, before = at[inside], before[: len(at)][inside]
            if len(at):
                places = at.tolist()
                short = [xxh3_64_intdigest(text[p : p + sampling.short]) for p in places]
                long = [xxh3_64_intdigest(text[max(a, 0) : p + length], p - a) for a, p in zip(before.tolist(), places)]
                yield pa.RecordBatch.from_arrays(
                    [_signed(short), _signed(long), pa.array(np.full(len(at), key)), pa.array(before + 1), pa.array(at)],
                    ["short", "long", "key", "first", "last"])


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The passages that start in the undecided gaps of each text."""
    for batch in batches:
        for key, text, gaps in zip(*(c.to_pylist() for c in batch.columns)):
            rows = [(i, g["long"]) for g in gaps for i in range(g["first"], min(g["last"], len(text) - length) + 1)]
            yield pa.RecordBatch.from_arrays(
                [_signed([xxh3_64_intdigest(text[i : i + length]) for i, _ in rows]), pa.array([k for _, k in rows], pa.int64()),
                 pa.array([key] * len(rows), pa.int64()), pa.array([i for i, _ in rows], pa.int64())],
                ["passage", "long", "key", "first"])


def _cut(text: bytes, spans: list[dict] | None, length: int) -> tuple[bytes, int]:
    """The text without passages that start within the spans, and the number of cuts."""
    if not spans:
        return text, 0
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, [s["first"] for s in spans], 1)
    np.add.at(change, [min(s["last"] + length, len(text)) for s in spans], -1)
    kept = np.cumsum(change[:-1]) == 0
    cuts = np.count_nonzero(~kept & np.append(True, kept[:-1]))
    return np.frombuffer(text, np.uint8)[kept].tobytes(), int(cuts)


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Every row's text without the bytes of passages that also start anywhere else.

    A passage has ``length`` bytes; longer ones are covered by those that start in them.

    One row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (cuts) and
    ``kept`` (binary: a cut may fall inside a character). All copies of a passage go, and
    repeated rows are copies of each other. NULL counts as an empty text. Other input
    columns are left out.
    """
    sampling = Sampling(length)
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    # a key of its own, so that different texts under one id stay apart
    texts = df.select(id_col, F.xxhash64(id_col, text_col).alias("key"), text.alias("text"))
    suffixes = texts.select("key", "text").mapInArrow(
        lambda batches: _named_suffixes(batches, sampling), "short long, long long, key long, first long, last long")

    near = Window.partitionBy("short").orderBy("long")
    suffixes = suffixes.select("*", F.lag("long").over(near).alias("before"), F.lead("long").over(near).alias("after"))

    def either(test) -> Column:
        return F.coalesce(test(F.col("before")), F.lit(False)) | F.coalesce(test(F.col("after")), F.lit(False))

    compared = write_and_read(
        suffixes.select("key", "first", "last", "long", either(lambda x: x == F.col("long")).alias("repeated"),
                        either(lambda x: x != F.col("long")).alias("undecided")).filter("repeated or undecided"), "suffixes")

    # both joins below read the texts dealt by key, which Spark shuffles once
    gaps = compared.filter("undecided").groupBy("key").agg(F.collect_list(F.struct("first", "last", "long")).alias("gaps"))
    passages = (texts.join(gaps.hint("shuffle_hash"), "key").select("key", "text", "gaps")
                .mapInArrow(lambda batches: _passages(batches, length), "passage long, long long, key long, first long"))
    same = Window.partitionBy("passage")
    found = (passages.select("key", "first", (F.min("long").over(same) != F.max("long").over(same)).alias("repeated"))
             .filter("repeated").select("key", "first", F.col("first").alias("last")))
    spans = (compared.filter("repeated").select("key", "first", "last").union(found)
             .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            results = [_cut(*x, length) for x in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array([len(t) - len(k) for t, (k, _) in zip(texts, results)], pa.int64()),
                 pa.array([n for _, n in results], pa.int64()), pa.array([k for k, _ in results], pa.binary())],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema[0].dataType.simpleString()
    return (texts.join(spans, "key", "left").select(id_col, "text", "spans")
            .mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
