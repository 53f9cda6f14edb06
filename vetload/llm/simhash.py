"""SimHash near-duplicates: 64-bit fingerprints that differ in a few bits are linked.

A fingerprint is eight bytes. Two fingerprints that differ in at most d bits agree in at
least 8 - d whole bytes, so an inverted index over (position, byte) finds every pair. To
keep posting lists short the index holds three positions at a time, in a set of triples of
which any four agreeing positions contain one; the agreeing bytes of each pair met there
are counted, and pairs that reach the minimum have their bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vetload.llm.components import connected_components
from vetload.llm.storage import write_and_read

MAX_DISTANCE = 4  # the triples below cover four agreeing bytes of eight
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def _triples() -> list[tuple[int, ...]]:
    """Twenty triples of positions; any four positions contain one of them.

    Four positions in three groups have three in one group, or two in one group and one
    in the next.
    """
    out = [g for g in _GROUPS if len(g) == 3]
    for i, g in enumerate(_GROUPS):
        out += [(*pair, one) for pair in combinations(g, 2) for one in _GROUPS[(i + 1) % 3]]
    return out


TRIPLES = _triples()


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per input row: the id and ``simhash`` (64 bits as a signed long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_col, "simhash"])

    rows = df.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, simhash long")


class _Forest:
    """Keeps only links that join two trees, so a dense group yields few links."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def joining(self, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
        apart = self.root[a] != self.root[b]
        kept, parent = [], {}

        def top(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = top(int(self.root[i])), top(int(self.root[j]))
            if x != y:
                parent[x] = y
                kept.append((i, j))
        if kept:
            moved = np.fromiter(parent, np.int64, len(parent))
            to = np.arange(len(self.root))
            to[moved] = [top(x) for x in parent]
            self.root = to[self.root]
        return kept


def _links(keys: np.ndarray, values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect, within each run of equal keys, all values at most so far apart."""
    forest, kept = _Forest(len(keys)), []
    first, lag = np.arange(len(keys)), 0
    while len(first):
        lag += 1
        first = first[first + lag < len(keys)]
        first = first[keys[first] == keys[first + lag]]
        differ = values[first] ^ values[first + lag]
        agreeing = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = first[(agreeing >= 8 - max_distance) & (np.bitwise_count(differ.view(np.uint64)) <= max_distance)]
        kept += forest.joining(near, near + lag)
    return kept


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints; they connect all within ``max_distance`` bits.

    ``distinct`` has each fingerprint once, in ``simhash``. Linked groups come out whole,
    though not with every pair of their members.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def byte(i: int):
        return F.shiftrightunsigned("simhash", 8 * i).bitwiseAND(F.lit(255))

    keys = [F.lit(n << 24).cast("long") + byte(a) * 65536 + byte(b) * 256 + byte(c) for n, (a, b, c) in enumerate(TRIPLES)]
    postings = (distinct.select(F.explode(F.array(*keys)).alias("key"), "simhash")
                .repartition("key").sortWithinPartitions("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        ended = False
        while not ended:
            batch = next(batches, None)
            ended = batch is None
            if not ended:
                keys = np.concatenate((keys, batch.column(0).to_numpy()))
                values = np.concatenate((values, batch.column(1).to_numpy()))
            # the last key may go on in the next batch
            whole = len(keys) if ended else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            pairs = np.array(_links(keys[:whole], values[:whole], max_distance), np.int64).reshape(-1, 2)
            a, b = values[pairs[:, 0]], values[pairs[:, 1]]
            keys, values = keys[whole:], values[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return postings.mapInArrow(run, "a long, b long")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that
    differ in at most ``max_distance`` bits. NULL and empty texts have fingerprint 0 and
    are linked like any other. Other input columns are left out.
    """
    rows = write_and_read(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    distinct = write_and_read(rows.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "distinct")
    groups = (distinct.join(connected_components(near_links(distinct.select("simhash"), max_distance)).withColumnRenamed("node", "simhash"), "simhash", "left")
              .select("simhash", "first_id", F.coalesce("component", "simhash").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = groups.join(smallest, "component").select("simhash", "component_id")
    return rows.join(found, "simhash").select(id_col, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
