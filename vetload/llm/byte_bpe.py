"""Byte-level byte-pair encoding and decoding of whole texts with a file of token ranks.

A text is cut by a split pattern, and each part is merged on its own. Merges are found with
a rank queue: one bucket for each rank holds the positions where that merge is possible,
and a bitmap of two levels finds the lowest rank in use in a few steps, however long a part
is. All parts of a group of texts that were not seen before share one queue. Ids are kept
as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = "\u0100"  # stands between parts, whose bytes are the characters below it
WORD_BITS = 8  # a word of the bitmap covers 256 ranks
MAX_CACHED = 400_000  # parts that a worker remembers before it starts anew
LONG_PART = 200  # characters; longer parts are not remembered
GROUP_CHARS = 4_000_000
BATCH_BYTES = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankQueue:
    """Positions by merge rank.

    A set bit in ``words`` stands for a rank whose bucket has positions, a set bit in
    ``summary`` for a word with set bits. Entries are not removed when a merge makes them
    out of date: the caller skips them.
    """

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.summary = 0

    def open(self, rank: int, positions: list[int]) -> None:
        """Start a bucket; further positions are appended to ``buckets[rank]``."""
        self.buckets[rank] = positions
        word = rank >> WORD_BITS
        self.words[word] = self.words.get(word, 0) | 1 << (rank & ((1 << WORD_BITS) - 1))
        self.summary |= 1 << word

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank in use and its positions, from left to right."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = (word << WORD_BITS) + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


class Merger:
    """Merges parts: the lowest-ranked neighbours join first, leftmost of equals."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Packed ids of each part. A part that is a token itself is that token.

        Every single byte must have a rank.
        """
        rank_of, lengths = self.ranks.get, self.lengths
        text = BORDER.join([part.decode("latin-1") for part in parts]) + BORDER
        n = len(text)
        # a linked list of tokens by first byte: each one's id, its end and where the one before starts
        ids, ends, before = list(map(rank_of, text)), list(range(1, n + 1)), list(range(-1, n))
        queue = RankQueue()
        buckets = queue.buckets
        for i, rank in enumerate(map(rank_of, map(str.__add__, text, text[1:]))):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    queue.open(rank, [i])
        while queue.summary:
            rank, positions = queue.pop()
            length = lengths[rank]
            for place, i in enumerate(positions):
                middle, end = ends[i], i + length
                if not middle or middle == end or ends[middle] != end:
                    continue  # out of date: a neighbour has changed since
                ids[i], ids[middle] = rank, None
                ends[i], ends[middle], before[end] = end, 0, i
                lower = False
                new = rank_of(text[i : ends[end]])  # with the next token
                if new is not None:
                    if new in buckets:
                        buckets[new].append(i)
                    else:
                        queue.open(new, [i])
                    lower = new < rank
                start = before[i]
                new = rank_of(text[start:end]) if start >= 0 else None  # with the one before
                if new is not None:
                    if new in buckets:
                        buckets[new].append(start)
                    else:
                        queue.open(new, [start])
                    lower = lower or new < rank
                if lower and place + 1 < len(positions):  # that merge comes before the others of this rank
                    queue.open(rank, positions[place + 1 :])
                    break
        out, at = [], 0
        for part in parts:
            whole = rank_of(text[at : at + len(part)])
            tokens = [i for i in ids[at : at + len(part)] if i is not None] if whole is None else [whole]
            out.append(array("I", tokens).tobytes())
            at += len(part) + 1
        return out


class _Encoder:
    """Encodes groups of texts and remembers the packed ids of their parts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], pattern: str) -> list[bytes]:
        find, known = regex.compile(pattern).findall, self.known
        found = list(map(find, texts))
        new = list(set().union(*found).difference(known))
        known.update(zip(new, self.merger.merge([part.encode() for part in new])))
        ids = [b"".join(map(known.__getitem__, parts)) for parts in found]
        if len(known) > MAX_CACHED:
            self.known = {}
        else:
            for part in new:
                if len(part) > LONG_PART:
                    del known[part]
        return ids


def _groups(column: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``GROUP_CHARS`` characters; NULL as empty."""
    group, size = [], 0
    for text in column:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


_encoders: dict[str, _Encoder] = {}  # the worker's last one, by vocabulary, kept between tasks


def _batches(columns: list[pa.Array], names: list[str], results: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """The rows with one more binary column, in batches of about ``BATCH_BYTES`` of results."""
    at, group, size = 0, [], 0
    for result in results:
        group.append(result)
        size += len(result)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([*(c.slice(at, len(group)) for c in columns), pa.array(group, pa.binary())], names)
            at, group, size = at + len(group), [], 0
    if group:
        yield pa.RecordBatch.from_arrays([*(c.slice(at) for c in columns), pa.array(group, pa.binary())], names)


class ByteBpeCodec:
    """Encodes and decodes columns with one file of token ranks and a split pattern."""

    def __init__(self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(ranks_file)
        self.pattern = pattern
        self.name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
        self.ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: ``id_col`` and ``ids`` (binary).

        NULL and empty texts have no ids. Strings that look like special tokens are
        ordinary text. Other columns are left out, whatever their names.
        """
        ranks, pattern, name = self.ranks, self.pattern, self.name

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if name not in _encoders:
                _encoders.clear()
                _encoders[name] = _Encoder(ranks.value)
            for batch in batches:
                ids = (x for group in _groups(batch.column(1)) for x in _encoders[name].encode(group, pattern))
                yield from _batches([batch.column(0)], [id_col, "ids"], ids)

        rows = df.select(id_col, text_col)
        return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary")

    def decode(self, df: DataFrame, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
        """One row per input row: ``id_col``, ``ids`` and ``decoded`` (binary).

        Ids may end inside a character, so the result is bytes. NULL and empty ids give
        no bytes.
        """
        ranks = self.ranks

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens = {rank: token for token, rank in ranks.value.items()}.__getitem__
            for batch in batches:
                texts = (b"".join(map(tokens, array("I", ids.as_py() or b""))) for ids in batch.column(1))
                yield from _batches(batch.columns, [id_col, "ids", "decoded"], texts)

        rows = df.select(id_col, df[ids_col].alias("ids"))
        return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary, decoded binary")
