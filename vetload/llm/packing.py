"""Packing documents into token sequences of a fixed length, with as few sequences as possible.

Documents are cut into pieces only where they are longer than a sequence. Pieces are dealt
by hash into shards of bounded size, and each shard is packed on its own: best fit gives a
first solution, and bin completion looks for a better one until the total length proves
that none exists or the search budget ends.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.llm.storage import write_and_read

SHARD_PIECES = 50_000
SEARCH_STEPS = 200_000


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, where the least room stays free."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has r places free
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(length)
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


class _Search:
    """Depth-first bin completion under a limit on wasted places."""

    def __init__(self, lengths: list[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.left: dict[int, int] = defaultdict(int)
        self.there = 0  # bit n is set if a piece of length n is left
        for n in lengths:
            self.put(n)

    def put(self, n: int) -> None:
        self.left[n] += 1
        self.there |= 1 << n

    def take(self, n: int) -> None:
        self.left[n] -= 1
        if not self.left[n]:
            self.there ^= 1 << n

    def longest(self, most: int) -> int:
        """The longest piece left of at most this length; 0 if there is none."""
        return max(0, (self.there & ((1 << (most + 1)) - 1)).bit_length() - 1)

    def fillings(self, room: int, most: int) -> Iterator[tuple[int, ...]]:
        """Sets of pieces for a room that leave no space for another one, longest pieces first."""
        n = self.longest(min(room, most))
        if not n:
            if not self.longest(room):
                yield ()
            return
        while n:
            self.steps -= 1
            if self.steps < 0:
                return
            self.take(n)
            for rest in self.fillings(room - n, n):
                self.put(n)
                yield (n, *rest)
                self.take(n)
            self.put(n)
            n = self.longest(n - 1)

    def replaceable(self, filling: tuple[int, ...], free: int) -> bool:
        """Whether a longer piece, not in the filling itself, could take the place of one of its own."""
        for n in filling:
            self.take(n)
        found = any((self.there >> (n + 1)) & ((1 << free) - 1) for n in filling)
        for n in filling:
            self.put(n)
        return found

    def undominated(self, room: int, waste: int) -> Iterator[tuple[int, ...]]:
        """Fillings within the waste limit, in groups by waste; a filling is left out if a
        longer piece could take the place of one of its own."""
        found = self.fillings(room, room)
        while True:
            group = []
            for filling in found:
                free = room - sum(filling)
                if free <= waste and not self.replaceable(filling, free):
                    group.append((free, filling))
                    if free == 0 or len(group) == 16:
                        break
            if not group:
                return
            yield from (filling for _, filling in sorted(group, key=lambda x: x[0]))

    def run(self, waste: int) -> list[list[int]] | None:
        """Bins that waste at most so many places in all, or None if none were found."""
        bins: list[list[int]] = []
        open_choices: list[tuple[int, int, Iterator]] = []
        while self.there:
            first = self.longest(self.capacity)
            self.take(first)
            open_choices.append((first, waste, self.undominated(self.capacity - first, waste)))
            while True:
                if not open_choices or self.steps < 0:
                    return None
                first, before, choices = open_choices[-1]
                filling = next(choices, None)
                if filling is not None:
                    break
                open_choices.pop()
                self.put(first)
                if bins:
                    for n in bins.pop()[1:]:
                        self.put(n)
            for n in filling:
                self.take(n)
            bins.append([first, *filling])
            waste = before - (self.capacity - first - sum(filling))
        return bins


def pack(lengths: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Bins holding all lengths, each from 1 to ``capacity``; as few as the search finds."""
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    while len(best) > math.ceil(total / capacity) and steps > 0:
        search = _Search(lengths, capacity, steps)
        better = search.run((len(best) - 1) * capacity - total)
        steps = search.steps
        if better is None:
            break
        best = better
    return best


def document_pieces(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", capacity: int = 4096,
                    end_id: int = 1) -> DataFrame:
    """Cut token ids, with ``end_id`` added to each document, into pieces of at most ``capacity``.

    Columns: the id, ``piece``, ``start``, ``length`` and ``ids`` (binary, four bytes per id).
    """
    whole = tokens.select(id_col, F.concat(F.coalesce(ids_col, F.lit(b"")), F.lit(end_id.to_bytes(4, "little"))).alias("whole"))
    last = F.floor((F.octet_length("whole") / 4 - 1) / capacity).cast("int")
    pieces = whole.select(id_col, "whole", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    ids = F.substring("whole", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return pieces.select(id_col, "piece", (F.col("piece").cast("long") * capacity).alias("start"), ids.alias("ids")).withColumn(
        "length", (F.octet_length("ids") / 4).cast("long"))


def pack_sequences(pieces: DataFrame, capacity: int = 4096, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """The input's rows with ``sequence_id`` and ``offset``, where each piece begins.

    Reads ``length`` (1 to ``capacity``). Repeated rows are packed like any others, and
    pieces of equal length are interchangeable. Input columns named ``sequence_id`` or
    ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(shards)))

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", kind="stable", ignore_index=True)
        rest = {n: list(at) for n, at in rows.groupby("length").indices.items()}
        order, sequence, offset = [], [], []
        for number, lengths in enumerate(pack(rows["length"].tolist(), capacity)):
            at = 0
            for n in lengths:
                order.append(rest[n].pop())
                sequence.append(number)
                offset.append(at)
                at += n
        out = rows.iloc[order].copy()
        out["sequence_id"] = [(int(out["shard"].iloc[0]) << 32) + s for s in sequence]
        out["offset"] = offset
        return out.drop(columns="shard")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("shard").applyInPandas(pack_shard, f"{schema}, sequence_id long, offset long")


def packed_documents(tokens: DataFrame, id_col: str = "doc_id", capacity: int = 4096) -> DataFrame:
    """Place every document: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    pieces = document_pieces(tokens, id_col, capacity=capacity).select(
        id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_sequences(write_and_read(pieces, "pieces"), capacity)
