"""A word lexicon as a minimal acyclic transducer that tasks map into memory.

Words are byte strings. Equal endings share their states, and each edge carries how many
words sort before it, so the sum along a word's path is the word's place in the sorted
list; that place leads to the word's output ids. The edges lie in a table with a row for
each state and a column for each byte that occurs in words.
"""

from __future__ import annotations

import mmap
from array import array

SECTIONS = 6  # column, final, target, skipped, offsets, ids


def _shared_states(words: list[bytes]) -> tuple[list[dict[int, int]], list[bool], int]:
    """States of the smallest automaton for sorted distinct words: edges, final flags, root."""
    edges: list[dict[int, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}
    path: list[tuple[dict[int, int], bool]] = [({}, False)]  # open states along the last word

    def close(down_to: int, word: bytes) -> None:
        while len(path) - 1 > down_to:
            out, is_final = path.pop()
            key = (is_final, *out.items())
            state = known.get(key)
            if state is None:
                state = known[key] = len(edges)
                edges.append(out)
                final.append(is_final)
            path[-1][0][word[len(path) - 1]] = state

    last = b""
    for word in words:
        common = 0
        while common < min(len(last), len(word)) and last[common] == word[common]:
            common += 1
        close(common, last)
        path.extend(({}, False) for _ in range(len(word) - common))
        path[-1] = (path[-1][0], True)
        last = word
    close(0, last)
    edges.append(path[0][0])
    final.append(path[0][1])
    return edges, final, len(edges) - 1


def compile_lexicon(outputs: dict[bytes, list[int]]) -> bytes:
    """The file for words and their output ids; an empty dictionary is allowed."""
    words = sorted(outputs)
    edges, final, root = _shared_states(words)
    n_words = []  # words that end below each state; targets come before their sources
    for out, is_final in zip(edges, final):
        n_words.append(is_final + sum(n_words[t] for t in out.values()))

    column = [0] * 256  # column 0 has no edges; it stands for bytes that no word uses
    for i, c in enumerate(sorted({c for out in edges for c in out}), 1):
        column[c] = i
    width = 1 + max(column)
    target, skipped = array("i", [-1]) * (width * len(edges)), array("i", [0]) * (width * len(edges))
    for state, out in enumerate(edges):
        before = int(final[state])
        for c in sorted(out):
            slot = state * width + column[c]
            target[slot], skipped[slot] = out[c], before
            before += n_words[out[c]]

    offsets, ids = [0], []
    for word in words:
        ids.extend(outputs[word])
        offsets.append(len(ids))
    parts = [array("i", x) for x in (column, map(int, final), target, skipped, offsets, ids)]
    header = array("i", [root, width, *(len(p) for p in parts)])
    return b"".join(p.tobytes() for p in (header, *parts))


class Lexicon:
    """Read-only view of a compiled file; its pages are shared by all processes of a machine."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            numbers = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).cast("i")
        self.root, self.width, *lengths = numbers[: SECTIONS + 2]
        at, parts = SECTIONS + 2, []
        for length in lengths:
            parts.append(numbers[at : at + length])
            at += length
        self.column, self.final, self.target, self.skipped, self.offsets, self.ids = parts

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian 32-bit integers, or None for an unknown word."""
        state, place = self.root, 0
        column, target, skipped, width = self.column, self.target, self.skipped, self.width
        for c in word:
            slot = state * width + column[c]
            state = target[slot]
            if state < 0:
                return None
            place += skipped[slot]
        if not self.final[state]:
            return None
        return self.ids[self.offsets[place] : self.offsets[place + 1]].tobytes()
