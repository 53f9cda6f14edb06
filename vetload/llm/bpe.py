"""Byte-pair encoding and decoding of whole texts with a word-level BPE vocabulary.

Words that the vocabulary has as one token are looked up in a transducer lexicon
(:mod:`vetload.llm.lexicon`) that holds their finished ids; every other word is merged
exactly, so the lexicon decides speed only, never results. Ids are kept as binary columns
of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from vetload.llm.lexicon import Lexicon, compile_lexicon
from vetload.llm.storage import share_file

MAX_CACHED = 800_000  # entries of a worker's cache; frequent words come early and stay
LONG_WORD = 200
MAX_TOGETHER = 40  # bytes of the longest words that are merged together
GROUP_BYTES = 4_000_000  # of text encoded together; larger groups take more memory and hardly less time
DECODED_ROWS = 1000
NO_RANK = (1 << 31) - 1


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """What a tokenizer file says: the split pattern, merges, tokens and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = end = model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.tokens = [""] * self.size
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token
        self.ranks = {vocab[a] * self.size + vocab[b]: r for r, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        # the same as arrays: pairs in ascending order, closed by one that no word has
        self.pairs = np.array([*sorted(self.ranks), self.size**2], np.int64)
        self.pair_ranks = np.array([self.ranks.get(p, NO_RANK) for p in self.pairs.tolist()], np.int32)

    def whole_words(self) -> list[bytes]:
        """The words that are one token each, in the order of their ids: the most common first."""
        byte_of = {letter: b for b, letter in enumerate(_byte_letters())}
        return [bytes(byte_of[c] for c in token.removesuffix(self.end)) for token in self.tokens
                if len(token) > len(self.end) and token.endswith(self.end) and token not in self.special]

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: join the best-ranked neighbours, leftmost first, until none is left."""
        ids = [self.inner[b] for b in word]
        ids[-1] = self.last[word[-1]]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank, size = self.ranks.get, self.size
        ranks = [rank(a * size + b, NO_RANK) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_RANK:
            i = ranks.index(best)
            ids[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] * size + ids[i], NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(ids[i] * size + ids[i + 1], NO_RANK)
        return ids

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of many words: those of equal length take their steps together."""
        out = [b""] * len(words)
        by_length: dict[int, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            by_length[len(word)].append(at)
        for length, places in by_length.items():
            if length > MAX_TOGETHER:
                for at in places:
                    out[at] = array("I", self.merge(words[at])).tobytes()
            else:
                letters = np.frombuffer(b"".join([words[at] for at in places]), np.uint8).reshape(-1, length)
                for rows, ids in self._merge_rows(letters):
                    packed, width = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
                    for i, row in enumerate(rows.tolist()):
                        out[places[row]] = packed[i * width : (i + 1) * width]
        return out

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def _merge_rows(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equal length, one join each per step; yields finished rows and their ids."""
        ids = np.array(self.inner, np.int64)[letters]
        ids[:, -1] = np.array(self.last, np.int64)[letters[:, -1]]
        merged, rows = np.array(self.merged, np.int64), np.arange(len(ids))
        ranks = self._ranks_of(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1 and len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of equal ranks
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_RANK
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
            every, width = np.arange(len(rows)), ids.shape[1]
            ids[every, at] = merged[best]
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for beside in (at - 1, at):  # the pairs that the new token is part of
                has = (beside >= 0) & (beside < width - 2)
                row, left = every[has], beside[has]
                ranks[row, left] = self._ranks_of(ids[row, left], ids[row, left + 1])
        yield rows, ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for long words, with a heap of candidate joins."""
        rank, size, n = self.ranks.get, self.size, len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i) for i in range(n - 1) if (r := rank(ids[i] * size + ids[i + 1], NO_RANK)) < NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or rank(ids[i] * size + ids[j], NO_RANK) != r:
                continue
            ids[i], ids[j] = self.merged[r], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank(ids[a] * size + ids[b], NO_RANK)) < NO_RANK:
                    heapq.heappush(heap, (r, a))
        return [i for i in ids if i >= 0]


class _Encoder:
    """Encodes groups of texts: what occurs often in a group is looked up once, and the words
    that no text had before are merged together."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.find = regex.compile(vocabulary.pattern).findall
        self.special = regex.compile("(" + ("|".join(map(regex.escape, vocabulary.special)) or "(?!)") + ")")
        self.special_ids = {token: array("I", [i]).tobytes() for token, i in vocabulary.special.items()}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}  # packed ids of what stands between white spaces

    def learn_words(self, words: set[str]) -> None:
        """Put the ids of new words in the cache, from the lexicon or by merging."""
        unseen = []
        for word in words:
            raw = word.encode()
            ids = self.lexicon.get(raw)
            if ids is None:
                unseen.append((word, raw))
            else:
                self.words[word] = ids
        merged = self.vocabulary.merge_all([raw for _, raw in unseen])
        self.words.update(zip((word for word, _ in unseen), merged))

    def chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of distinct chunks."""
        ids = list(map(self.chunks.get, chunks))
        gaps = [i for i, x in enumerate(ids) if x is None]
        if not gaps:
            return ids
        new_chunks = [chunks[i] for i in gaps]
        parts = list(map(self.find, _normalised("\n".join(new_chunks)).split("\n")))
        new_words = {w for words in parts for w in words if w not in self.words}
        self.learn_words(new_words)
        word = self.words.__getitem__
        for i, words in zip(gaps, parts):
            ids[i] = word(words[0]) if len(words) == 1 else b"".join(map(word, words))
        if len(self.chunks) <= MAX_CACHED:
            self.chunks.update((chunks[i], ids[i]) for i in gaps if len(chunks[i]) <= LONG_WORD)
        full = len(self.words) > MAX_CACHED
        for w in new_words:
            if full or len(w) > LONG_WORD:
                del self.words[w]
        return ids

    def encode_plain(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Packed ids of each text, for texts without special tokens.

        White space beyond ASCII stays in the chunks, where the split pattern drops it.
        """
        chunks = pc.ascii_split_whitespace(texts)
        distinct = chunks.flatten().dictionary_encode()
        ids = pa.array(self.chunk_ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(chunks.offsets, ids.take(distinct.indices)), b"")

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Packed ids of each text."""
        if not any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.vocabulary.special):
            return self.encode_plain(texts)
        split = [self.special.split(text) for text in texts.to_pylist()]  # every second part is a special token
        plain = iter(self.encode_plain(pa.array([part for parts in split for part in parts[::2]], pa.string())).to_pylist())
        return pa.array([b"".join([self.special_ids[part] if i % 2 else next(plain) for i, part in enumerate(parts)])
                         for parts in split], pa.binary())


def _normalised(text: str) -> str:
    # lower-casing letter by letter: no special form for a sigma at a word's end
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _groups(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """The texts in order, in groups of about ``GROUP_BYTES``."""
    if len(texts):
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        starts = [0, *(np.flatnonzero(np.diff(sizes // GROUP_BYTES)) + 1).tolist(), len(texts)]
        for start, end in zip(starts, starts[1:]):
            yield texts.slice(start, end - start)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few decoded texts are in memory at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED_ROWS):
            yield batch.slice(at, DECODED_ROWS)


_encoders: dict[str, _Encoder] = {}  # the worker's last one, by lexicon, kept between tasks


class BpeCodec:
    """Encodes and decodes text columns with one tokenizer file.

    Its lexicon holds the words that are one token each, or the first ``max_words`` of
    them; results don't depend on it. Nothing is read from ``documents``, which earlier
    calls pass.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, documents: DataFrame | None = None,
                 max_words: int | None = None):
        vocabulary = Vocabulary(tokenizer_file)
        words = vocabulary.whole_words()[:max_words]
        outputs = {word: array("I", ids).tolist() for word, ids in zip(words, vocabulary.merge_all(words))}
        self.lexicon_name = share_file(spark, "lexicon", compile_lexicon(outputs))
        self.vocabulary = spark.sparkContext.broadcast(vocabulary)
        self.tokens = spark.sparkContext.broadcast(vocabulary.tokens)

    def encode(self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: ``id_col``, ``ids`` (binary) and ``n_tokens``.

        NULL and empty texts have no ids; other columns are left out, whatever their names.
        """
        vocabulary, name = self.vocabulary, self.lexicon_name

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if name not in _encoders:
                _encoders.clear()
                _encoders[name] = _Encoder(vocabulary.value, Lexicon(SparkFiles.get(name)))
            encode = _encoders[name].encode
            for batch in batches:
                at = 0
                for group in _groups(batch.column(1).fill_null("")):
                    ids = encode(group)
                    counts = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), ids, counts],
                                                     [id_col, "ids", "n_tokens"])
                    at += len(ids)

        rows = df.select(id_col, text_col)
        return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary, n_tokens long")

    def decode(self, df: DataFrame, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
        """One row per input row: its other columns and ``decoded``, the tokens joined by spaces.

        NULL and empty ids give an empty text. An input column named ``decoded`` is replaced.
        """
        tokens = self.tokens
        df = df.drop("decoded")
        place = df.columns.index(ids_col)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token = tokens.value.__getitem__
            for batch in _slices(batches):
                texts = [" ".join(map(token, array("I", x or b""))) for x in batch.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "decoded"])

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        return df.mapInArrow(run, f"{schema}, decoded string")
