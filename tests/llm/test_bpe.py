"""Encoding equals the tokenizers library; decoding too; the lexicon only saves time."""

import os
import random

import pyarrow as pa
import pytest
from pyspark import SparkFiles
from tokenizers import Tokenizer

from vetload.llm import bpe
from vetload.llm.bpe import BpeCodec, Vocabulary
from vetload.llm.jobs import token_round_trip, word_tokenizer
from vetload.llm.lexicon import Lexicon, compile_lexicon

# made-up texts for the test
TEXTS = [
    None, "", " ", "\n\t", "Hello  wörld's DON'T 12 ab!! x", "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "ΟΔΟΣ Σ İstanbul ß ﬁ é é ́x", "a\x1cb\x85c　d\x00", "😀😀 ｆｕｌｌ 中文字 ١٢٣", "x" * 5000,
    "".join(random.Random(3).choices("theraniong", k=3000)), "''s 's'ts ll'll", "the the the", "the the the",
]


def test_lexicon_finds_its_words_only(scratch):
    rng = random.Random(1)
    words = {bytes(rng.choices(b"abc\xff\x00", k=rng.randint(1, 7))): [rng.randint(0, 9)] * rng.randint(1, 4)
             for _ in range(500)}
    for some in (words, {}, {b"a": [1]}, {b"tapping": [1], b"mapping": [2, 3], b"map": [4]}):
        path = os.path.join(scratch, f"lexicon{len(some)}")
        with open(path, "wb") as file:
            file.write(compile_lexicon(some))
        lexicon = Lexicon(path)
        for w in [*some, b"", b"zz", b"ab", b"abcabcabc", b"mapp"]:
            want = b"".join(i.to_bytes(4, "little") for i in some[w]) if w in some else None
            assert lexicon.get(w) == want


def test_long_words_merge_like_short_ones():
    vocabulary = Vocabulary(word_tokenizer())
    rng = random.Random(5)
    for _ in range(200):
        word = "".join(rng.choices("theraniongs", k=rng.randint(1, 60))).encode()
        ids = [vocabulary.inner[b] for b in word[:-1]] + [vocabulary.last[word[-1]]]
        assert vocabulary._merge_long(ids) == vocabulary.merge(word)


@pytest.mark.parametrize("max_words", [0, 1000])
def test_same_as_library(spark, max_words):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    library = Tokenizer.from_file(word_tokenizer())
    codec = BpeCodec(spark, word_tokenizer(), df, max_words=max_words)
    rows = codec.decode(codec.encode(df)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)] == want, TEXTS[r.doc_id]
        assert r.decoded == library.decode(want, skip_special_tokens=False)
        assert r.n_tokens == len(want)


def test_repeated_words_are_looked_up_once(scratch):
    class Counting(dict):
        lookups = 0

        def get(self, key):
            self.lookups += 1
            return super().get(key)

    path = os.path.join(scratch, "no_words")
    with open(path, "wb") as file:
        file.write(compile_lexicon({}))
    encoder = bpe._Encoder(Vocabulary(word_tokenizer()), Lexicon(path))
    encoder.chunks = Counting()
    ids = encoder.encode(pa.array(["the cat and the dog " * 50, "", "the dog"] * 20)).to_pylist()
    assert encoder.chunks.lookups <= 5  # four words, and what is left at a text's end
    library = Tokenizer.from_file(word_tokenizer())
    assert ids[2] == b"".join(i.to_bytes(4, "little") for i in library.encode("the dog", add_special_tokens=False).ids)
    assert ids == ids[:3] * 20 and ids[1] == b""


def test_groups_keep_all_texts_in_order(monkeypatch):
    monkeypatch.setattr(bpe, "GROUP_BYTES", 10)
    texts = ["", "abc", "é" * 40, "", "abcd", "abcd", "abcd", "", "x"]
    for some in (texts, texts[:1], []):
        groups = [g.to_pylist() for g in bpe._groups(pa.array(some, pa.string()))]
        assert [t for g in groups for t in g] == some
        assert all(groups)
    assert len(list(bpe._groups(pa.array(texts)))) > 2


def test_lexicon_holds_all_words_of_one_token(spark):
    library = Tokenizer.from_file(word_tokenizer())
    words = [t.removesuffix("</w>") for t in library.get_vocab() if t.endswith("</w>") and t.isascii()]
    no_documents = spark.createDataFrame([], "doc_id long, text string")
    lexicon = Lexicon(SparkFiles.get(BpeCodec(spark, word_tokenizer(), no_documents).lexicon_name))
    assert len(words) > 30_000
    assert [w for w in words if lexicon.get(w.encode()) is None] == []
    assert lexicon.get(b"the") == library.get_vocab()["the</w>"].to_bytes(4, "little")


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    codec = BpeCodec(spark, word_tokenizer(), df)
    assert codec.decode(codec.encode(df)).count() == 0


def test_corpus_round_trip(spark, small_dir):
    assert token_round_trip(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
