"""Byte-level encoding equals the tiktoken library, and decoding gives the text back."""

import os
import random
from array import array

import pytest
import tiktoken

from vetload.llm.byte_bpe import SPLIT_PATTERN, ByteBpeCodec, Merger, read_ranks
from vetload.llm.jobs import byte_round_trip, byte_ranks

# made-up texts for the test
TEXTS = [
    None, "", " ", "\n\t \n", "Hello  wörld's DON'T 12 ab!! x  ", "a<|endoftext|>b", "ΟΔΟΣ Σ İ é é ́x", "a\x1cb\x85c　d\x00​",
    "😀😀 ｆｕｌｌ 中文字 ١٢٣ ½", "a" * 20_000, "".join(random.Random(3).choices("theraniong", k=30_000)), " " * 700 + "x", "=-" * 3000, "the the", "the the",
]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(byte_ranks()), special_tokens={})


def test_parts_merge_like_the_library(library):
    rng = random.Random(8)
    parts = ["".join(rng.choices("etaoinshr", k=rng.randint(1, 300))) for _ in range(400)]
    parts += ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)] + ["é" * 9, "中文" * 5]
    merged = Merger(read_ranks(byte_ranks())).merge([part.encode() for part in parts])
    for part, ids in zip(parts, merged, strict=True):
        assert list(array("I", ids)) == library.encode_ordinary(part), part


def plain_merge(part, ranks):
    tokens = [part[i : i + 1] for i in range(len(part))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in ranks]:
        i = min(pairs)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[t] for t in tokens]


def test_any_order_of_ranks():
    rng = random.Random(5)
    for _ in range(60):
        tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 6))) for _ in range(40)} | {b"a", b"b", b"c"}
        ranks = {token: rank for rank, token in enumerate(rng.sample(sorted(tokens), len(tokens)))}
        parts = [bytes(rng.choices(b"abc", k=rng.randint(1, 25))) for _ in range(50)]
        parts = [part for part in parts if part not in ranks]
        assert [list(array("I", ids)) for ids in Merger(ranks).merge(parts)] == [plain_merge(part, ranks) for part in parts]


def test_split_agrees_on_every_character(library):
    find = __import__("regex").compile(SPLIT_PATTERN).findall
    merge = Merger(read_ranks(byte_ranks())).merge
    for first in range(0, 0x30000, 64):
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}." for c in range(first, first + 64) if not 0xD800 <= c < 0xE000)
        ids = b"".join(merge([part.encode() for part in find(text)]))
        assert list(array("I", ids)) == library.encode_ordinary(text), hex(first)


def test_same_as_library(spark, library):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    codec = ByteBpeCodec(spark, byte_ranks())
    rows = codec.decode(codec.encode(df)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert list(array("I", bytes(r.ids))) == library.encode_ordinary(text), text[:50]
        assert bytes(r.decoded) == text.encode()


def test_ids_may_split_a_character_and_tables_may_be_empty(spark):
    codec = ByteBpeCodec(spark, byte_ranks())
    token = read_ranks(byte_ranks())[b"\xf0"]
    df = spark.createDataFrame([(None, token.to_bytes(4, "little")), (None, None)], "doc_id long, ids binary")
    assert sorted(bytes(r.decoded) for r in codec.decode(df).collect()) == [b"", b"\xf0"]
    assert codec.decode(codec.encode(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_corpus_round_trip(spark, small_dir):
    digests = {r.doc_id: r.decoded_sha256 for r in byte_round_trip(spark, small_dir).collect()}
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as want")
    assert digests == {r.doc_id: r.want for r in documents.collect()}
