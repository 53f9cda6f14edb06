"""Cut texts equal those of a search through every passage of the corpus."""

import hashlib
import random
from collections import Counter

import pytest

from vetload.llm.jobs import repeated_text_removed
from vetload.llm.repeats import without_repeats


def cut_slowly(texts, length=400):
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [100, 240, 400])
def test_same_as_slow_search(spark, length):
    # made-up texts for the test
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choices(["the ", "ré", "ing ", "on", "st. ", "ü", "\n", "qu"], k=n))

    shared = [prose(k) for k in (150, 200, 260, 400, 900)]
    texts = [None, "", "short", "a" * 399, "a" * 400, "b" * 401, "ab" * 700, "xyz " * 300, "xyz " * 120]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choice(shared)
            part = part[rng.randint(0, 60) : len(part) - rng.randint(0, 60)] if rng.random() < 0.6 else part
            if rng.random() < 0.4:
                at = rng.randrange(len(part))
                part = part[:at] + "#" + part[at + 1 :]
            parts += [part, prose(rng.choice([0, 1, 40, 200]))]
        texts.append("".join(parts))
    texts += texts[-3:]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df, length=length).collect()}
    for i, want in enumerate(cut_slowly(texts, length)):
        assert got[i] == want, i
    assert any(0 < w[1] < w[0] for w in got.values())


def test_repeated_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a" * 500), (1, "b" * 400), (1, "b" * 400), (None, "c")], "doc_id long, text string")
    assert sorted(r.n_removed for r in without_repeats(df).collect()) == [0, 400, 400, 500]
    assert without_repeats(df.limit(0)).count() == 0


def test_job_returns_the_text_that_is_left(spark, scratch):
    # made-up texts for the test; in the third and fourth, the cut ends inside the last letter
    shared = "".join(random.Random(5).choices("abcdefgh ", k=450))
    texts = ["Before. " + shared + " After.", "\u00e9" + shared,
             "\u00e8" + shared + "\u00e9", "\u00f3" + shared + "\u00e8", "Left alone: \ufffd\u00e9", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in repeated_text_removed(spark, scratch).collect()}
    for i, (n_bytes, n_removed, n_spans, kept) in enumerate(cut_slowly(texts)):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (n_bytes, n_removed, n_spans)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].text == kept.decode(errors="replace")
    assert got[0].text == "Before.  After." and "\ufffd" in got[2].text
