"""The ledger's measurements against plain Python, policies and ablations against counts."""

import random
import re

from vetload.llm.quality_rules import POLICIES, RULES, ablation, passes, policy_mask, rule_ledger


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, p in enumerate(phrases) if phrases.count(p) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def texts():
    rng = random.Random(4)
    fixed = [None, "", " \n ", "a", "a a", "a a a", "a a a a", "a b c a b c", "a b c d a b c", "x\x0by\x0cz\r\nx\ty z\n\n",
             "é😀 \xa0b c #*$%&|<>\nl\nl\n l\nl", "wide　space stays", "W" * 3000]
    return fixed + ["".join(rng.choice(["a", "b", "c"]) + rng.choice([" ", "\n", "  "]) for _ in range(n)) for n in range(0, 200, 9)]


def test_measurements(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    got = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measure(rows[r.doc_id][1]), rows[r.doc_id][1]


def test_repeated_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert rule_ledger(df).count() == 2
    assert rule_ledger(df.limit(0)).count() == 0


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4), (5, 1), (6, 1 << 40)], "doc_id long, failed_rules long")
    assert {r.doc_id for r in ledger.filter(passes("base-1")).collect()} == {1, 4, 6}
    got = {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, "base-1").collect()}
    assert got == {"too_few_words": (3, 2), "repeated_phrases": (1, 0)}
    assert all(policy_mask(p) & 3 == 3 for p in POLICIES.values())
    assert len({r.bit for r in RULES}) == len(RULES)
