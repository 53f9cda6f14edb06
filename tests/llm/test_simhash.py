"""Fingerprints, links and groups against brute force over made-up texts and numbers."""

import random
from itertools import combinations

import xxhash
from vetload.llm.components import connected_components
from vetload.llm.simhash import TRIPLES, near_duplicate_groups, near_links


def simple_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, links):
    group = {i: {i} for i in ids}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    return {i: min(g) for i, g in group.items()}


def test_triples_cover_any_four_positions():
    assert len(TRIPLES) == 20
    assert all(any(set(t) <= set(four) for t in TRIPLES) for four in combinations(range(8), 4))


def test_links_connect_all_near_numbers(spark):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(30):
        v = rng.getrandbits(64)
        for _ in range(40):
            values.add(v)
            for _ in range(rng.randint(1, 6)):
                v ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "simhash long")
    got = [(r.a, r.b) for r in near_links(df).collect()]
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4]
    assert {tuple(sorted(x)) for x in got} <= {tuple(sorted(x)) for x in near}
    assert components(signed, got) == components(signed, near)


def test_components(spark):
    rng = random.Random(8)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1060)]
    ids = {x for link in links for x in link}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(ids, links)
    assert set(got) == {x for a, b in links if a != b for x in (a, b)}
    assert len({(got[i], want[i]) for i in got}) == len({want[i] for i in got}) == len({*got.values()})


def test_groups(spark):
    # made-up texts for the test
    rng = random.Random(6)
    base = [rng.choice(["ab", "Cd", "eé", "f"]) + str(rng.randrange(99)) for _ in range(300)]
    texts = [None, "", " \n", "one", "One\x0btwo", "one two", "a b c d", "a\u00a0b c d e"]
    for _ in range(30):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(300)] = "x"
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i + 5, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, simhash int")
    got = {r.doc_id: r for r in near_duplicate_groups(df).collect()}
    prints = {i + 5: simple_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(prints, near)
    assert near_duplicate_groups(df.limit(0)).count() == 0
