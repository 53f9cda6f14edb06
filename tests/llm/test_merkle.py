"""Manifest roots and proofs equal a plain computation, and proofs expose changed rows."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vetload.llm.jobs import manifest_audit
from vetload.llm.merkle import OpenSubtrees, fold_witness, leaf_digest, merkle_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of a list of digests, and the siblings of each, as (before, after) by level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for i in range(len(run)):
                for place in below[at + i]:
                    proofs[place].append(("".join(run[:i]), "".join(run[i + 1 :])))
            parents.append(digest("".join(run)))
            members.append([m for part in below[at : at + 8] for m in part])
        nodes, below = parents, members
    return nodes[0], proofs


def plain_manifest(rows):
    """(leaf, subroot, root, siblings) of rows (id, group, leaf)."""
    groups = defaultdict(list)
    for i, group, value in rows:
        groups[b"" if group is None else b"=" + group.encode()].append((i is not None, i, value))
    found = []
    names = sorted(groups)
    subtrees = [tree([value for _, _, value in sorted(groups[name])]) for name in names]
    root, above = tree([subroot for subroot, _ in subtrees])
    for name, (subroot, proofs), upper in zip(names, subtrees, above):
        found += [(i, value, subroot, root, proof + upper) for (_, i, value), proof in zip(sorted(groups[name]), proofs)]
    return found


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 63, 64, 65, 100, 512])
def test_open_subtrees(n):
    nodes, levels = [digest(str(i)) for i in range(n)], 0
    while 8**levels < n:
        levels += 1
    subtrees = OpenSubtrees(levels)
    for node in nodes:
        subtrees.append(node)
    root, proofs = tree(nodes)
    assert subtrees.close() == root
    assert [[tuple(subtrees.levels[k][i // 8**k][1:]) for k in range(levels)] for i in range(n)] == proofs


def check(spark, rows, **options):
    df = spark.createDataFrame([(i, g, v, 0) for i, g, v in rows], "doc_id long, lang string, value string, position int")
    got = merkle_manifest(df, F.col("value"), **options).select("*", fold_witness(F.col("leaf"), F.col("witness")).alias("folded")).collect()
    want = plain_manifest(rows)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(x) for x in r.witness]) for r in got) \
        == sorted((str(i), *rest) for i, *rest in want)
    assert all(r.folded == r.root for r in got)


def test_groups_of_many_sizes(spark):
    check(spark, [(i, g, digest(f"{g}{i}")) for g, n in [("en", 700), ("fr", 65), ("é", 8), ("", 1), (None, 3)] for i in range(n)])


def test_more_blocks_than_one(spark):
    check(spark, [(i, f"g{i % 11}" if i > 600 else "en", digest(str(i))) for i in range(900)], block_levels=1)


def test_repeated_and_null_ids(spark):
    check(spark, [(None, "en", digest("a"))] * 9 + [(5, "en", digest("b")), (5, "en", digest("a")), (5, "en", digest("b"))])


def test_one_row_and_none(spark):
    check(spark, [(1, None, digest("a"))])
    assert merkle_manifest(spark.createDataFrame([], "doc_id long, lang string, value string"), F.col("value")).count() == 0


def test_leaf_tells_null_from_text(spark):
    df = spark.createDataFrame([(1, None, "é"), (1, "-", "é"), (None, "", "")], "a long, b string, c string")
    got = [r[0] for r in df.select(leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [leaf((1, None, "é")), leaf((1, "-", "é")), leaf((None, "", ""))]


def test_audit_finds_exactly_the_changed_documents(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    rows = [(d.doc_id, d.lang, leaf((d.doc_id, d.source, d.lang, d.n_chars, d.text))) for d in documents]
    want = sorted((i, value, subroot, root, digest("".join(a + b for a, b in proof))) for i, value, subroot, root, proof in plain_manifest(rows))
    got = manifest_audit(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == want
    ascii_upper = {d.doc_id for d in documents if d.text and any("A" <= c <= "Z" for c in d.text)}
    changed = {i for i in ascii_upper if zlib.crc32(str(i).encode()) % 3 == 0}
    assert {r.doc_id for r in got if not r.verified} == changed and changed
