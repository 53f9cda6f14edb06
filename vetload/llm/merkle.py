"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves, ordered by id within groups. Eight neighbouring nodes of a level become
one node of the next until one is left, the group's subroot; the subroots, in order of
their groups, lead to the root in the same way.

Nodes are appended to open subtrees. A node takes the siblings to its left with it when it
is appended; each later sibling, once complete, is added to the witnesses of the nodes
before it. A task does this for one aligned block of nodes. The blocks' roots are then
appended in blocks of their own, so no task gathers more than a block's nodes, however
large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetload.llm.storage import write_and_read

ARITY = 8
WITNESS = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, ``:`` and its text; ``-`` if NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_witness(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness; equal to the true root only for the true leaf."""
    return F.aggregate(witness, leaf, lambda node, run: F.sha2(F.concat(run.before, node, run.after), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings in a witness, from the leaf's up to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda run: F.concat(run.before, run.after)), ""), 256)


class OpenSubtrees:
    """The nodes of one block by level, each as [digest, siblings before it, siblings after it]."""

    def __init__(self, levels: int):
        self.levels: list[list[list[str]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, level: int = 0) -> None:
        nodes = self.levels[level]
        run = nodes[len(nodes) - len(nodes) % ARITY :]
        for node in run:
            node[2] += digest
        nodes.append([digest, "".join([node[0] for node in run]), ""])
        if len(run) == ARITY - 1 and level + 1 < len(self.levels):
            self._complete(level)

    def _complete(self, level: int) -> None:
        digest, before, _ = self.levels[level][-1]
        self.append(hashlib.sha256((before + digest).encode()).hexdigest(), level + 1)

    def close(self) -> str:
        """Complete the runs that have fewer nodes; returns the block's root."""
        for level, nodes in enumerate(self.levels[:-1]):
            if len(nodes) % ARITY:
                self._complete(level)
        return self.levels[-1][0][0]


def _subtrees(block: pa.Table, most_levels: int) -> OpenSubtrees:
    """Append a block's nodes, in order, to subtrees as high as the rest of their tree needs."""
    nodes, levels = block.column("n_nodes")[0].as_py(), 0
    while nodes > 1 and levels < most_levels:
        nodes, levels = -(-nodes // ARITY), levels + 1
    subtrees = OpenSubtrees(levels)
    for digest in block.column("digest").to_pylist():
        subtrees.append(digest)
    return subtrees


def _block_root(most_levels: int) -> Callable[[pa.Table], pa.Table]:
    """The root of a block, as a node of the tree above."""

    def run(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1)
        n_blocks = -(-first.column("n_nodes")[0].as_py() // ARITY**most_levels)
        return pa.table({"tree": first.column("tree"), "position": first.column("block"), "n_nodes": [n_blocks],
                         "digest": [_subtrees(block.sort_by("position"), most_levels).close()]})

    return run


def _with_witnesses(columns: list[str], most_levels: int) -> Callable[[pa.Table], pa.Table]:
    """Adds to each node of a block its siblings within the block and those of the block itself."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        subtrees = _subtrees(block, most_levels)
        subtrees.close()
        above = [(x["before"], x["after"]) for x in block.column("above")[0].as_py()]
        before, after, offsets = [], [], [0]
        for i in range(block.num_rows):
            for nodes in subtrees.levels[:-1]:
                before.append(nodes[i][1])
                after.append(nodes[i][2])
                i //= ARITY
            for left, right in above:
                before.append(left)
                after.append(right)
            offsets.append(len(before))
        runs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        witness = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)
        return block.select(columns).append_column("witness", witness)

    return run


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``position`` in their ``tree`` by ``order``, from 0, and its number of nodes.

    Rows are sorted in ranges over all trees; a row's position is its place in the sorted
    table less the place where its tree begins, so no tree is gathered in one task.
    """
    keys = ["tree", *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = write_and_read(ranges.withColumn("place", F.monotonically_increasing_id()), "ordered")
    ranges = ranges.withColumn("part", F.shiftright("place", 33))
    parts = ranges.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("tree").orderBy("part"))
    shifts = parts.select("tree", "part", (so_far - F.col("n") - F.col("first")).alias("shift"),
                          F.sum("n").over(Window.partitionBy("tree")).alias("n_nodes"))
    return ranges.join(shifts, ["tree", "part"]).withColumn("position", F.expr("place + shift")).drop("part", "place", "shift")


def _levels(nodes: DataFrame, most_levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those and so on, until each tree has one node."""
    block = F.expr(f"position div {ARITY**most_levels}")
    levels = [nodes.withColumn("block", block)]
    while (levels[-1].agg(F.max("n_nodes")).first()[0] or 0) > 1:
        roots = levels[-1].select("tree", "block", "position", "n_nodes", "digest").groupBy("tree", "block").applyInArrow(
            _block_root(most_levels), "tree string, position long, n_nodes long, digest string")
        levels.append(write_and_read(roots, "block-roots").withColumn("block", block))
    return levels


def _hand_down(levels: list[DataFrame], tops: DataFrame, most_levels: int) -> DataFrame:
    """The lowest level with whole witnesses, given those of each tree's last node.

    ``tops`` has ``tree``, ``above`` (the witness) and columns to add to all nodes of the tree.
    """
    shared = [c for c in tops.columns if c not in ("tree", "above")]
    known = tops.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(levels):
        rows = nodes.join(known, ["tree", "block"])
        columns = [c for c in rows.columns if c not in ("above", "block")]
        schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
        rows = rows.groupBy("tree", "block").applyInArrow(_with_witnesses(columns, most_levels), f"{schema}, witness {WITNESS}")
        known = rows.select("tree", F.col("position").alias("block"), F.col("witness").alias("above"), *shared)
    return rows


def merkle_manifest(df: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang",
                    keep: dict[str, Column] | None = None, block_levels: int = 4) -> DataFrame:
    """One row per input row: ``id_col``, ``leaf``, ``subroot``, ``root`` and ``witness``.

    ``leaf`` is the row's digest, usually :func:`leaf_digest` of its columns; ``keep`` names
    further columns to return. Groups are ordered as text, byte by byte, a NULL group
    first; rows by id, NULL first, rows with equal ids by leaf. Repeated rows are leaves of
    their own. ``witness`` has an entry for each level with the digests of the siblings
    before and after the node, joined; it is empty if the table has one row. An empty table
    gives no rows. Other columns are ignored, whatever their names. A task takes
    ``8 ** block_levels`` nodes at a time; the result does not depend on it.
    """
    names = [id_col, *(keep or {})]
    row = F.struct(F.col(id_col), *(c.alias(name) for name, c in (keep or {}).items()))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    # numbered, so that even rows equal in everything can be sorted in several tasks
    leaves = write_and_read(df.select(group.alias("tree"), row.alias("row"), leaf.alias("digest"))
                            .withColumn("number", F.monotonically_increasing_id()), "leaves")
    levels = _levels(_positions(leaves, [f"row.{id_col}", "digest", "number"]).drop("number"), block_levels)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _levels(_positions(subroots, ["group"]), block_levels)
    nothing_above = F.array().cast(WITNESS)
    last = upper[-1].select("tree", nothing_above.alias("above"), F.col("digest").alias("root"))
    tops = _hand_down(upper, last, block_levels).select(
        F.col("group").alias("tree"), F.col("witness").alias("above"), F.col("digest").alias("subroot"), "root")
    return _hand_down(levels, tops, block_levels).select(
        *(F.col(f"row.{n}") for n in names), F.col("digest").alias("leaf"), "subroot", "root", "witness")
