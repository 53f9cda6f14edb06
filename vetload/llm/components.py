"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.llm.storage import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``, ``b`` (whole numbers).

    In each round every node moves to the smallest node next to it, and the links move
    along; links within one node vanish, and so about half the nodes of any chain whose
    numbers come in random order. The moves of all rounds, one after the other, lead each
    node to its component. Nothing is gathered on the driver; each round is saved.
    """
    moves = []
    links = write_and_read(links.filter("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        move = write_and_read(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to")), "moves")
        moves.append(move)
        links = write_and_read(
            links.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).filter("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = moves[0].toDF("node", "component")
    for move in moves[1:]:
        out = (out.join(move.toDF("component", "to"), "component", "left")
               .select("node", F.coalesce("to", "component").alias("component")))
    return out
