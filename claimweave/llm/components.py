"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows.  Both steps
are an aggregation and a join, so a node with very many links is split like
any other skewed join key, and no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.shared import written


def _star(pairs: DataFrame) -> DataFrame:
    """Links from each ``b`` to the least node that its ``a`` knows."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes that have a link.

    ``links`` has two columns ``a`` and ``b`` of one type, in any order, repeats allowed.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    larger_first = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(links.where("a <> b").select(*larger_first).distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The smaller neighbours of each node, and the node itself, move to the smallest of them.
        stars = _star(large.where("a <> b").distinct())
        small = stars.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            stars.select("a", F.col("least").alias("b")))
        edges = written(small.where("a <> b").distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
