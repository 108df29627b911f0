"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.staging import Staging


def _large_star(links: DataFrame) -> DataFrame:
    """Hook every larger neighbour of a node onto the node's smallest neighbour (itself included)."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hook a node and its smaller neighbours onto the smallest of them. Links run from larger to smaller."""
    low = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(low.select("a", F.col("m").alias("b")))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round is two aggregations and two joins on the link table. The number
    of rounds grows with the logarithm of a component's width, not with its
    size, and no component is ever gathered in one task. Links of a node to
    itself and repeated links are allowed; nodes without links do not appear.
    """
    now = staging.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    mark = _mark(now)
    while mark[0]:
        new = staging.write(_small_star(_large_star(now).distinct()).distinct())
        new_mark = _mark(new)
        staging.drop(now)
        now, done, mark = new, new_mark == mark, new_mark
        if done:
            break
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
