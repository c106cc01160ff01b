"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import checkpoint


def _to_least(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours ``b`` to the least node around ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    tied = edges.join(least, "a").select(F.col("a"), F.col("b"), F.least("a", "least").alias("to"))
    return tied


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns a, b of one type).

    ``component`` is the least node reachable.  Alternates two steps until
    nothing changes: tie larger neighbours to the least node around, then tie
    smaller ones.  Both aggregate before they shuffle, so a node with very many
    neighbours loads no single task; the number of steps grows with the
    logarithm of the longest path.
    """
    edges = checkpoint(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            break
        before = tuple(state)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a != b").distinct()
        small = _to_least(large)
        edges = checkpoint(
            small.select(F.col("a"), F.col("to").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("to").alias("b")))
            .where("a != b").distinct()
        )
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
