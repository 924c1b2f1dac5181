"""Connected components: of pairs in a table, and of pairs in memory within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import durable


class Forest:
    """Joins the numbers 0 to n - 1 into groups, many pairs at a time; a group's root is its smallest member."""

    def __init__(self, n: int):
        self.roots = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.roots[a], self.roots[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while (self.roots[self.roots] != self.roots).any():
                self.roots = self.roots[self.roots]


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(pairs: DataFrame) -> DataFrame:
    """For pairs (a, b) of long ids: every id that occurs as ``node``, and the smallest it reaches as ``component``.

    Alternates two steps until nothing changes: each node links its larger neighbours
    to its smallest one, then its smaller neighbours and itself. Every link is replaced
    by another, so the table does not grow, and chains shorten by about half each time.
    """
    edges = durable(
        pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _signature(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        large = (
            both.join(least, F.col("a") == F.col("_a")).where("b > a")
            .select(F.col("b").alias("a"), F.least("_least", "a").alias("b")).where("a != b").distinct()
        )
        least = large.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        small = large.join(least, F.col("a") == F.col("_a"))
        edges = durable(
            small.select("a", F.col("_least").alias("b"))
            .union(small.select("b", "_least")).where("a != b").distinct()
        )
    children = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return children.union(edges.select("b", "b").distinct())
