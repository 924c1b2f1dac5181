"""Exact threshold pairs of vectors by dual traversal of cover trees.

Unit vectors with a label in common are dealt into blocks, near vectors together. For
each pair of blocks that can hold a close pair, both blocks' cover trees are walked
together: nested levels of nodes, each level with half the radius of the one above. A
pair of nodes is dropped when the distance of their centers, less the radii that cover
all below them, exceeds the limit; the others are followed down to single vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import durable, lookup, uniform
from churnwise.llm.components import Forest, connected

SIMILARITY = 0.98
BLOCK_VECTORS = 4096
#: Centers for each label around which blocks gather.
CENTERS = 64

_TOP_RADIUS, _LEVELS = 0.8, 4
_CANDIDATES = 256
_NODE_PAIRS = 1 << 20
_SLACK = 1e-9  # for rounding in distances; the threshold itself is tested on the similarity


class Level(NamedTuple):
    centers: np.ndarray  # places of vectors
    radii: np.ndarray  # largest distance from each center to a vector below it
    first_child: np.ndarray  # children are neighbours in the next level, or vectors in ``order``
    last_child: np.ndarray


class CoverTree:
    """Nested levels over the rows of ``vectors`` (unit length), coarsest first."""

    def __init__(self, vectors: np.ndarray):
        groups = [np.arange(len(vectors))]
        self.levels: list[Level] = []
        for level in range(_LEVELS):
            radius, centers, radii, below, sizes = _TOP_RADIUS / 2**level, [], [], [], []
            for group in groups:
                chosen, members, farthest = _net(vectors, group, radius)
                centers += chosen
                radii += farthest
                below += members
                sizes.append(len(chosen))
            if self.levels:
                ends = np.cumsum(sizes)
                self.levels[-1] = self.levels[-1]._replace(first_child=ends - sizes, last_child=ends)
            self.levels.append(Level(np.array(centers), np.array(radii), np.empty(0, int), np.empty(0, int)))
            groups = below
        ends = np.cumsum([len(g) for g in groups])
        self.order = np.concatenate(groups)
        self.levels[-1] = self.levels[-1]._replace(first_child=ends - [len(g) for g in groups], last_child=ends)


def _net(vectors: np.ndarray, group: np.ndarray, radius: float) -> tuple[list, list, list]:
    """Centers more than ``radius`` apart that cover ``group``, with each one's members and farthest distance."""
    if len(group) == 1:
        return [group[0]], [group], [0.0]
    centers, members, farthest = [], [], []
    while len(group):
        distances = _distances(vectors[group[:_CANDIDATES]] @ vectors[group].T)
        free = np.ones(len(group), bool)
        for i, row in enumerate(distances):
            if free[i]:
                own = free & (row <= radius)
                own[i] = True
                free &= ~own
                centers.append(group[i])
                members.append(group[own])
                farthest.append(float(row[own].max()))
        group = group[free]
    return centers, members, farthest


def _distances(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, 0))


def _children(level: Level, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All children of ``nodes``, and for each child the place of its parent in ``nodes``."""
    counts = level.last_child[nodes] - level.first_child[nodes]
    parent = np.repeat(np.arange(len(nodes)), counts)
    return level.first_child[nodes][parent] + np.arange(len(parent)) - (np.cumsum(counts) - counts)[parent], parent


def close_pairs(x: np.ndarray, y: np.ndarray, similarity: float):
    """Yields places (in x, in y) of all pairs of rows at least ``similarity`` alike, in parts."""
    limit = np.sqrt(max(2 - 2 * similarity, 0)) + _SLACK
    left, right = CoverTree(x), CoverTree(y)
    top, other = left.levels[0], right.levels[0]
    stack = []
    for at in range(0, len(top.centers), 1024):
        rows = slice(at, at + 1024)
        gaps = _distances(x[top.centers[rows]] @ y[other.centers].T)
        a, b = np.nonzero(gaps <= top.radii[rows, None] + other.radii + limit)
        stack.append((0, a + at, b))
    while stack:
        depth, a, b = stack.pop()
        if len(a) > _NODE_PAIRS:
            half = len(a) // 2
            stack += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        a, parent = _children(left.levels[depth], a)
        b, pair = _children(right.levels[depth], b[parent])
        a = a[pair]
        if depth + 1 == _LEVELS:
            a, b = left.order[a], right.order[b]
            for at in range(0, len(a), _NODE_PAIRS // 8):
                i, j = a[at : at + _NODE_PAIRS // 8], b[at : at + _NODE_PAIRS // 8]
                near = np.einsum("ij,ij->i", x[i], y[j]) >= similarity
                yield i[near], j[near]
            continue
        p, q = left.levels[depth + 1], right.levels[depth + 1]
        for at in range(0, len(a), _NODE_PAIRS // 8):
            i, j = a[at : at + _NODE_PAIRS // 8], b[at : at + _NODE_PAIRS // 8]
            gaps = _distances(np.einsum("ij,ij->i", x[p.centers[i]], y[q.centers[j]]))
            kept = gaps <= p.radii[i] + q.radii[j] + limit
            stack.append((depth + 1, i[kept], j[kept]))


def _unit_length(numbers: pd.Series) -> pd.Series:
    scaled = [v / np.abs(v).max() for v in numbers]  # squares of very large or small numbers would not do
    return pd.Series([v / np.linalg.norm(v) for v in scaled], dtype=object)


def _blocks(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``block``: a center of the label that is near, and a part of its vectors of bounded size."""
    counts = vectors.groupBy("family").count()
    drawn = vectors.join(counts.withColumnRenamed("family", "_f"), F.col("family") == F.col("_f")).where(
        uniform(5, "id") * F.col("count") < F.least(F.lit(CENTERS / 2), F.col("count") / BLOCK_VECTORS)
    )
    centers = lookup(drawn.groupBy(F.col("family").alias("_family")).agg(F.collect_list("vector").alias("_centers")))

    @F.pandas_udf("int")
    def nearest(vector: pd.Series, around: pd.Series) -> pd.Series:
        found = [0 if c is None else int(np.argmax(np.stack(c) @ v)) for v, c in zip(vector, around, strict=True)]
        return pd.Series(found, dtype="int32")

    placed = durable(
        vectors.join(centers, F.col("family") == F.col("_family"), "left")
        .withColumn("cell", nearest("vector", "_centers")).drop("_family", "_centers")
    )
    sizes = lookup(
        placed.groupBy(F.col("family").alias("_f"), F.col("cell").alias("_c"))
        .agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    )
    part = F.floor(uniform(6, "id") * F.col("parts"))
    return placed.join(sizes, (F.col("family") == F.col("_f")) & (F.col("cell") == F.col("_c"))).select(
        "id", "family", "vector", "copies", F.concat_ws("/", "cell", part).alias("block")
    )


def vector_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links vectors with equal labels whose cosine is at least ``similarity``.

    ``vectors`` has vec_id, embedding and label. Returns for each row vec_id, n_links
    (other rows linked directly), component_id (the smallest vec_id reached by links)
    and kept (whether that is its own). Vectors without a label, null, zero, or with a
    null or non-finite component link with nothing, nor do those of different length.
    Other columns are ignored; equal rows link with each other.
    """
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    usable = (
        F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    rows = vectors.select(
        "vec_id", F.when(F.coalesce(usable, F.lit(False)), numbers).alias("numbers"),
        F.concat_ws("/", "label", F.size("embedding")).alias("family"),
    )
    # Copies are one vector with a weight: of a thousand copies, one is compared.
    copies = durable(
        rows.where("numbers is not null").groupBy("family", "numbers")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("id", F.xxhash64("family", "numbers"))
    )
    unit = F.pandas_udf(_unit_length, "array<double>")("numbers")
    blocks = durable(_blocks(copies.select("id", "family", "copies", unit.alias("vector"))))

    # Each pair of blocks of a label is one piece of work; a block is small, and so is the table of pairs.
    names = blocks.select("family", "block").distinct()
    others = names.select(F.col("family").alias("_family"), F.col("block").alias("other"))
    pairs = names.join(others, (F.col("family") == F.col("_family")) & (F.col("block") <= F.col("other")))
    work = lookup(
        pairs.select("_family", F.concat_ws("|", "block", "other").alias("work"), F.explode(F.array_distinct(F.array("block", "other"))).alias("_block"))
    )
    dealt = blocks.join(work, (F.col("family") == F.col("_family")) & (F.col("block") == F.col("_block")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, _, second = rows["work"].iloc[0].partition("|")
        x = np.flatnonzero(rows["block"] == first)
        y = x if first == second else np.flatnonzero(rows["block"] == second)
        points, weights = np.stack(rows["vector"].to_list()), rows["copies"].to_numpy()
        links, groups = np.zeros(len(rows), np.int64), Forest(len(rows))
        for i, j in close_pairs(points[x], points[y], similarity):
            a, b = x[i], y[j]
            other = a != b
            a, b = a[other], b[other]
            links += np.bincount(a, weights[b], len(rows)).astype(np.int64)
            if first != second:
                links += np.bincount(b, weights[a], len(rows)).astype(np.int64)
            groups.join(a, b)
        found = np.flatnonzero(links)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[found], "b": ids[groups.roots[found]], "links": links[found]})

    found = durable(
        dealt.select("family", "work", "block", "id", "vector", "copies")
        .groupBy("family", "work").applyInPandas(compare, "a long, b long, links long")
    )
    links = found.groupBy(F.col("a").alias("_id")).agg(F.sum("links").alias("links"))
    components = durable(connected(found.select("a", "b")))
    grouped = (
        copies.join(links, F.col("id") == F.col("_id"), "left").join(components, F.col("id") == F.col("node"), "left")
        .withColumn("group", F.coalesce("component", "id"))
    )
    least = grouped.groupBy(F.col("group").alias("_group")).agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, F.col("group") == F.col("_group")).select(
        F.col("id").alias("_id"), "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    own = F.when(F.col("numbers").isNotNull(), F.xxhash64("family", "numbers"))
    joined = rows.select("vec_id", own.alias("id")).join(named, F.col("id") == F.col("_id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
