"""Forests and boosted trees on binned inputs, for many more rows than fit in memory as vectors.

To split a node, a tree needs to know only how many of its rows fall into each bin of each
input, and the sum of their targets. So the training rows are kept as bins, several inputs
to a byte, and a pass over them adds up these figures for all nodes of a level. The learners'
settings and the fitted models are MLlib's: thresholds, splits, pruning and the steps of
boosting follow its definitions.
"""

from __future__ import annotations

import json
import os
import time
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.storage import run_dir

#: Inputs share a byte as long as their bins have no more combinations.
CODES = 256
BLOCK_ROWS = 1 << 17
#: A task holds the bins of at most about so many rows; with fewer than the least, more tasks do not pay.
LEAST_ROWS, MOST_ROWS = 1 << 16, 1 << 23
#: Two whole numbers below this, more than the rows of a task, are added up as one double: a + BOTH * b.
BOTH = 1 << 26
#: Values of an input are counted one by one up to so many different ones, beyond that in as many equal parts.
VALUES = 10_000
#: How often a row is drawn into a bootstrap sample, by a random 16-bit number (Poisson with mean 1).
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])), (np.arange(1 << 16) + 0.5) / (1 << 16))


# ------------------------------------------------------------------ bins


def _count_values(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in ascending order with their counts, neighbours put together beyond ``VALUES``."""
    values, place = np.unique(values, return_inverse=True)
    upto = np.bincount(place, weights=counts).cumsum()
    if len(values) > VALUES:
        last = np.flatnonzero(np.diff(np.ceil(upto * (VALUES / upto[-1])), append=np.inf))
        values, upto = values[last], upto[last]
    return values, np.diff(upto, prepend=0)


def thresholds(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between neighbouring values: all of them if they make no more than ``bins`` bins, else near-equal parts."""
    middle = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return middle
    stride, upto, chosen = counts.sum() / bins, counts.cumsum(), []
    for i in range(len(middle)):
        target = stride * (len(chosen) + 1)
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            chosen.append(middle[i])
    return np.array(chosen)


class Bins(NamedTuple):
    """Thresholds of each input, the byte that holds its bin, and the step between its bins there."""

    cuts: list[np.ndarray]
    byte: np.ndarray
    step: np.ndarray
    combinations: list[int]

    @classmethod
    def of(cls, cuts: list[np.ndarray]) -> Bins:
        byte, step, filled = np.zeros(len(cuts), int), np.ones(len(cuts), int), []
        for i in sorted(range(len(cuts)), key=lambda i: -len(cuts[i])):
            size = len(cuts[i]) + 1
            byte[i] = next((b for b, used in enumerate(filled) if used * size <= CODES), len(filled))
            if byte[i] == len(filled):
                filled.append(1)
            step[i] = filled[byte[i]]
            filled[byte[i]] *= size
        return cls(cuts, byte, step, filled)

    def pack(self, inputs: np.ndarray) -> np.ndarray:
        """The bytes of each row, one line for each byte."""
        packed = np.zeros((len(self.combinations), len(inputs)), np.uint8)
        for i, cuts in enumerate(self.cuts):
            packed[self.byte[i]] += (np.searchsorted(cuts, inputs[:, i]) * self.step[i]).astype(np.uint8)
        return packed

    def by_input(self, sums: list[np.ndarray]) -> np.ndarray:
        """From sums over (node, combination) for each byte to sums over (node, input, bin)."""
        found = np.zeros((len(sums[0]), len(self.cuts), max(map(len, self.cuts)) + 1))
        for i, cuts in enumerate(self.cuts):
            size, step = len(cuts) + 1, self.step[i]
            used = sums[self.byte[i]][:, : self.combinations[self.byte[i]]]
            found[:, i, :size] = used.reshape(len(used), -1, size, step).sum(axis=(1, 3))
        return found


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("inputs").flatten().to_numpy().reshape(batch.num_rows, -1)


def binned(train: DataFrame, features: str, label: str, bins: int) -> tuple[Bins, RDD]:
    """The bins of all inputs, and the rows as blocks of (number for random draws, packed bins, labels)."""
    rows = train.select(vector_to_array(features).alias("inputs"), F.col(label).alias("label"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            for i, column in enumerate(_matrix(batch).T if batch.num_rows else []):
                values, counts = seen.get(i, ((), ()))
                seen[i] = _count_values(np.concatenate([values, column]), np.concatenate([counts, np.ones(len(column))]))
        yield pa.RecordBatch.from_pydict({
            "input": pa.array(list(seen), pa.int32()), "counted": pa.array([np.stack(s).tobytes() for s in seen.values()], pa.binary())})

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.stack(_count_values(*np.concatenate([a, b], axis=1)))

    counted = rows.mapInArrow(count, "input INT, counted BINARY").rdd
    counted = counted.map(lambda r: (r[0], np.frombuffer(r[1]).reshape(2, -1))).reduceByKey(merge).collectAsMap()
    if not counted:
        raise ValueError("there are no rows to learn from")
    layout = Bins.of([thresholds(*counted[i], bins) for i in sorted(counted)])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, labels = [], []

        def block() -> pa.RecordBatch:
            made = pa.RecordBatch.from_pydict({"packed": [np.concatenate(packed, axis=1).tobytes()],
                                               "labels": [np.concatenate(labels).tobytes()]})
            packed.clear()
            labels.clear()
            return made

        for batch in batches:
            if batch.num_rows:
                packed.append(layout.pack(_matrix(batch)))
                labels.append(batch.column("label").to_numpy().astype(np.int8))
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield block()
        if labels:
            yield block()

    total, cores = counted[0][1].sum(), train.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, int(total) // LEAST_ROWS), int(total) // MOST_ROWS, 1)
    blocks = rows.coalesce(tasks).mapInArrow(pack, "packed BINARY, labels BINARY").rdd.map(
        lambda r: (zlib.crc32(r[0]), np.frombuffer(r[0], np.uint8).reshape(-1, len(r[1])), np.frombuffer(r[1], np.int8)))
    return layout, blocks.persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------------ trees


class Level(NamedTuple):
    """The best split of each node of a level, and weight and target sum of the node and of its left side.

    A node that no split improves sends all its rows to the left.
    """

    gain: np.ndarray
    input: np.ndarray
    bin: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    left_weight: np.ndarray
    left_total: np.ndarray


def best_splits(sums: np.ndarray, inputs: np.ndarray) -> Level:
    """Splits that lower the variance most, from (weight or target, node, candidate input, bin); earlier ones of equals."""
    weight, total = sums.cumsum(axis=-1)
    all_weight, all_total = weight[:, 0, -1], total[:, 0, -1]
    n, s = all_weight[:, None, None], all_total[:, None, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (total**2 / weight + (s - total) ** 2 / (n - weight) - s**2 / n) / n
    gain[(weight < 1) | (n - weight < 1)] = 0
    gain, node = gain.reshape(len(inputs), -1), np.arange(len(inputs))
    at = gain.argmax(axis=1)
    best, column, place = gain[node, at], at // sums.shape[-1], at % sums.shape[-1]
    splits = best > 0
    return Level(best, inputs[node, column], np.where(splits, place, CODES), all_weight, all_total,
                 np.where(splits, weight[node, column, place], all_weight),
                 np.where(splits, total[node, column, place], all_total))


def _descend(layout: Bins, levels: Sequence[Level], packed: np.ndarray) -> np.ndarray:
    """The node that each row reaches below ``levels``."""
    rows = np.arange(packed.shape[1])
    node, flat = np.zeros(len(rows), np.int64), packed.ravel()
    for level in levels:
        sizes = np.array([len(layout.cuts[i]) + 1 for i in level.input])
        bins = np.arange(CODES) // layout.step[level.input][:, None] % sizes[:, None]
        right = (bins > level.bin[:, None]).astype(np.int64).ravel()
        code = flat.take((layout.byte[level.input] * len(rows)).take(node) + rows)
        node = 2 * node + right.take(node * CODES + code)
    return node


def _add_up(layout: Bins, nodes: int, parts: Iterable[tuple], figures: int) -> np.ndarray:
    """Sums by (figure, node, input, bin) over parts of (packed bins, node, one array for each figure or None to count)."""
    size = nodes * CODES
    sums = np.zeros((figures, len(layout.combinations), size))
    for packed, node, *values in parts:
        first = node * CODES
        for byte, codes in enumerate(packed):
            place = first + codes
            for figure, value in enumerate(values):
                sums[figure, byte] += np.bincount(place, value, size)
    return np.stack([layout.by_input([s.reshape(nodes, CODES) for s in figure]) for figure in sums])


def grow_forest(layout: Bins, blocks: RDD, trees: int, depth: int, seed: int) -> list[list[Level]]:
    """Trees on bootstrap samples; each node looks at a random few of the inputs, as many as the root of their number."""
    width = len(layout.cuts)
    few = int(np.ceil(np.sqrt(width))) if trees > 1 else width
    grown: list[list[Level]] = [[] for _ in range(trees)]
    for level in range(depth):
        nodes = 1 << level
        order = np.random.default_rng([seed, level]).random((trees, nodes, width)).argsort(axis=2)
        inputs = np.sort(order[:, :, :few], axis=2)

        def add_up(part: Iterator[tuple], nodes=nodes, inputs=inputs) -> Iterator[tuple[int, np.ndarray]]:
            part = list(part)

            def sampled(tree: int) -> Iterator[tuple]:
                for number, packed, labels in part:
                    drawn = DRAWS[np.random.default_rng([seed, tree, number]).integers(0, 1 << 16, len(labels), np.uint16)]
                    rows = np.flatnonzero(drawn)
                    chosen = packed.take(rows, axis=1)
                    yield chosen, _descend(layout, grown[tree], chosen), drawn.take(rows) * (1.0 + float(BOTH) * labels.take(rows))

            for tree in range(trees if part else 0):
                sums = _add_up(layout, nodes, sampled(tree), 1)[0, np.arange(nodes)[:, None], inputs[tree]]
                yield tree, np.stack([sums % BOTH, sums // BOTH])

        sums = blocks.mapPartitions(add_up).reduceByKey(np.add)
        for tree, found in sums.map(lambda s, inputs=inputs: (s[0], best_splits(s[1], inputs[s[0]]))).collect():
            grown[tree].append(found)
    return grown


def _means(level: Level) -> np.ndarray:
    """Mean target of both sides of each node."""
    weight = np.stack([level.left_weight, level.weight - level.left_weight], axis=1).ravel()
    total = np.stack([level.left_total, level.total - level.left_total], axis=1).ravel()
    return np.divide(total, weight, out=np.zeros(len(total)), where=weight > 0)


def grow_boosted(layout: Bins, blocks: RDD, rounds: int, depth: int, step: float) -> list[list[Level]]:
    """Trees one after another: the first on the labels -1 and 1, each later one on what the logistic loss still asks for."""
    width, grown = len(layout.cuts), []
    before, rows = None, blocks.map(lambda b: (b[1], 2.0 * b[2] - 1, np.zeros(len(b[2]))))
    for number in range(rounds):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        levels: list[Level] = []
        for level in range(depth):
            def add_up(part: Iterator[tuple], levels=tuple(levels), first=number == 0) -> Iterator[np.ndarray]:
                targets = ((packed, _descend(layout, levels, packed), None,
                            label if first else 4 * label / (1 + np.exp(2 * label * score)))
                           for packed, label, score in part)
                yield _add_up(layout, 1 << len(levels), targets, 2)

            sums = rows.mapPartitions(add_up).treeReduce(np.add, 1 if rows.getNumPartitions() <= 64 else 2)
            levels.append(best_splits(sums, np.tile(np.arange(width), (1 << level, 1))))
        grown.append(levels)
        if before:
            before.unpersist()

        def advance(row: tuple, levels=tuple(levels), rate=step if number else 1.0) -> tuple:
            packed, label, score = row
            return packed, label, score + rate * _means(levels[-1]).take(_descend(layout, levels, packed))

        before, rows = rows, rows.map(advance)
    before.unpersist()
    return grown


# ------------------------------------------------------------------ models

NODE = ("id INT, prediction DOUBLE, impurity DOUBLE, impurityStats ARRAY<DOUBLE>, rawCount BIGINT, gain DOUBLE, leftChild INT, "
        "rightChild INT, split STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>")


def _nodes(layout: Bins, levels: Sequence[Level], classes: bool, depth: int = 0, at: int = 0) -> list[tuple]:
    """(prediction, impurity, statistics, weight, gain, nodes on the left, split) of a node and all below it, in preorder.

    Sides that end in the same prediction are put together. The spread of the targets
    within a node of a boosted tree is not known, and left at 0.
    """
    if depth < len(levels):
        level = levels[depth]
        weight, total = float(level.weight[at]), float(level.total[at])
    else:
        level, (parent, right) = levels[-1], divmod(at, 2)
        weight, total = float(level.left_weight[parent]), float(level.left_total[parent])
        if right:
            weight, total = float(level.weight[parent]) - weight, float(level.total[parent]) - total
    mean = total / weight
    if classes:
        node = (float(mean > 0.5), 2 * mean * (1 - mean), [weight - total, total], int(weight))
    else:
        node = (mean, 0.0, [weight, total, 0.0], int(weight))
    if depth < len(levels) and level.gain[at] > 0:
        left, right = (_nodes(layout, levels, classes, depth + 1, 2 * at + side) for side in (0, 1))
        if len(left) > 1 or len(right) > 1 or left[0][0] != right[0][0]:
            column, gain = int(level.input[at]), float(level.gain[at]) * (2 if classes else 1)
            split = (column, [float(layout.cuts[column][level.bin[at]])], -1)
            return [(*node, gain, len(left), split), *left, *right]
    return [(*node, -1.0, 0, (-1, [], -1))]


def _model(spark: SparkSession, learner, kind, tree_class: str, trees: list[list[tuple]], weights: list[float], extra: dict):
    """The MLlib model of these trees, by way of its saved form."""
    path = run_dir(spark, "tree_models")

    def described(name: str, uid: str, params: dict, defaults: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": uid, "paramMap": params, "defaultParamMap": defaults, **more})

    params, defaults = ({p.name: v for p, v in m.items()} for m in (learner._paramMap, learner._defaultParamMap))
    about = described(f"classification.{kind.__name__}", learner.uid, params, defaults, numTrees=len(trees), **extra)
    spark.createDataFrame([(about,)], "value STRING").coalesce(1).write.text(os.path.join(path, "metadata"))
    own = {name: params[name] for name in ("maxDepth", "seed")}
    spark.createDataFrame([(i, described(tree_class, f"{learner.uid}_{i}", own, {}), w) for i, w in enumerate(weights)],
                          "_1 INT, _2 STRING, _3 DOUBLE").write.parquet(os.path.join(path, "treesMetadata"))
    rows = [(i, (at, *node[:5], at + 1 if node[5] else -1, at + 1 + node[5] if node[5] else -1, node[6]))
            for i, nodes in enumerate(trees) for at, node in enumerate(nodes)]
    spark.createDataFrame(rows, f"treeID INT, nodeData STRUCT<{NODE}>").write.parquet(os.path.join(path, "data"))
    return kind.load(path)


def fit_trees(learner: RandomForestClassifier | GBTClassifier, train: DataFrame):
    """The model that ``learner`` describes, fitted on 0/1 labels: a forest, or trees boosted with logistic loss."""
    spark, depth = train.sparkSession, learner.getMaxDepth()
    layout, blocks = binned(train, learner.getFeaturesCol(), learner.getLabelCol(), learner.getMaxBins())
    width = {"numFeatures": len(layout.cuts)}
    try:
        if isinstance(learner, RandomForestClassifier):
            grown = grow_forest(layout, blocks, learner.getNumTrees(), depth, learner.getSeed())
            return _model(spark, learner, RandomForestClassificationModel, "classification.DecisionTreeClassificationModel",
                          [_nodes(layout, tree, True) for tree in grown], [1.0] * len(grown), {**width, "numClasses": 2})
        grown = grow_boosted(layout, blocks, learner.getMaxIter(), depth, learner.getStepSize())
        return _model(spark, learner, GBTClassificationModel, "regression.DecisionTreeRegressionModel",
                      [_nodes(layout, tree, False) for tree in grown], [1.0] + [learner.getStepSize()] * (len(grown) - 1), width)
    finally:
        blocks.unpersist()
