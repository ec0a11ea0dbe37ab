"""Random forests grown level by level over all rows, however many there are.

Each feature value is replaced once by the number of its bin, and the rows are written in
blocks.  A level of all trees then takes one Spark job: every task sends its own rows down the
trees grown so far and counts, per open node, the classes in each bin of the features tried
there; the counts are shuffled by tree, added up and give each node's best split.  Only splits
reach the driver.  A row's bootstrap weights are drawn again on each level from the seed, the
tree and the block, so nothing is kept per row and tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.plans.storage import write_and_read

BLOCK_ROWS = 1 << 16
THRESHOLD_ROWS = 20_000
# Rows looked up at a time, so that their codes and nodes stay in a core's cache.
PART_ROWS = 1 << 14
# Nodes of these levels have numbers under 256 and are few enough to compare whole columns.
TOP_LEVELS = 4
# A 16-bit random number picks one of these: how often a bootstrap sample holds a row (Poisson with mean 1).
_SHARES = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(9)])
_TIMES_DRAWN = np.searchsorted(_SHARES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Tree:
    """Nodes by number, the root first.  Values above `threshold` go to node `left` + 1, others to `left`.

    A leaf has feature -1 and leads to itself.  `gain` is the fall in weighted Gini impurity.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    probability: np.ndarray

    @property
    def numNodes(self) -> int:
        return len(self.feature)


@dataclass
class Forest:
    """A fitted forest; its properties are named like those of MLlib's forests."""

    trees: list[Tree]
    numFeatures: int
    numClasses: int

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gain, averaged over the trees; sums to 1 unless no tree has a split."""
        total = np.zeros(self.numFeatures)
        for tree in self.trees:
            split = tree.feature >= 0
            gains = np.bincount(tree.feature[split], tree.gain[split], self.numFeatures)
            total += gains / (gains.sum() or 1.0)
        return Vectors.dense(total / (total.sum() or 1.0))

    def classifier(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives the class with the highest mean probability for each column of a matrix.

        The matrix has a row per feature.  The function holds arrays only, so tasks can run it.
        """
        trees = [(np.maximum(t.feature, 0), t.threshold, t.left, t.probability) for t in self.trees]
        classes = self.numClasses

        def classes_of(values: np.ndarray) -> np.ndarray:
            n = values.shape[1]
            flat = np.where(np.isnan(values), np.inf, values).ravel()
            rows, votes = np.arange(n), np.zeros((n, classes))
            for feature, threshold, left, probability in trees:
                start, node, before = feature * n, np.zeros(n, np.int64), None
                while before is None or not np.array_equal(node, before):
                    before = node
                    node = left[node] + (flat[start[node] + rows] > threshold[node])
                votes += probability[node]
            return votes.argmax(axis=1)

        return classes_of


def _thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most `bins` - 1 thresholds halfway between neighbouring values, with about as many values between them."""
    found, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    last = np.arange(len(found) - 1)
    if len(found) > bins:
        shares = np.arange(1, bins) * counts.sum() / bins
        last = np.unique(np.minimum(np.searchsorted(np.cumsum(counts), shares), len(found) - 2))
    return found[last] / 2 + found[last + 1] / 2 if len(found) > 1 else np.empty(0)


def _blocks(rows: DataFrame, features: list[str], thresholds: list[np.ndarray], classes: int, kind: np.dtype) -> DataFrame:
    """Blocks of rows: for each feature and row, bin * `classes` + class."""

    def block(number: int, parts: list[pd.DataFrame]) -> pd.DataFrame:
        part = pd.concat(parts)
        label = part["label_index"].to_numpy(np.int64)
        codes = [np.searchsorted(t, part[f].to_numpy(float)) * classes + label for f, t in zip(features, thresholds)]
        place = (TaskContext.get().partitionId() << 32) + number
        return pd.DataFrame({"block": [place], "codes": [np.array(codes).astype(kind).tobytes()]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts = 0, []
        for batch in batches:
            parts.append(batch)
            if sum(map(len, parts)) >= BLOCK_ROWS:
                yield block(number, parts)
                number, parts = number + 1, []
        if sum(map(len, parts)):
            yield block(number, parts)

    return rows.select("label_index", *features).mapInPandas(blocks, "block long, codes binary")


class _Growing:
    """A tree that still grows: its nodes as lists of arrays, one per level, and the open nodes of the last level."""

    def __init__(self, number: int, classes: int):
        self.number, self.size, self.open = number, 1, np.zeros(1, np.int64)
        self.feature, self.cut, self.gain = np.full(1, -1), np.zeros(1, np.int64), np.zeros(1)
        self.left, self.counts = np.zeros(1, np.int64), np.zeros((1, classes))
        self.tried = np.empty((0, 0), np.int64)

    def choose_features(self, seed: int, level: int, features: int, tried: int) -> None:
        order = np.random.default_rng([seed, self.number, level]).random((len(self.open), features))
        self.tried = np.argsort(order, axis=1)[:, :tried]

    def add_splits(self, pick: np.ndarray, cut: np.ndarray, gain: np.ndarray, sides: np.ndarray, least: int, last: bool) -> None:
        """Split the open nodes that have a `pick`; `sides` has the classes' counts left and right."""
        if self.size == 1:
            self.counts[0] = sides[0].sum(axis=0)
        split = np.flatnonzero(pick >= 0)
        nodes, children = self.open[split], sides[split].reshape(-1, sides.shape[2])
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = self.tried[split, pick[split]], cut[split], gain[split]
        self.left[nodes] = self.size + 2 * np.arange(len(split))
        new = self.size + np.arange(len(children))
        self.feature, self.cut = np.append(self.feature, np.full(len(new), -1)), np.append(self.cut, np.zeros(len(new), np.int64))
        self.gain, self.left = np.append(self.gain, np.zeros(len(new))), np.append(self.left, new)
        self.counts, self.size = np.concatenate([self.counts, children]), self.size + len(new)
        mixed = ((children > 0).sum(axis=1) > 1) & (children.sum(axis=1) >= 2 * least)
        self.open = new[:0] if last else new[mixed]

    def finished(self, thresholds: list[np.ndarray], weights: np.ndarray) -> Tree:
        limits = [thresholds[f][c] if f >= 0 else np.inf for f, c in zip(self.feature, self.cut)]
        weighted = self.counts * weights
        total = weighted.sum(axis=1, keepdims=True)
        share = np.where(total > 0, weighted / np.where(total > 0, total, 1), 1 / len(weights))
        return Tree(self.feature, np.array(limits, float), self.left, self.gain, share)


def _level_counts(blocks: DataFrame, trees: list[_Growing], level: int, seed: int, features: int, bins: int, classes: int, kind: np.dtype) -> DataFrame:
    """Per task and tree: the rows by tried feature, open node, bin and class."""
    width = bins * classes
    state = []
    for t in trees:
        slot = np.full(t.size, -1, np.int32)
        slot[t.open] = np.arange(len(t.open))
        limit = np.where(t.feature >= 0, t.cut * classes + classes - 1, width - 1).astype(kind)
        state.append((t.number, np.maximum(t.feature, 0).astype(np.int16), limit, t.left.astype(np.int32), slot, t.tried.astype(np.int16)))

    def nodes_below(codes: np.ndarray, feature: np.ndarray, limit: np.ndarray, left: np.ndarray, node: int, levels: int) -> np.ndarray | np.uint8:
        """The node that each row reaches `levels` levels below `node`.

        Whole columns are compared, which is faster than looking rows up while there are few nodes.
        """
        if not levels or left[node] == node:
            return np.uint8(node)
        low, high = (nodes_below(codes, feature, limit, left, left[node] + side, levels - 1) for side in (0, 1))
        return low + (codes[feature[node]] > limit[node]) * (high - low)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(r["block"], np.frombuffer(r["codes"], kind).reshape(features, -1)) for batch in batches for r in batch.to_pylist()]
        # Per block: its parts with a row's codes side by side.
        parts = [[np.ascontiguousarray(codes[:, i : i + PART_ROWS].T).ravel() for i in range(0, codes.shape[1], PART_ROWS)] for _, codes in held]
        top = min(level, TOP_LEVELS)
        for number, feature, limit, left, slot, tried in state if held else ():
            feature, left, slot, tried = (x.astype(np.int64) for x in (feature, left, slot, tried))
            size = len(tried) * width
            found = np.zeros((tried.shape[1], size))
            for (place, codes), cut in zip(held, parts):
                random = np.random.default_rng([seed, number, place]).integers(0, 1 << 16, codes.shape[1], np.uint16)
                times = _TIMES_DRAWN[random]
                below = np.zeros(len(times), np.uint8) + nodes_below(codes, feature, limit, left, 0, top)
                for i, part in enumerate(cut):
                    drawn = times[i * PART_ROWS : (i + 1) * PART_ROWS]
                    rows = np.flatnonzero(drawn > 0)
                    node, start = below[i * PART_ROWS + rows].astype(np.int64), rows * features
                    for _ in range(top, level):
                        node = left[node] + (part[start + feature[node]] > limit[node])
                    node = slot[node]
                    inside = node >= 0
                    if not inside.all():
                        node, rows, start = node[inside], rows[inside], start[inside]
                    weight, first = drawn[rows].astype(float), node * width
                    for j, column in enumerate(tried.T):
                        found[j] += np.bincount(first + part[start + column[node]], weight, size)
            packed = found.astype(np.min_scalar_type(int(found.max())))
            row = {"tree": number, "bytes": packed.itemsize, "counts": packed.tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("tree", pa.int32()), ("bytes", pa.int32()), ("counts", pa.binary())])
    return blocks.mapInArrow(count, "tree int, bytes int, counts binary")


def _best_splits(counts: DataFrame, tried: int, bins: int, weights: np.ndarray, least: int) -> DataFrame:
    """Per tree: each open node's split with the largest gain, as arrays over its open nodes."""
    classes = len(weights)

    def best(parts: pa.Table) -> pa.Table:
        found = sum(np.frombuffer(r["counts"], f"u{r['bytes']}").astype(float) for r in parts.to_pylist())
        found = found.reshape(tried, -1, bins, classes).cumsum(axis=2)
        total, left = found[:, :, -1:], found[:, :, :-1]
        right = total - left

        def purity(side: np.ndarray) -> np.ndarray:
            weighted = side * weights
            size = weighted.sum(axis=-1)
            return (weighted**2).sum(axis=-1) / np.where(size > 0, size, 1)

        gain = purity(left) + purity(right) - purity(total)
        enough = (left.sum(axis=-1) >= least) & (right.sum(axis=-1) >= least)
        gain = np.where(enough & (gain > 1e-12 * (total * weights).sum(axis=-1)), gain, 0.0)
        nodes = np.arange(gain.shape[1])
        pick, cut = np.divmod(gain.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(axis=1), bins - 1)
        most = gain[pick, nodes, cut]
        sides = np.stack([left[pick, nodes, cut], right[pick, nodes, cut]], axis=1)
        # A node without a split returns all its rows as its left side.
        sides[most == 0] = np.stack([total[0, :, 0], np.zeros_like(total[0, :, 0])], axis=1)[most == 0]
        columns = {"pick": np.where(most > 0, pick, -1), "cut": cut, "gain": most, "sides": sides}
        return pa.table({"tree": parts["tree"][:1]} | {k: [v.tobytes()] for k, v in columns.items()})

    return counts.groupBy("tree").applyInArrow(best, "tree int, pick binary, cut binary, gain binary, sides binary")


def grow_forest(
    rows: DataFrame, features: list[str], class_weights: list[float], order: list[str], tasks: int, *, num_trees: int,
    max_depth: int, seed: int, min_instances_per_node: int, features_per_split: int, max_bins: int,
) -> Forest:
    """Fit a forest to `rows`: columns `features` and `label_index`, a position in `class_weights`.

    Each level takes `tasks` tasks.  The same rows, which the columns `order` put in order, and the
    same number of tasks give the same trees.  Thresholds come from a fixed sample of the rows; all
    rows are counted for the splits.
    """
    spark, weights, classes = rows.sparkSession, np.array(class_weights), len(class_weights)
    sample = rows.select(*features).orderBy(F.xxhash64(*features), *features).limit(THRESHOLD_ROWS).toPandas()
    thresholds = [_thresholds(sample[f].to_numpy(float), max_bins) for f in features]
    bins = max(2, 1 + max(map(len, thresholds)))
    kind = np.min_scalar_type(bins * classes - 1)
    laid_out = rows.repartition(tasks, *order).sortWithinPartitions(*order)
    blocks = write_and_read(spark, _blocks(laid_out, features, thresholds, classes, kind), "forest_rows")
    tried = min(features_per_split, len(features))
    trees = [_Growing(i, classes) for i in range(num_trees)]
    for level in range(max_depth):
        growing = [t for t in trees if len(t.open)]
        if not growing:
            break
        for t in growing:
            t.choose_features(seed, level, len(features), tried)
        counts = _level_counts(blocks, growing, level, seed, len(features), bins, classes, kind)
        for r in _best_splits(counts, tried, bins, weights, min_instances_per_node).collect():
            pick, cut, gain = np.frombuffer(r["pick"], np.int64), np.frombuffer(r["cut"], np.int64), np.frombuffer(r["gain"])
            sides = np.frombuffer(r["sides"]).reshape(-1, 2, classes)
            trees[r["tree"]].add_splits(pick, cut, gain, sides, min_instances_per_node, level + 1 == max_depth)
    return Forest([t.finished(thresholds, weights) for t in trees], len(features), classes)


_STORED = "tree int, feature array<int>, threshold array<double>, left array<int>, gain array<double>, probability array<array<double>>"


def write_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Store the trees as a Parquet table with one row per tree."""
    rows = [
        (i, t.feature.tolist(), t.threshold.tolist(), t.left.tolist(), t.gain.tolist(), t.probability.tolist())
        for i, t in enumerate(forest.trees)
    ]
    spark.createDataFrame(rows, _STORED).coalesce(1).write.parquet(path)


def forest_from(stored: DataFrame, features: int, classes: int) -> Forest:
    """The forest that `write_forest` has stored."""
    trees = [
        Tree(np.array(r["feature"]), np.array(r["threshold"]), np.array(r["left"]), np.array(r["gain"]), np.array(r["probability"]))
        for r in stored.orderBy("tree").collect()
    ]
    return Forest(trees, features, classes)
