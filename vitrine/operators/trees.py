"""Boosted regression trees over binned rows, several ensembles at once.

Rows lie in blocks: one byte per feature, the fold, and what every ensemble
still leaves of the label. A level of a tree takes one pass over the blocks, in
which tasks sum rows and left-over labels by node, feature and bin. Those sums
have the same size however many rows there are, and only they leave the tasks.
Ensembles that leave out different folds grow in the same passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel

BLOCK_ROWS = 1 << 15
# Joint bins of features that are summed together: few enough to stay in a processor's cache.
JOINT_BINS = 1 << 12
# Points that describe the values of a feature in a block of rows, or in a task.
POINTS = 1 << 11
# Rounds after which blocks are written anew. Until then each pass takes their trees off the labels itself, which costs less.
KEPT_ROUNDS = 3


@dataclass
class Tree:
    """A complete tree: for every level the feature and cut of its nodes, then the values of the leaves.

    Bins above the cut go right. A node that is not split sends all rows left.
    """

    features: list[np.ndarray]
    cuts: list[np.ndarray]
    values: np.ndarray | None = None


@dataclass
class TreeRun:
    """Up to ``rounds`` trees of one ensemble and the way they are grown."""

    rounds: int
    learning_rate: float = 0.1
    max_depth: int = 5
    max_bin: int = 64
    min_data_in_leaf: int = 1
    bagging_fraction: float = 1.0
    feature_fraction: float | str = "all"
    seed: int = 7
    trees: list[Tree] = field(default_factory=list)

    def n_features(self, n: int) -> int:
        """How many of ``n`` features a node may choose from."""
        named = {"all": n, "auto": n, "onethird": n / 3, "sqrt": math.sqrt(n), "log2": math.log2(n)}
        wanted = named[self.feature_fraction] if self.feature_fraction in named else float(self.feature_fraction) * n
        return max(1, min(n, math.ceil(wanted)))


def binned(values: np.ndarray, edges: list[float]) -> np.ndarray:
    """Bin of every value: 0 when missing, else 1 more than the number of edges below it."""
    return np.where(np.isnan(values), 0, 1 + np.searchsorted(edges, values)).astype(np.uint8)


def leaves(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """Node of the deepest level of ``tree`` that each row reaches."""
    n_rows = bins.shape[1]
    # One byte a row while it can hold the node: the work is bound by the bytes it moves.
    node = np.zeros(n_rows, np.uint8 if len(tree.features) <= 8 else np.intp)
    inside = [np.ones(n_rows, bool)]
    for feature, cut in zip(tree.features, tree.cuts):
        if len(feature) > 16:
            right = bins[feature[node], np.arange(n_rows)] > cut[node]
        else:
            # Few nodes: comparing whole columns is faster than looking up each row's feature.
            right, sides = np.zeros(n_rows, bool), []
            # Plain integers as cuts: NumPy's own would widen the column to eight bytes a row.
            for here, f, c in zip(inside, feature.tolist(), cut.tolist()):
                above = bins[f] > c
                above &= here
                right |= above
                sides += [here ^ above, above]
            inside = sides
        node <<= 1
        node |= right
    return node


def joined_features(columns: list[int], sizes: list[int], most: int) -> list[list[int]]:
    """Columns in groups that have at most ``most`` joint bins each; a column with more is alone."""
    groups: list[tuple[int, list[int]]] = []
    for c in sorted(columns, key=lambda c: -sizes[c]):
        at = next((i for i, (size, _) in enumerate(groups) if size * sizes[c] <= most), len(groups))
        size, group = groups.pop(at) if at < len(groups) else (1, [])
        groups.insert(at, (size * sizes[c], [*group, c]))
    return [group for _, group in groups]


class JointSums:
    """Rows and left-over labels of one ensemble by slot and joint bin of each group of its features."""

    def __init__(self, columns: list[int], sizes: list[int], slots: int, most: int):
        self.columns, self.slots = columns, slots
        self.groups = joined_features(columns, sizes, most)
        self.shapes = [[sizes[c] for c in group] for group in self.groups]
        self.sums = [np.zeros((2, slots * math.prod(shape))) for shape in self.shapes]

    def add(self, bins: np.ndarray, use: np.ndarray, slot: np.ndarray, rest: np.ndarray) -> None:
        for group, shape, sums in zip(self.groups, self.shapes, self.sums):
            joint = bins[group[0]].astype(np.uint16)
            for c, size in zip(group[1:], shape[1:]):
                joint *= np.uint16(size)
                joint += bins[c]
            at = joint[use] + slot * np.intp(math.prod(shape))
            sums[0] += np.bincount(at, minlength=sums.shape[1])
            sums[1] += np.bincount(at, rest, minlength=sums.shape[1])

    def by_feature(self, bins_each: int) -> np.ndarray:
        """The sums by (rows or labels), feature, slot and bin."""
        found = np.zeros((2, len(self.columns), self.slots, bins_each))
        for group, shape, sums in zip(self.groups, self.shapes, self.sums):
            sums = sums.reshape(2, self.slots, *shape)
            for i, c in enumerate(group):
                others = tuple(2 + j for j in range(len(group)) if j != i)
                found[:, self.columns.index(c), :, :shape[i]] = sums.sum(axis=others)
        return found


def _points(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``POINTS`` of the values in order, each standing for an equal share of the weight."""
    order = np.argsort(values)
    values, weights = values[order], weights[order]
    if len(values) <= POINTS:
        return values, weights
    share = weights.sum() / POINTS
    at = np.searchsorted(weights.cumsum(), (np.arange(POINTS) + 0.5) * share)
    return values[np.minimum(at, len(values) - 1)], np.full(POINTS, share)


def bin_edges(rows: DataFrame, features: Callable[[pa.RecordBatch], np.ndarray], n_features: int, parts: int) -> list[list[float]]:
    """Values that cut each feature into ``parts`` of about equally many rows, missing ones left out.

    Blocks of rows and then tasks are reduced to evenly spaced points, so a cut is
    off by less than a thousandth of the rows.
    """
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = [[] for _ in range(n_features)]
        for block in in_blocks(features(batch) for batch in batches):
            for of, values in zip(found, block):
                values = values[~np.isnan(values)]
                of.append(_points(values, np.ones(len(values))))
        for i, of in enumerate(found):
            if of:
                values, weights = _points(*map(np.concatenate, zip(*of)))
                yield pa.RecordBatch.from_pydict({"feature": pa.array([i], pa.int32()), "points": [values], "weights": [weights]}, points)

    def cuts(of: pd.DataFrame) -> pd.DataFrame:
        values, weights = np.concatenate(of["points"].tolist()), np.concatenate(of["weights"].tolist())
        order = np.argsort(values)
        ranks = weights[order].cumsum()
        at = np.searchsorted(ranks, ranks[-1] * np.arange(1, parts) / parts * (1 - 1e-12)) if len(ranks) else []
        return pd.DataFrame({"feature": of["feature"].iloc[:1], "edges": [np.unique(values[order][at]) if len(ranks) else []]})

    points = pa.schema([("feature", pa.int32()), ("points", pa.list_(pa.float64())), ("weights", pa.list_(pa.float64()))])
    summaries = rows.mapInArrow(summary, "feature int, points array<double>, weights array<double>")
    edges = {r.feature: r.edges for r in summaries.groupBy("feature").applyInPandas(cuts, "feature int, edges array<double>").collect()}
    return [edges.get(i, []) for i in range(n_features)]


def in_blocks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Arrays joined along their last axis until they hold ``BLOCK_ROWS`` rows."""
    waiting: list[np.ndarray] = []
    for part in parts:
        waiting.append(part)
        if sum(p.shape[-1] for p in waiting) >= BLOCK_ROWS:
            yield np.concatenate(waiting, axis=-1)
            waiting = []
    if waiting:
        yield np.concatenate(waiting, axis=-1)


def predicted(bins: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
    """Sum of the trees' values for every row."""
    total = np.zeros(bins.shape[1])
    for start in range(0, len(total), BLOCK_ROWS):
        part = np.ascontiguousarray(bins[:, start:start + BLOCK_ROWS])
        for tree in trees:
            total[start:start + BLOCK_ROWS] += tree.values[leaves(part, tree)]
    return total


def blocks(rows: DataFrame, features: Callable[[pa.RecordBatch], np.ndarray], edges: list[list[float]], ensembles: int) -> RDD:
    """Blocks (number, bins, fold, labels left over by each ensemble) of rows whose last columns are label and fold."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (np.vstack([features(batch), *[c.to_numpy(zero_copy_only=False) for c in batch.columns[-2:]]]) for batch in batches)
        for block in in_blocks(read):
            bins = np.stack([binned(x, e) for x, e in zip(block, edges)])
            whole = [bins.tobytes(), block[-2].tobytes(), block[-1].astype(np.int8).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in whole], names=["bins", "labels", "fold"])

    def unpacked(of: tuple) -> tuple:
        row, number = of
        labels = np.frombuffer(bytes(row.labels))
        return (number, np.frombuffer(bytes(row.bins), np.uint8).reshape(len(edges), -1), np.frombuffer(bytes(row.fold), np.int8),
                np.tile(labels, (ensembles, 1)))

    packs = rows.mapInArrow(packed, "bins binary, labels binary, fold binary")
    return packs.rdd.zipWithUniqueId().map(unpacked)


def taken_off(block: tuple, rounds: list[list[Tree]]) -> tuple:
    """The block with the values of some rounds' trees taken off what each ensemble leaves of the labels."""
    number, bins, fold, left = block
    for trees in rounds:
        left = np.stack([rest - tree.values[leaves(bins, tree)] for rest, tree in zip(left, trees)])
    return number, bins, fold, left


class Boosting:
    """Ensembles that grow round by round on the same blocks.

    ``columns`` lists each ensemble's features, ``left_out`` the fold it does not learn from (None: learns from all),
    ``sizes`` the number of bins of every feature.
    """

    def __init__(self, rows: RDD, columns: list[list[int]], left_out: list[int | None], sizes: list[int]):
        self.columns, self.left_out, self.sizes, self.rounds = columns, left_out, sizes, 0
        self.rows: RDD | None = None
        self._before: RDD | None = None
        self._root: tuple[np.ndarray, np.ndarray] | None = None
        # Trees of the latest rounds, which the kept blocks do not know yet.
        self._pending: list[list[Tree]] = []
        self._keep(rows)

    def _keep(self, rows: RDD) -> None:
        """Hold new blocks in place of the old ones, without the history that led to them."""
        before, self.rows = self.rows, rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.rows.localCheckpoint()
        self._before, self._pending = before, []

    def close(self) -> None:
        self.rows.unpersist()

    def _sums(self, run: TreeRun, trees: list[Tree], wanted: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and left-over labels by ensemble, wanted node, feature and bin; and rows and squares of the left-out folds."""
        columns, left_out, sizes, pending, bins_each, rounds = self.columns, self.left_out, self.sizes, self._pending, run.max_bin, self.rounds
        slots = max(1, len(wanted[0]) // 2)

        def loss(block: tuple) -> np.ndarray:
            _, _, fold, left = block
            held = [fold == (-1 if k is None else k) for k in left_out]
            return np.array([[np.count_nonzero(h), np.square(x[h]).sum()] for h, x in zip(held, left)])

        def block_sums(block: tuple, sums: list[JointSums]) -> None:
            number, bins, fold, left = block
            bagged = True
            if run.bagging_fraction < 1:
                bagged = np.random.default_rng([run.seed, rounds, number]).random(len(fold)) < run.bagging_fraction
            for k, tree in enumerate(trees):
                node = leaves(bins, tree)
                use = np.flatnonzero(wanted[k][node] & bagged & (True if left_out[k] is None else fold != left_out[k]))
                sums[k].add(bins, use, node[use] >> 1, left[k][use])

        def task(of: Iterator[tuple]) -> Iterator[tuple]:
            sums, losses = [], np.zeros((len(trees), 2))
            for block in of:
                block = taken_off(block, pending)
                # In a small block, sums by joint bins would be longer than the rows.
                sums = sums or [JointSums(c, sizes, slots, min(JOINT_BINS, len(block[2]))) for c in columns]
                block_sums(block, sums)
                if not trees[0].features:
                    losses += loss(block)
            if sums:
                yield np.stack([s.by_feature(bins_each) for s in sums]), losses

        sums, losses = self.rows.mapPartitions(task).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        return sums.transpose(0, 3, 1, 2, 4), losses

    def losses(self, run: TreeRun) -> list[float]:
        """Mean squared error of each ensemble on the fold it leaves out."""
        if self._root is None:
            stumps = [Tree([], []) for _ in self.columns]
            self._root = self._sums(run, stumps, [np.ones(1, bool)] * len(stumps))
            if self._before is not None:
                self._before.unpersist()
                self._before = None
        return [float(squares / max(n, 1)) for n, squares in self._root[1]]

    def grow(self, run: TreeRun) -> list[Tree]:
        """One more tree for every ensemble."""
        self.losses(run)
        sums, trees = self._root[0], [Tree([], []) for _ in self.columns]
        rng = np.random.default_rng([run.seed, self.rounds])
        for level in range(run.max_depth):
            sides = []
            for k, tree in enumerate(trees):
                feature, cut, side = _splits(sums[k], run, rng)
                tree.features.append(np.array(self.columns[k])[feature])
                tree.cuts.append(cut)
                sides.append(side)
            if level + 1 < run.max_depth:
                # Only the smaller child of each node is summed; the other is what remains of the node.
                small = [side[:, 0].argmin(axis=1) for side in sides]
                wanted = [(s[:, None] == np.arange(2)).ravel() for s in small]
                part, _ = self._sums(run, trees, wanted)
                pairs = np.stack([part, sums - part], axis=2)
                order = np.stack([np.stack([s, 1 - s], axis=1) for s in small])
                sums = np.take_along_axis(pairs, order[..., None, None, None], axis=2).reshape(len(trees), -1, *sums.shape[2:])
        # The first tree takes a full step, later ones follow the gradient of the squared error: twice what is left over.
        step = 2 * run.learning_rate if self.rounds else 1.0
        for tree, side in zip(trees, sides):
            tree.values = step * (side[:, 1] / np.maximum(side[:, 0], 1)).ravel()
        self.rounds += 1
        self._root = None
        self._pending = pending = [*self._pending, trees]
        if len(pending) == KEPT_ROUNDS:
            self._keep(self.rows.map(lambda block: taken_off(block, pending)))
        return trees


def _splits(sums: np.ndarray, run: TreeRun, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut that lower the squared error of each node most, and (rows, labels) x (left, right) of its children."""
    left = sums.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    fits = (np.minimum(left[:, 0], right[:, 0]) >= max(1, run.min_data_in_leaf))
    n_nodes, n_features, n_bins = fits.shape
    chosen = run.n_features(n_features)
    if chosen < n_features:
        fits &= (rng.random((n_nodes, n_features)).argsort(axis=1) < chosen)[..., None]
    score = lambda part: part[:, 1] ** 2 / np.maximum(part[:, 0], 1)
    gain = np.where(fits, score(left) + score(right) - score(total), 0.0).reshape(n_nodes, -1)
    best, nodes = gain.argmax(axis=1), np.arange(n_nodes)
    feature, cut = best // n_bins, best % n_bins
    cut = np.where(gain[nodes, best] > 1e-12, cut, n_bins - 1)
    return feature, cut, np.stack([left[nodes, :, feature, cut], right[nodes, :, feature, cut]], axis=2)
