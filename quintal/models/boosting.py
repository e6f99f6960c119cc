"""Squared-error gradient-boosted trees with an L2 leaf penalty, fitted on shards of the rows.

Spark spreads the training rows evenly over four to six shards.  One task per shard
fits a whole ensemble to its rows, and a prediction is the mean over the shards' ensembles,
weighted by their rows.  Boosting is sequential, so a fit that synchronises the cluster at every
tree level pays thousands of job starts; this one pays one.  Every row to score passes through
all ensembles, so their number is bounded: the work grows with the rows, not with their square.
The price is that a shard, and the time and memory of its task, grow with the training rows.

Columns are binned into numbered slots: one per category, one per quantile bin of a number.
A split is named by one slot.  A category's slot sends its own rows to the right, which is
the split on its 0/1 indicator; a number's slot sends its bin and all higher ones there.

Odd values: a missing number counts as larger than all others; a category without a slot
of its own goes left at every split on that column; without training rows, predictions are NaN.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.models.tree_tables import TreeParams, TreeTableModel, shard_count, stored_parts

MOST_ENSEMBLES = 6
ROWS_PER_BLOCK = 65_536
ROW_NUMBERS = np.arange(ROWS_PER_BLOCK)
LEAVES_PER_SET = 64
MOST_JOINT_VALUES = 5_000
FEWEST_SEARCHED_ROWS = 20_000
FEWEST_JOINT_ROWS = 200_000
ROWS_PER_COUNT = 262_144
ENSEMBLE_SCHEMA = "rows long, base double, splits binary, leaves binary"


@dataclass(frozen=True)
class Slots:
    """How raw columns map to slots: the categories' widths, then the numbers' inner bin edges."""

    widths: list[int]
    edges: list[list[float]]

    def starts(self) -> np.ndarray:
        return np.cumsum([0, *self.widths, *[len(e) + 1 for e in self.edges]])

    def of(self, columns: list[np.ndarray]) -> np.ndarray:
        """Slot of every row (second axis) in every column (first axis)."""
        k, starts = len(self.widths), self.starts()
        out = np.empty((len(columns), len(columns[0])), dtype=np.min_scalar_type(starts[-1]))
        for j, c in enumerate(columns):
            out[j] = starts[j] + (c.astype(np.int64) if j < k else np.searchsorted(self.edges[j - k], c, side="left"))
        return out

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per slot: its column, the last slot that goes right with it, and whether it can split.

        One more slot at the end stands for "no split": no row reaches it, so all go left.
        """
        starts, k = self.starts(), len(self.widths)
        total = starts[-1]
        column = np.append(np.repeat(np.arange(len(starts) - 1), np.diff(starts)), 0)
        last = np.arange(total + 1)
        usable = np.ones(total, dtype=bool)
        usable[starts[1:k + 1] - 1] = False  # values without an indicator
        usable[starts[k:-1]] = False  # a number's lowest bin would send every row right
        for lo, hi in zip(starts[k:-1], starts[k + 1:]):
            last[lo:hi] = hi - 1
        return column, last, usable


def _blocks(rows: np.ndarray) -> Iterator[slice]:
    """Runs of rows short enough for a processor's cache."""
    return (slice(lo, lo + ROWS_PER_BLOCK) for lo in range(0, rows.shape[1], ROWS_PER_BLOCK))


def _next_nodes(rows: np.ndarray, node: np.ndarray, split: np.ndarray, column: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Node of every row one level further down; nodes are numbered from 0 in each level."""
    if len(split) <= 8:  # comparing whole columns is faster than looking up each row's own split
        right = np.zeros(len(node), dtype=bool)
        for k, slot in enumerate(split.tolist()):
            value = rows[column[slot]]
            right |= (node == k) & ((value >= slot) if last[slot] > slot else (value == slot))
    else:
        at = node.astype(np.intp)
        place = (column[split] * len(node)).take(at, mode="clip")
        place += ROW_NUMBERS[:len(node)]
        value = rows.ravel().take(place, mode="clip")
        right = (value >= split.astype(rows.dtype).take(at, mode="clip")) & (value <= last[split].astype(rows.dtype).take(at, mode="clip"))
    return 2 * node + right


def _leaf_numbers(rows: np.ndarray, tree: np.ndarray, column: np.ndarray, last: np.ndarray) -> np.ndarray:
    node, first = np.zeros(rows.shape[1], dtype=np.uint16), 0
    while first < len(tree):
        node = _next_nodes(rows, node, tree[first:2 * first + 1], column, last)
        first = 2 * first + 1
    return node


def _joint_columns(starts: np.ndarray) -> list[tuple[int, int]]:
    """Runs of neighbouring columns that have few values together."""
    runs, widths = [], np.diff(starts).tolist()
    for j, width in enumerate(widths):
        if runs and size * width <= MOST_JOINT_VALUES:
            runs[-1], size = (runs[-1][0], j + 1), size * width
        else:
            runs.append((j, j + 1))
            size = width
    return runs


def _joint_codes(rows: np.ndarray, starts: np.ndarray, runs: list[tuple[int, int]], tables: int) -> list[np.ndarray]:
    """For every run of columns, the joint value of each row, in a type that can number that many tables of them."""
    out = []
    for lo, hi in runs:
        size = int(np.prod(np.diff(starts[lo:hi + 1])))
        code = np.zeros(rows.shape[1], dtype=np.min_scalar_type(size * tables))
        for j in range(lo, hi):
            code *= code.dtype.type(starts[j + 1] - starts[j])
            code += (rows[j] - rows.dtype.type(starts[j])).astype(code.dtype)
        out.append(code)
    return out


def _reachable_leaves(tree: np.ndarray, column: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Per lower subtree and slot: a bit for every leaf that a row with that slot may reach.

    The lower subtrees are those with at most 64 leaves.
    """
    kind = np.min_scalar_type(len(last))
    slot, column = np.arange(len(last) - 1, dtype=kind), column.astype(kind)
    below, half, reach = len(tree) + 1, 1, np.ones((len(tree) + 1, 1), dtype=np.uint8)
    while below > 1 and half < LEAVES_PER_SET:
        below //= 2
        split = tree[below - 1:2 * below - 1]
        right = (slot >= split.astype(kind)[:, None]) & (slot <= last[split].astype(kind)[:, None])
        either = column[:-1] != column[split][:, None]
        reach = reach.astype(f"u{max(1, half // 4)}", copy=False)
        reach = reach[::2] * ~right | (reach[1::2] << half) * (right | either)
        half *= 2
    return reach.astype(np.uint64, copy=False)


class LeafSearch:
    """Finds the leaves of many rows by intersecting, over the columns, the leaves that their slots leave open."""

    def __init__(self, starts: np.ndarray, depth: int):
        self.starts, self.runs = starts, _joint_columns(starts)
        self.top = max(1, 2**depth // LEAVES_PER_SET)

    def codes(self, rows: np.ndarray) -> list[np.ndarray]:
        """For every run of columns, the place of each row's joint value in the tables below."""
        return _joint_codes(rows, self.starts, self.runs, self.top)

    def leaves(self, rows: np.ndarray, codes: list[np.ndarray], tree: np.ndarray, reach: np.ndarray, column: np.ndarray, last: np.ndarray) -> np.ndarray:
        subtree = _leaf_numbers(rows, tree[:self.top - 1], column, last)
        left = None
        for (lo, hi), code in zip(self.runs, codes):
            table = reach[:, self.starts[lo]:self.starts[lo + 1]]
            for j in range(lo + 1, hi):
                table = (table[:, :, None] & reach[:, None, self.starts[j]:self.starts[j + 1]]).reshape(self.top, -1)
            place = code + subtree.astype(code.dtype) * code.dtype.type(table.shape[1]) if self.top > 1 else code
            found = table.ravel().take(place, mode="clip")
            left = found if left is None else np.bitwise_and(left, found, out=left)
        left -= np.uint64(1)  # one bit is left, so the bits below it tell its number
        return np.bitwise_count(left) + subtree * np.uint16(LEAVES_PER_SET)


def _histograms(rows, residual, node, n_nodes, starts) -> np.ndarray:
    """Rows and sum of residuals (first axis) by node and slot."""
    out = np.zeros((2, n_nodes, starts[-1]))
    cells = np.empty(len(node), dtype=np.intp)
    for values, lo, hi in zip(rows, starts, starts[1:]):
        np.multiply(node, hi - lo, out=cells)
        np.add(cells, values, out=cells)
        cells -= lo
        out[0, :, lo:hi] = np.bincount(cells, minlength=n_nodes * (hi - lo)).reshape(n_nodes, -1)
        out[1, :, lo:hi] = np.bincount(cells, residual, n_nodes * (hi - lo)).reshape(n_nodes, -1)
    return out


def _child_histograms(parents, rows, residual, node, starts) -> np.ndarray:
    """The histograms one level down.

    In large shards only the smaller child of each node is counted; the other one is the difference.
    """
    n_parents = parents.shape[1]
    if len(node) <= ROWS_PER_BLOCK:  # counting all is as fast, and free of the difference's rounding
        return _histograms(rows, residual, node, 2 * n_parents, starts)
    sizes = np.bincount(node, minlength=2 * n_parents)
    right = sizes[1::2] < sizes[::2]
    smaller = np.stack([~right, right], axis=1).ravel()
    counted = np.zeros_like(parents)
    for block in _blocks(rows):
        kept = np.flatnonzero(smaller.take(node[block], mode="clip"))
        counted += _histograms(rows[:, block].take(kept, axis=1, mode="clip"), residual[block].take(kept, mode="clip"), node[block].take(kept, mode="clip") // 2, n_parents, starts)
    out = np.empty((2, 2 * n_parents, starts[-1]))
    out[:, smaller], out[:, ~smaller] = counted, parents - counted
    return out


def _best_splits(histograms, allowed, starts, n_categorical, penalty) -> np.ndarray:
    """Slot with the largest drop in penalised squared error per node; the last slot where none helps."""
    (count, grad), n_nodes, total = histograms.copy(), histograms.shape[1], starts[-1]
    first = slice(starts[0], starts[1])
    all_count, all_grad = count[:, first].sum(1, keepdims=True), grad[:, first].sum(1, keepdims=True)
    for lo, hi in zip(starts[n_categorical:-1], starts[n_categorical + 1:]):
        count[:, lo:hi] = count[:, lo:hi][:, ::-1].cumsum(1)[:, ::-1]
        grad[:, lo:hi] = grad[:, lo:hi][:, ::-1].cumsum(1)[:, ::-1]
    left_count = all_count - count
    gain = grad**2 / (count + penalty) + (all_grad - grad) ** 2 / (left_count + penalty)
    gain[(count < 1) | (left_count < 1) | ~allowed] = -np.inf
    best = gain.argmax(1)
    helps = gain[np.arange(n_nodes), best] > (all_grad**2 / (all_count + penalty))[:, 0] * (1 + 1e-12)
    return np.where(helps, best, total)


class TreeGrower:
    """Grows trees on many rows, with few passes over narrow arrays.

    Neighbouring columns are counted together, by their joint values, and only in the smaller child of each
    node.  One sum holds both the rows and their residuals: every row adds its residual and a unit that is
    larger than all residuals together.
    """

    def __init__(self, rows: np.ndarray, slots: Slots, depth: int):
        self.rows, self.starts, self.n_categorical, self.depth = rows, slots.starts(), len(slots.widths), depth
        self.column, self.last, _ = slots.tables()
        self.runs = _joint_columns(self.starts)
        self.codes = _joint_codes(rows, self.starts, self.runs, max(1, 2**depth // 16))
        self.widths = [np.diff(self.starts[lo:hi + 1]) for lo, hi in self.runs]
        # The slot of every column in the run, for each joint value.
        self.slots = [np.indices(w).reshape(len(w), -1) + self.starts[lo:hi, None] for w, (lo, hi) in zip(self.widths, self.runs)]

    def _by_slot(self, joint: list[np.ndarray]) -> np.ndarray:
        """Sums by node and slot from those by node and joint value."""
        return np.concatenate([table.reshape(-1, *widths).sum(axis=tuple(k + 1 for k in range(len(widths)) if k != j))
                               for table, widths in zip(joint, self.widths) for j in range(len(widths))], axis=1)

    def _right_sides(self, split: np.ndarray) -> list[np.ndarray | None]:
        """Per run of columns, by eight nodes and joint value: a bit for every node that sends such rows to the right."""
        column, out = self.column[split], []
        for (lo, hi), slots in zip(self.runs, self.slots):
            own = np.flatnonzero((column >= lo) & (column < hi))
            right = np.zeros((len(split), slots.shape[1]), dtype=bool)
            for k in own.tolist():
                slot = slots[column[k] - lo]
                right[k] = (slot >= split[k]) & (slot <= self.last[split[k]])
            out.append(np.packbits(right.reshape(-1, 8, right.shape[1]), axis=1, bitorder="little").ravel() if len(own) else None)
        return out

    def _next_nodes(self, block: slice, node: np.ndarray, split: np.ndarray, sides: list[np.ndarray | None]) -> np.ndarray:
        if not sides:
            return _next_nodes(self.rows[:, block], node, split, self.column, self.last)
        eight, right = node >> 3, np.zeros(len(node), dtype=np.uint8)
        for code, slots, side in zip(self.codes, self.slots, sides):
            if side is not None:
                place = eight.astype(code.dtype)
                place *= code.dtype.type(slots.shape[1])
                place += code[block]
                right |= side.take(place, mode="clip")
        right >>= (node & 7).astype(np.uint8)
        return 2 * node + (right & np.uint8(1))

    def grow(self, residual: np.ndarray, drawn: np.ndarray, allowed: np.ndarray, penalty: float):
        """The splits of one tree, every row's leaf, and by leaf the drawn rows and the sum of their residuals."""
        unit = 2.0 ** (math.frexp(np.abs(residual).sum())[1] + 1)
        weight = np.where(drawn, residual + unit, 0.0)
        node = np.zeros(len(residual), dtype=np.min_scalar_type(2**self.depth - 1))
        blocks = [slice(lo, lo + ROWS_PER_COUNT) for lo in range(0, len(node), ROWS_PER_COUNT)]
        tree, slot = np.empty(2**self.depth - 1, dtype=np.int32), np.arange(self.starts[-1])
        sums = self._by_slot([np.bincount(code, weight, slots.shape[1]) for code, slots in zip(self.codes, self.slots)])
        for level in range(self.depth):
            count = np.rint(sums / unit)
            split = _best_splits(np.stack([count, sums - count * unit]), allowed, self.starts, self.n_categorical, penalty)
            tree[2**level - 1:2 * 2**level - 1] = split
            right = (count * ((slot >= split[:, None]) & (slot <= self.last[split][:, None]))).sum(1)
            right_is_smaller = 2 * right <= count[:, :self.starts[1]].sum(1)
            smaller = np.stack([~right_is_smaller, right_is_smaller], axis=1).ravel()
            sides = self._right_sides(split) if len(split) > 8 else []
            joint = [np.zeros(len(split) * slots.shape[1]) for slots in self.slots]
            for block in blocks:
                node[block] = own = self._next_nodes(block, node[block], split, sides)
                if level + 1 == self.depth:
                    continue
                kept = np.flatnonzero(smaller.take(own, mode="clip") & drawn[block])
                parent, add = own.take(kept, mode="clip").astype(np.intp) >> 1, weight[block].take(kept, mode="clip")
                for table, code, slots in zip(joint, self.codes, self.slots):
                    cells = parent * slots.shape[1]
                    cells += code[block].take(kept, mode="clip")
                    table += np.bincount(cells, add, len(table))
            if level + 1 < self.depth:
                counted, parents = self._by_slot(joint), sums
                sums = np.empty((len(smaller), self.starts[-1]))
                sums[smaller], sums[~smaller] = counted, parents - counted
        total = np.bincount(node, weight, 2**self.depth)
        count = np.rint(total / unit)
        return tree, node, count, total - count * unit


def fit_ensemble(rows: np.ndarray, label: np.ndarray, slots: Slots, *, trees: int, depth: int, rate: float,
                 row_sampling: float, feature_sampling: float, penalty: float, seed: int):
    """Base value, split slots (trees x inner nodes) and leaf values (trees x leaves) for one shard."""
    rng = np.random.default_rng(seed)
    column, last, usable = slots.tables()
    candidates = np.flatnonzero(usable)
    starts = slots.starts()
    numeric_start = starts[len(slots.widths)]
    # Numbers are one feature each, indicators too: a feature is drawn for a tree as a whole.
    feature = np.where(candidates < numeric_start, candidates, -1 - column[candidates])
    features = np.unique(feature)
    drawn = max(1, round(feature_sampling * len(features)))
    splits = np.full((trees, 2**depth - 1), len(usable), dtype=np.int32)
    leaves = np.zeros((trees, 2**depth))
    base = label.mean()
    residual = label - base
    grower = TreeGrower(rows, slots, depth) if len(label) >= FEWEST_JOINT_ROWS else None
    for t in range(trees):
        allowed = np.zeros(len(usable), dtype=bool)
        if len(features):
            allowed[candidates[np.isin(feature, rng.choice(features, drawn, replace=False))]] = True
        sample = rng.random(len(label)) < row_sampling
        if grower:
            splits[t], node, count, total = grower.grow(residual, sample, allowed, penalty)
            leaves[t] = rate * total / (count + penalty)
            residual -= leaves[t].take(node, mode="clip")
            continue
        seen, missed = np.flatnonzero(sample), np.flatnonzero(~sample)
        drawn_rows, drawn_residual = rows.take(seen, axis=1, mode="clip"), residual.take(seen, mode="clip")
        node = np.zeros(len(seen), dtype=np.uint16)
        histograms = _histograms(drawn_rows, drawn_residual, node, 1, starts)
        for level in range(depth):
            first = 2**level - 1
            if level:
                histograms = _child_histograms(histograms, drawn_rows, drawn_residual, node, starts)
            found = _best_splits(histograms, allowed, starts, len(slots.widths), penalty)
            splits[t, first:first + 2**level] = found
            for block in _blocks(drawn_rows):
                node[block] = _next_nodes(drawn_rows[:, block], node[block], found, column, last)
        total = np.bincount(node, drawn_residual, 2**depth)
        leaves[t] = rate * total / (np.bincount(node, minlength=2**depth) + penalty)
        residual[seen] -= leaves[t].take(node, mode="clip")
        other_rows = rows.take(missed, axis=1, mode="clip")
        for block in _blocks(other_rows):
            residual[missed[block]] -= leaves[t].take(_leaf_numbers(other_rows[:, block], splits[t], column, last))
    return base, splits, leaves


def ensemble_values(rows: np.ndarray, slots: Slots, base: float, splits: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    column, last, _ = slots.tables()
    out = np.full(rows.shape[1], base)
    if len(out) < FEWEST_SEARCHED_ROWS:  # the tables of a search would cost more than they save
        for tree, values in zip(splits, leaves):
            out += values.take(_leaf_numbers(rows, tree, column, last))
        return out
    search = LeafSearch(slots.starts(), (splits.shape[1] + 1).bit_length() - 1)
    reach = [_reachable_leaves(tree, column, last) for tree in splits]
    for block in _blocks(rows):
        some = np.ascontiguousarray(rows[:, block])
        codes, total = search.codes(some), out[block]
        for tree, open_leaves, values in zip(splits, reach, leaves):
            total += values.take(search.leaves(some, codes, tree, open_leaves, column, last), mode="clip")
    return out


class BoostedTrees(Estimator, TreeParams):
    """``inputCols`` are category indices with nominal metadata, as ``RareCategoryIndexer`` makes them."""

    @keyword_only
    def __init__(self, *, inputCols=None, numericCols=None, labelCol="label", predictionCol="prediction",
                 settings=None, rowsPerShard=500_000):
        super().__init__()
        kwargs = dict(self._input_kwargs)
        self.settings = kwargs.pop("settings")
        self.rows_per_shard = kwargs.pop("rowsPerShard", 500_000)
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "BoostedTreesModel":
        s = self.settings
        categories, numbers = self.getInputCols(), self.getOrDefault(self.numericCols)
        typed = df.select(*categories, *[F.col(c).cast("double") for c in numbers],
                          F.col(self.getLabelCol()).cast("double").alias("__label"))
        cuts = typed.approxQuantile(numbers, [i / s.max_bins for i in range(s.max_bins)], 0.1 / s.max_bins)
        slots = Slots([df.schema[c].metadata["ml_attr"]["num_vals"] for c in categories], [sorted(set(c)) for c in cuts])
        shards = min(MOST_ENSEMBLES, shard_count(typed.count(), self.rows_per_shard))
        names = [*categories, *numbers, "__label"]

        def fit_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [b for b in batches if len(b)]
            if not parts:
                return
            shard = [np.concatenate([part[c].to_numpy() for part in parts]) for c in names]
            parts.clear()
            # A fixed row order makes the sampled rows, and so the fit, repeatable.
            order = np.lexsort(shard[::-1])
            label = shard.pop()[order]
            rows = slots.of(shard).take(order, axis=1)
            del shard, order
            base, splits, leaves = fit_ensemble(
                rows, label, slots, trees=s.n_trees, depth=s.max_depth, rate=s.learning_rate, row_sampling=s.row_sampling,
                feature_sampling=s.feature_sampling, penalty=s.l2_leaf_penalty, seed=s.seed)
            yield pd.DataFrame({"rows": [len(label)], "base": [base], "splits": [splits.tobytes()], "leaves": [leaves.tobytes()]})

        model = BoostedTreesModel(stored_parts(typed.repartition(shards).mapInPandas(fit_shard, ENSEMBLE_SCHEMA)))
        model._set(slots=json.dumps([slots.widths, slots.edges]), trees=s.n_trees)
        return model._set(inputCols=categories, numericCols=numbers, predictionCol=self.getPredictionCol())


class BoostedTreesModel(TreeTableModel):
    """Each part is the ensemble of one shard."""

    slots = Param(Params._dummy(), "slots", "JSON: categories' widths and numbers' bin edges", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "trees of each ensemble", TypeConverters.toInt)
    usedTrees = Param(Params._dummy(), "usedTrees", "first trees of each ensemble that predict; all when unset", TypeConverters.toInt)

    def with_trees(self, count: int) -> "BoostedTreesModel":
        """The model that a fit with only ``count`` trees gives: no tree depends on later ones."""
        model = self.copy()
        return model._set(usedTrees=count)

    def part_values(self):
        slots, trees = Slots(*json.loads(self.getOrDefault(self.slots))), self.getOrDefault(self.trees)
        used = self.getOrDefault(self.usedTrees) if self.isSet(self.usedTrees) else trees

        def values(ensemble: dict, columns: list[np.ndarray]) -> np.ndarray:
            return ensemble_values(slots.of(columns), slots, ensemble["base"], np.frombuffer(ensemble["splits"], np.int32).reshape(trees, -1)[:used],
                                   np.frombuffer(ensemble["leaves"]).reshape(trees, -1)[:used])

        return values
