"""Random forest of fully grown regression trees, fitted in one Spark job.

Spark spreads the training rows evenly over shards of bounded size.  A task draws bootstrap
samples of its shard and grows a few trees on them, level by level, until no split helps, so
depth has no limit and no job waits for a tree level.  The forest's trees are shared out over
the shards, at least one to each; a prediction is their mean, weighted by their shards' rows.
Fully grown trees have about a node per training row, so they stay in a table (``tree_tables``).

Every split considers all columns: one category against the rest, or a number against any
value between two neighbours.

Odd values: a missing number counts as larger than all others; a category without an indicator
of its own is never taken apart from the rest; without training rows, predictions are NaN.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.functions.frames import union_all
from quintal.models.tree_tables import TreeParams, TreeTableModel, shard_count, stored_parts

TREES_PER_TASK = 25
TREE_SCHEMA = "rows long, columns binary, values binary, children binary"


def _finite(values: np.ndarray) -> np.ndarray:
    return np.nan_to_num(values.astype(float), nan=np.finfo(float).max)


def _goes_right(value: np.ndarray, split: np.ndarray, categorical: np.ndarray) -> np.ndarray:
    return np.where(categorical, value == split, value >= split)


def _column_splits(value, node, residual, count, min_rows, shared):
    """Largest drop in squared error and its split value, in one column, for each node.

    Rows come sorted by node, then value; the residuals of a node add up to 0.  ``shared`` is the category that can't be split off,
    or None for a number.
    """
    first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (value[1:] != value[:-1])])
    owner, at = node[first], value[first]
    rows, sums = np.diff(np.r_[first, len(node)]), np.add.reduceat(residual, first)
    new_node = np.r_[True, owner[1:] != owner[:-1]]
    if shared is None:  # everything from this value on goes right
        before_rows, before_sums = np.cumsum(rows) - rows, np.cumsum(sums) - sums
        rows = count[owner] - (before_rows - before_rows[new_node][owner])
        sums = before_sums[new_node][owner] - before_sums
    rest = count[owner] - rows
    allowed = (rows >= min_rows) & (rest >= min_rows)
    if shared is not None:
        allowed &= at != shared
    gain = np.where(allowed, sums**2 / rows + sums**2 / np.maximum(rest, 1), -np.inf)
    best = np.maximum.reduceat(gain, np.flatnonzero(new_node))
    winners = np.flatnonzero(gain == best[owner])[::-1]
    chosen = np.zeros(len(count), dtype=np.int64)
    chosen[owner[winners]] = winners  # the lowest value wins a tie
    split = at[chosen]
    if shared is None:
        below = at[np.maximum(chosen - 1, 0)]
        middle = below / 2 + split / 2
        split = np.where(middle > below, middle, split)
    return best, split


def _by_child(rows: np.ndarray, right: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Rows that come sorted by parent, now by child; ``places`` are those of all left and of all right children's rows."""
    out = np.empty_like(rows)
    out[places[0]], out[places[1]] = rows.take(np.flatnonzero(~right)), rows.take(np.flatnonzero(right))
    return out


def grow_tree(columns: np.ndarray, label: np.ndarray, shared: list[float], min_rows: int):
    """Split column (-1 in leaves), split or leaf value and left child of every node; the right child follows it.

    ``columns`` holds one row per column, those of categories first.
    """
    orders = [np.argsort(c, kind="stable") for c in columns]
    node, nodes = np.zeros(len(label), dtype=np.int64), 1
    out, made = [], 1
    while nodes:
        count = np.bincount(node, minlength=nodes)
        mean = np.bincount(node, label, nodes) / count
        residual = label - mean[node]
        # A split has to beat the rounding error of the sums.
        gain = 1e-10 * np.bincount(node, residual**2, nodes) + count * (1e-9 * mean) ** 2
        column, value = np.full(nodes, -1), mean
        for j, order in enumerate(orders):
            best, split = _column_splits(columns[j].take(order), node, residual.take(order), count, min_rows,
                                         shared[j] if j < len(shared) else None)
            better = best > gain
            gain, column, value = np.where(better, best, gain), np.where(better, j, column), np.where(better, split, value)
        inner = column >= 0
        rank = np.cumsum(inner) - 1
        out.append((column.astype(np.int16), value, np.where(inner, made + 2 * rank, 0).astype(np.int32)))
        rows = np.flatnonzero(inner[node])
        at = node[rows]
        right = _goes_right(columns[column[at], rows], value[at], column[at] < len(shared))
        nodes = 2 * int(inner.sum())
        made += nodes
        # The rows of a node stay side by side, in their old order, so that reading them stays in a processor's cache.
        node = np.repeat(np.arange(nodes), np.bincount(2 * rank[at] + right, minlength=nodes))
        in_right = node % 2 == 1
        places = np.flatnonzero(~in_right), np.flatnonzero(in_right)
        rows = _by_child(rows, right, places)
        moved = np.full(len(label), -1)
        moved[rows] = np.arange(len(rows))
        for j, order in enumerate(orders):
            order = moved.take(order)
            order = order.take(np.flatnonzero(order >= 0))
            orders[j] = _by_child(order, in_right.take(order), places)
        columns, label = columns.take(rows, axis=1), label.take(rows)
    return tuple(np.concatenate(part) for part in zip(*out))


def tree_values(columns: np.ndarray, n_categorical: int, column: np.ndarray, value: np.ndarray, child: np.ndarray) -> np.ndarray:
    node = np.zeros(columns.shape[1], dtype=np.int64)
    rows = np.arange(columns.shape[1])
    while True:
        rows = rows[column[node[rows]] >= 0]
        if not len(rows):
            return value[node]
        at = node[rows]
        node[rows] = child[at] + _goes_right(columns[column[at], rows], value[at], column[at] < n_categorical)


class DeepForest(Estimator, TreeParams):
    """``inputCols`` are category indices with nominal metadata, as ``RareCategoryIndexer`` makes them."""

    @keyword_only
    def __init__(self, *, inputCols=None, numericCols=None, labelCol="label", predictionCol="prediction",
                 trees=200, minRowsPerLeaf=2, seed=42, rowsPerShard=500_000):
        super().__init__()
        kwargs = dict(self._input_kwargs)
        self.trees, self.min_rows = kwargs.pop("trees", 200), kwargs.pop("minRowsPerLeaf", 2)
        self.seed, self.rows_per_shard = kwargs.pop("seed", 42), kwargs.pop("rowsPerShard", 500_000)
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "DeepForestModel":
        categories, numbers = self.getInputCols(), self.getOrDefault(self.numericCols)
        shared = [df.schema[c].metadata["ml_attr"]["num_vals"] - 1.0 for c in categories]
        seed, min_rows = self.seed, self.min_rows
        typed = df.select(*categories, *[F.col(c).cast("double") for c in numbers],
                          F.col(self.getLabelCol()).cast("double").alias("__label"))
        shards = shard_count(typed.count(), self.rows_per_shard)
        per_shard = -(-self.trees // shards)
        shares = [min(TREES_PER_TASK, per_shard - done) for done in range(0, per_shard, TREES_PER_TASK)]

        def fit_share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [b for b in batches if len(b)]
            if not parts:
                return
            # A fixed row order makes the drawn rows, and so the trees, repeatable.
            shard = pd.concat(parts).sort_values([*categories, *numbers, "__label"])
            label, trees = shard.pop("__label").to_numpy(), int(shard.pop("__trees").iloc[0])
            columns = np.stack([_finite(shard[c].to_numpy()) for c in shard])
            draw = np.random.default_rng([seed, TaskContext.get().partitionId()])
            for _ in range(trees):
                rows = draw.integers(0, len(label), len(label))
                tree = grow_tree(columns[:, rows], label[rows], shared, min_rows)
                yield pd.DataFrame([[len(label), *[part.tobytes() for part in tree]]],
                                   columns=["rows", "columns", "values", "children"])

        # Each share of the trees gets its own copy of the shards, so tasks grow them side by side.
        copies = union_all([typed.withColumn("__trees", F.lit(n)).repartition(shards) for n in shares])
        model = DeepForestModel(stored_parts(copies.mapInPandas(fit_share, TREE_SCHEMA)))
        return model._set(inputCols=categories, numericCols=numbers, predictionCol=self.getPredictionCol())


class DeepForestModel(TreeTableModel):
    """Each part is one tree."""

    def part_values(self):
        n_categorical = len(self.getInputCols())

        def values(tree: dict, columns: list[np.ndarray]) -> np.ndarray:
            return tree_values(np.stack([_finite(c) for c in columns]), n_categorical, np.frombuffer(tree["columns"], np.int16),
                               np.frombuffer(tree["values"]), np.frombuffer(tree["children"], np.int32))

        return values
