"""Approximate nearest neighbours through a few stable random projections and a kd-tree.

Each vector is projected to ``PROJECTIONS`` Gaussian directions and a kd-tree orders the
projected points of a block.  A query visits the leaves in the order of their projected
distance and measures true distances there.  The squared projected distance of a point over
its squared true distance follows a chi-square distribution, so the search stops once any
unseen point that is nearer than the present k-th would, with probability ``CONFIDENCE``,
have been met already.

Edge cases: vectors that are null, zero or hold a null or non-finite component take no part,
and neither do rows without an id; a query with fewer candidates returns them all; equal
distances go to the smaller id.  Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.common import read_table
from quintal.llm.vector_blocks import best_of_blocks, finite_vectors

PROJECTIONS = 8  # even, which gives the chi-square distribution a closed form
CONFIDENCE = 0.99
LEAF = 64
NEIGHBOURS = 10
QUERY_EVERY = 100


def chi_square(x: np.ndarray, freedom: int = PROJECTIONS) -> np.ndarray:
    """The distribution function for an even number of degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def directions(width: int) -> np.ndarray:
    return np.random.default_rng(width).normal(size=(width, PROJECTIONS))


class ProjectedTree:
    """The leaves of a kd-tree over projected vectors: their rows and bounding boxes."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, points = vectors, vectors @ directions(vectors.shape[1])
        leaves, waiting = [], [np.arange(len(points))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            order = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
            waiting += [order[:len(rows) // 2], order[len(rows) // 2:]]
        self.rows = np.full((len(leaves), LEAF), -1)
        for k, rows in enumerate(leaves):
            self.rows[k, :len(rows)] = rows
        self.low = np.stack([points[rows].min(0) for rows in leaves])
        self.high = np.stack([points[rows].max(0) for rows in leaves])

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Squared projected distance of each query to each leaf's box."""
        points = (queries @ directions(queries.shape[1]))[:, None, :]
        gaps = np.maximum(0, np.maximum(self.low - points, points - self.high) - 1e-9 * (1 + np.abs(points)))
        return (gaps**2).sum(2)


def search(tree: ProjectedTree, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, most: int = NEIGHBOURS):
    reach = tree.reach(queries)
    order = np.argsort(reach, axis=1, kind="stable")
    reach = np.take_along_axis(reach, order, 1)
    best = np.full((len(queries), most), np.inf)
    names = np.full((len(queries), most), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(order.shape[1]):
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = reach[active, step] / best[active, -1] ** 2
        # With a k-th distance of zero only leaves at a distance are hopeless; 0 / 0 stays in the search.
        active = active[~(chi_square(np.nan_to_num(ratio, nan=0.0)) >= CONFIDENCE)]
        if not len(active):
            break
        for part in np.array_split(active, -(-len(active) // 128)):
            rows = tree.rows[order[part, step]]
            distance = np.sqrt(((tree.vectors[rows] - queries[part, None, :]) ** 2).sum(2))
            distance[(rows < 0) | (ids[rows] == query_ids[part, None])] = np.inf
            distance, found = np.c_[best[part], distance], np.c_[names[part], ids[rows]]
            nearest = np.lexsort((found, distance), axis=1)[:, :most]
            best[part], names[part] = np.take_along_axis(distance, nearest, 1), np.take_along_axis(found, nearest, 1)
    met = np.isfinite(best)
    return np.repeat(query_ids, met.sum(1)), names[met], best[met]


def nearest(vectors: DataFrame, queries: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """The ``most`` nearest vectors found for each query (vec_id, embedding) by Euclidean distance."""
    some = F.exists("vector", lambda x: x != 0)
    return best_of_blocks(finite_vectors(vectors).where(some), finite_vectors(queries).where(some), ProjectedTree,
                          lambda *found: search(*found, most), most, "double", ascending=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
