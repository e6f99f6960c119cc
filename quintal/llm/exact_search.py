"""Exact top-k search by inner product, term at a time.

Vectors are quantised to integers and each candidate block is turned into postings: for every
component, the rows where it isn't zero and their weights.  A query goes through its own
non-zero components and scatters weighted postings into a dense array of scores; a partition
selection takes the best of the block and the blocks' bests are merged.

Edge cases: vectors that are null or hold a null or non-finite component take no part, and
neither do rows without an id; a query with fewer candidates returns them all; equal scores
go to the smaller id.  Inner products must fit 64-bit integers.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.common import read_table
from quintal.llm.vector_blocks import best_of_blocks, best_rows, finite_vectors

LEVELS = 256
NEIGHBOURS = 5
QUERY_EVERY = 50


def quantised(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * LEVELS).astype(np.int64)


def postings(vectors: np.ndarray) -> tuple[int, list[tuple[np.ndarray | slice, np.ndarray]]]:
    """The number of rows, and for each component its rows and weights."""
    out = []
    for column in quantised(vectors).T:
        rows = np.flatnonzero(column)
        out.append((slice(None) if len(rows) == len(column) else rows, column[rows]))
    return len(vectors), out


def search(index, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, most: int = NEIGHBOURS):
    size, terms = index
    found = []
    for query_id, query in zip(query_ids.tolist(), quantised(queries)):
        scores = np.zeros(size, np.int64)
        for term in np.flatnonzero(query).tolist():
            rows, weights = terms[term]
            scores[rows] += query[term] * weights
        others = np.flatnonzero(ids != query_id)
        best = others[best_rows(scores[others], ids[others], most)]
        found.append((np.full(len(best), query_id), ids[best], scores[best]))
    return [np.concatenate(x) for x in zip(*found)]


def top_products(vectors: DataFrame, queries: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """The ``most`` candidates of the highest integer inner product for each query (vec_id, embedding)."""
    return best_of_blocks(finite_vectors(vectors), finite_vectors(queries), postings,
                          lambda *found: search(*found, most), most, "long", ascending=False)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
