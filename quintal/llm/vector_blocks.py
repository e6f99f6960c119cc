"""Queries against all vectors, block by block.

Candidate vectors stay where they are read: a task indexes a batch of them at a time.  The queries,
a small share of all vectors, are written to the shared folder in blocks of bounded size, which
every task reads one after another.  Only the best of each pair of blocks leave the task, so what
is shuffled are ids and scores, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintal.llm.common import fresh_folder, open_folder

QUERIES_PER_BLOCK = 1024


def finite_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and vector (array of double) of the rows whose vector has only finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))


def _store_queries(queries: DataFrame) -> str:
    """Write the queries to a new folder, in blocks that share a width, and return it."""
    count = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def pack(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        return pd.DataFrame({"width": [group[1]], "ids": [frame["vec_id"].to_numpy("<i8").tobytes()],
                             "vectors": [np.stack(frame["vector"].to_numpy()).astype("<f8").tobytes()]})

    dealt = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block"), F.size("vector").alias("width"))
    folder = fresh_folder(queries.sparkSession, "query-vectors")
    dealt.applyInPandas(pack, "width int, ids binary, vectors binary").write.parquet(folder)
    return folder


def _query_blocks(folder: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of the stored queries, one block in memory at a time."""
    files, root = open_folder(folder)
    for name in sorted(f.path for f in files.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet")):
        with files.open_input_file(name) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                for row in batch.to_pylist():
                    ids = np.frombuffer(row["ids"], "<i8")
                    yield ids, np.frombuffer(row["vectors"], "<f8").reshape(len(ids), row["width"])


def best_of_blocks(candidates: DataFrame, queries: DataFrame, prepare: Callable, search: Callable, most: int,
                   score_type: str, ascending: bool) -> DataFrame:
    """query_id, rank, vec_id and score of the ``most`` best candidates of each query; ties go to the smaller id.

    ``prepare(vectors)`` makes the index of a candidate block; ``search(index, ids, query_ids, queries)`` gives
    arrays (query_id, vec_id, score) with at least the best of the block.  Vectors of different
    widths aren't compared.
    """
    folder = _store_queries(queries)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            widths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
            blocks = {}
            for width in np.unique(widths).tolist():
                rows = widths == width
                blocks[width] = prepare(values[np.repeat(rows, widths)].reshape(-1, width)), ids[rows]
            for query_ids, block in _query_blocks(folder):
                if block.shape[1] in blocks:
                    found = search(*blocks[block.shape[1]], query_ids, block)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = candidates.select("vec_id", "vector").mapInArrow(work, f"query_id long, vec_id long, score {score_type}")
    score = F.col("score").asc() if ascending else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def best_rows(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores, ties to smaller ids; ``scores`` is one row."""
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:most]]
