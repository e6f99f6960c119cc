"""Best-fit packing of tokenised documents into training sequences under several capacities.

Each sequence has a capacity of tokens, of documents and of attention cost (the sum of
squared piece lengths).  Pieces are placed in falling order of length; among the open
sequences that can take a piece under every capacity, the fullest choice wins: the
smallest weighted norm of what would be left, or the largest weighted dot product of
the piece's demand with what is left.

Pieces are dealt at random into groups of bounded size and each group is packed by one
task, so a group leaves at most a few sequences part-filled and nothing needs all
pieces in one place.

Edge cases: a null or empty text is one piece holding only the end id.  Repeated rows and
rows with a null key are packed like any other.  An empty table gives no rows.  Other
columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.common import read_table, texts
from quintal.llm.word_ids import default_tokenizer, word_ids

END_ID = 1
DOCUMENTS_PER_GROUP = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold.  The defaults for documents and attention never bind."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity, weights=(1.0, 0.01, 0.01), rule: str = "norm") -> np.ndarray:
    """The sequence number of each piece.

    ``rule`` is "norm" (smallest weighted norm of the residual) or "dot" (largest weighted
    dot product of demand and residual).  A piece that alone exceeds a capacity is an error.
    """
    limit, weight = capacity.vector(), np.asarray(weights, float)
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (demand > limit).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    demand /= limit
    out = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min() / limit[0] if len(lengths) else 0
    left, names, used, made = np.empty((1024, 3)), np.empty(1024, np.int64), 0, 0
    slack = 1e-9
    for piece in order.tolist():
        need = demand[piece]
        rest = left[:used] - need
        fits = np.flatnonzero((rest >= -slack).all(axis=1))
        if len(fits):
            if rule == "dot":
                at = fits[np.argmax(left[fits] @ (weight * need))]
            else:
                at = fits[np.argmin((rest[fits] ** 2) @ weight)]
            left[at] = rest[at]
        else:
            if used == len(left):
                left, names = np.concatenate([left, left]), np.concatenate([names, names])
            at, used = used, used + 1
            left[at], names[at] = 1 - need, made
            made += 1
        out[piece] = names[at]
        if left[at][0] < least - slack or left[at].min() <= slack:  # nothing more fits: close it
            used -= 1
            left[at], names[at] = left[used], names[used]
    return out


def document_pieces(docs: DataFrame, tokenizer: str, capacity: Capacity, key: str = "doc_id", text: str = "text",
                    end_id: int = END_ID) -> DataFrame:
    """Encode every document, close it with the end id and cut those longer than a sequence."""
    most = capacity.tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, row = word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            sources, parts = [], []
            for k, content in enumerate(texts(batch, "text")):
                ids = encoder.encode(content) + end
                for at in range(0, len(ids), 4 * most):
                    piece = ids[at:at + 4 * most]
                    sources.append(k)
                    parts.append((at // (4 * most), at // 4, len(piece) // 4, zlib.crc32(piece), row + k))
            row += batch.num_rows
            columns = [pa.array(x, pa.int64()) for x in zip(*parts)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(sources, pa.int64())), columns[0].cast(pa.int32()), *columns[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "row"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, row long")


def pack(pieces: DataFrame, documents: int, capacity: Capacity, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece; ``documents`` is how many documents there are."""
    groups = max(1, -(-documents // DOCUMENTS_PER_GROUP))

    def fill(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence = best_fit(rows["length"].to_numpy(), capacity, rule=rule)
        rows = rows.assign(sequence_id=sequence + (int(group[0]) << 40)).sort_values("sequence_id", kind="stable")
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns=["row", "pack_group"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(
        fill, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``capacity``."""
    return pack(document_pieces(docs, tokenizer or default_tokenizer(), capacity), docs.count(), capacity, rule)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
