"""Importance resampling: drawing the documents that look most like a target collection.

Documents and target texts are described by hashed counts of their runs of one to a few words.
A document weighs the more, the likelier its runs are in the target than in all documents; noise
from a hash of its id turns the ranking into a draw without replacement.

A run's hash is its CRC-32.  Each document is scanned once, with its words one space apart, and
only the running CRC at every word end is kept.  The CRC of a run follows from two of them: the
checksum is linear over GF(2), so shifting the earlier CRC by the run's length cancels everything
before the run.

Odd rows: a null or wordless text has no runs, weight 0 and is never drawn; repeated documents
count as often as they occur; a null id is hashed as an empty text and comes last at ties.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quintal.llm.common import numbered, read_table, stored
from quintal.llm.plain_words import plain_words

BUCKETS = 10_000
LONGEST_RUN = 2
_SHORT = 64
_BATCH_WORDS = 50_000


def _byte_step() -> np.ndarray:
    """What one zero byte makes of each of the 256 low bytes of a CRC-32."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


_STEP = _byte_step()


def _shifted(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by what it makes of each byte at each of the four places."""
    return tables[..., 0, crc & 255] ^ tables[..., 1, crc >> 8 & 255] ^ tables[..., 2, crc >> 16 & 255] ^ tables[..., 3, crc >> 24]


def _maps() -> tuple[np.ndarray, list[np.ndarray]]:
    """The shifts by 0 to 63 zero bytes, and those by 64, 128, 256 ... bytes."""
    one = np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
    short = [one]
    for _ in range(_SHORT):
        short.append(short[-1] >> 8 ^ _STEP[short[-1] & 255])
    long = [short.pop()]
    while len(long) < 34:
        long.append(_shifted(long[-1], long[-1]))
    return np.stack(short), long


_SHORT_SHIFTS, _LONG_SHIFTS = _maps()


def shift(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved on by as many zero bytes as ``lengths`` says."""
    at = (lengths & _SHORT - 1) * 1024
    out = np.zeros(len(crc), np.uint32)
    for k in range(4):
        out ^= _SHORT_SHIFTS.take(at + 256 * k + (crc >> 8 * k & 255))
    for k in range(int(lengths.max(initial=0) // _SHORT).bit_length()):
        moved = np.flatnonzero(lengths >> 6 + k & 1)
        out[moved] = _shifted(_LONG_SHIFTS[k], out[moved])
    return out


def run_hashes(words: list[bytes], documents: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length up to ``longest``: (number of the first word, CRC-32) of all runs.

    ``documents`` tells each word's document; no run crosses from one into the next.
    """
    running, crc = array("I"), 0
    for word in words:
        crc = zlib.crc32(word, zlib.crc32(b" ", crc))
        running.append(crc)
    ends = np.frombuffer(running, np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    last = np.r_[np.uint32(0), ends[:-1]]
    # The running CRC before a word, its space included; a checksum of one more byte needs no shift table.
    starts = ~(~last >> 8 ^ _STEP[(~last ^ 32) & 255])
    for n in range(1, longest + 1):
        first = np.flatnonzero(documents[n - 1:] == documents[:len(documents) - n + 1]) if len(words) >= n else np.zeros(0, np.int64)
        size = sum((lengths[first + k] for k in range(n)), np.full(len(first), n - 1))
        yield first, ends[first + n - 1] ^ shift(starts[first], size)


def _blocks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[list, np.ndarray, list[bytes]]]:
    """(rows before the text column, words of each, all words) of some documents at a time."""
    rows, sizes, words = [], [], []
    for batch in batches:
        for row in zip(*batch.columns):
            found = plain_words(row[text].as_py())
            rows.append([value.as_py() for value in row[:text]])
            sizes.append(len(found))
            words += found
            if len(words) >= _BATCH_WORDS:
                yield rows, np.array(sizes), words
                rows, sizes, words = [], [], []
    yield rows, np.array(sizes, np.int64), words


def run_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """How many runs of all texts fall into each bucket (bucket, runs); empty buckets may be absent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, sizes, words in _blocks(batches, 0):
            for _, hashes in run_hashes(words, np.repeat(np.arange(len(sizes)), sizes), longest):
                total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    partial = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, runs long")
    return partial.groupBy("bucket").agg(F.sum("runs").alias("runs"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """For each bucket, 1,000 times the log of its share in the target over its share in the documents, both
    with one run more in every bucket.  The driver gets one number for each of the ``buckets``."""
    s, t = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    for total, counts in ((s, documents), (t, target)):
        for row in counts.collect():
            total[row["bucket"]] = row["runs"]
    all_s, all_t = int(s.sum()) + buckets, int(t.sum()) + buckets
    return np.array([math.floor(1000 * math.log((int(b) + 1) * all_s / ((int(a) + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = LONGEST_RUN) -> DataFrame:
    """``key``, n_words, n_features (runs) and weight, the floored mean gain of a document's runs."""
    schema = T.StructType([docs.schema[key], *(T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight"))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_rows, sizes, words in _blocks(batches, 1):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            runs, total = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            for first, hashes in run_hashes(words, owner, longest):
                runs += np.bincount(owner[first], minlength=len(sizes))
                np.add.at(total, owner[first], gains[hashes % len(gains)])
            weight = np.where(runs > 0, total // np.maximum(runs, 1), 0)
            keys = pa.array([row[0] for row in batch_rows], key_type)
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, (sizes, runs, weight))], schema.fieldNames())

    key_type = to_arrow_type(docs.schema[key].dataType)
    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(work, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, fewest_words: int = 20, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``fewest_words`` words, those likest the target.

    Returns ``key``, n_features, weight, score and rank of every document; the rank (1 is drawn
    first) is null for documents that aren't drawn.
    """
    weighed = weigh(docs, bucket_gains(run_counts(docs), run_counts(target)), key)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.select(
        key, "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= fewest_words).alias("eligible"))
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last(key)]
    ranked = stored(numbered(stored(scored, "scores"), order, "place"), "ranked-documents")
    drawn = ranked.where("eligible").count() * percent // 100
    return ranked.select(key, "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that favours documents like the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
