"""Binary shards of token ids with constant-time access by document key.

A store is a folder of

* ``ids-*.bin``: raw little-endian ids, 16 bits wide when the vocabulary allows and
  32 otherwise, documents in ascending key order, each closed by the end id;
* ``index``: one row for each bucket of keys, holding a minimal perfect hash and, by
  its slots, a stored fingerprint and the document's shard, offset and length;
* ``shards``: the name, order and first position of each shard.

A task names its shard anew on each attempt and only shards of successful attempts
enter the index, so a retry after a lost executor leaves a file that nothing refers to.

Edge cases: a null text is an empty document and holds only the end id.  Documents
with a null key or with a key that occurs again are stored too; the pair of key and
``copy`` (0, 1, ... among equal keys) finds each of them.  An empty table makes a store
with no documents.  Other columns are ignored.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quintal.llm.common import fresh_folder, open_folder, read_table, stored, texts
from quintal.llm.perfect_hash import PerfectHash, mix
from quintal.llm.word_ids import default_tokenizer, word_ids

END_ID = 1
KEYS_PER_BUCKET = 50_000
_STRETCH = 1 << 24  # ids that one task reads
_SLOT = np.dtype([("print", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u8"), ("start", "<u8")])


def _hashes(key: str) -> list[Column]:
    """Two 64-bit hashes of a key and its copy number."""
    return [F.xxhash64(key, "copy").alias("hash_a"), F.xxhash64("copy", key, F.lit(1)).alias("hash_b")]


def _key_array(rows: pd.DataFrame) -> np.ndarray:
    return rows[["hash_a", "hash_b"]].to_numpy(np.int64).view(np.uint64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1_000_003) >> np.uint64(32)).astype("<u4")


def write_store(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                end_id: int = END_ID) -> None:
    """Encode every document and write the store into ``folder``, a new folder on shared storage."""
    spark = docs.sparkSession

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        name, out, offset, last, copy = f"ids-{uuid.uuid4().hex}.bin", None, 0, object(), 0
        for batch in batches:
            if out is None:
                store, path = open_folder(folder)
                store.create_dir(path)
                out = store.open_output_stream(posixpath.join(path, name))
            keys, copies, offsets, lengths = batch.column(0), [], [], []
            for k, content in zip(keys, texts(batch, "text")):
                k = k.as_py()
                copy = copy + 1 if k == last else 0
                last = k
                ids = np.frombuffer(encoder.encode(content) + end, "<u4").astype(width)
                out.write(ids.tobytes())
                copies.append(copy)
                offsets.append(offset)
                lengths.append(len(ids))
                offset += len(ids)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(copies, pa.int64()), pa.array([name] * len(keys), pa.string()),
                 pa.array([np.dtype(width).itemsize] * len(keys), pa.int32()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["key", "copy", "name", "width", "offset", "length"])
        if out is not None:
            out.close()

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    kind = ordered.schema["key"].dataType.simpleString()
    entries = stored(
        ordered.sortWithinPartitions("key").mapInArrow(
            shard, f"key {kind}, copy long, name string, width int, offset long, length long"),
        "token-entries")
    order = Window.orderBy(F.col("first").asc_nulls_first(), "name")
    shards = (
        entries.groupBy("name", "width").agg(F.min("key").alias("first"), F.sum("length").alias("tokens"))
        .withColumn("shard", F.row_number().over(order) - 1)
        .withColumn("base", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .select("shard", "name", "width", F.coalesce("base", F.lit(0)).alias("base"), "tokens")
    )
    shards.write.parquet(posixpath.join(folder, "shards"))
    shards = spark.read.schema(shards.schema).parquet(posixpath.join(folder, "shards"))
    buckets = max(1, -(-entries.count() // KEYS_PER_BUCKET))
    placed = entries.join(shards.select("name", "shard", "base"), "name").select(
        *_hashes("key"), "shard", "offset", "length", (F.col("base") + F.col("offset")).alias("start"))
    index = placed.groupBy(_bucket(buckets)).applyInPandas(_build_index, "bucket long, buckets long, content binary")
    index.withColumn("buckets", F.lit(buckets).cast("long")).write.parquet(posixpath.join(folder, "index"))


def _bucket(buckets: int) -> Column:
    return F.pmod("hash_a", F.lit(buckets)).cast("long").alias("bucket")


def _build_index(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    keys = _key_array(rows)
    found = PerfectHash.build(keys)
    table, at = np.zeros(len(rows), _SLOT), found.slots(keys)
    table["print"][at] = _fingerprints(keys)
    for name in ("shard", "offset", "length", "start"):
        table[name][at] = rows[name].to_numpy()
    hashed = found.to_bytes()
    content = len(hashed).to_bytes(8, "little") + hashed + table.tobytes()
    return pd.DataFrame({"bucket": [bucket[0]], "buckets": [0], "content": [content]})


def probe(content: bytes, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the bucket holds (by fingerprint), and the table entries of those."""
    size = int.from_bytes(content[:8], "little")
    table = np.frombuffer(content, _SLOT, offset=8 + size)
    slots = PerfectHash.from_bytes(content[8:8 + size]).slots(keys)
    held = slots >= 0
    held[held] = table["print"][slots[held]] == _fingerprints(keys[held])
    return held, table[slots[held]]


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Look up each key in the index and read its ids from the shards.

    ``keys`` holds ``key`` and may hold ``copy`` (0 when absent).  Returns key, copy, start
    (ids of all documents before it), n_tokens and ids_crc32; keys not in the store give
    no row.
    """
    index = spark.read.parquet(posixpath.join(folder, "index"))
    first = index.select("buckets").first()
    wanted = keys.select(F.col(key).alias("key"), F.col("copy") if "copy" in keys.columns else F.lit(0).cast("long").alias("copy"))
    kind = wanted.schema["key"].dataType.simpleString()
    wanted = wanted.select("key", "copy", *_hashes("key")).withColumn("bucket", _bucket(first[0] if first else 1))

    def look_up(rows: pd.DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(columns=["key", "copy", "shard", "offset", "length", "start"])
        if len(buckets) and len(rows):
            held, entry = probe(buckets["content"].iloc[0], _key_array(rows))
            found = rows.loc[held, ["key", "copy"]].assign(
                **{x: entry[x].astype(np.int64) for x in ("shard", "offset", "length", "start")})
        return found

    places = wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        look_up, f"key {kind}, copy long, shard long, offset long, length long, start long")
    shards = spark.read.parquet(posixpath.join(folder, "shards"))
    stretches = shards.agg(F.ceil(F.sum("tokens") / _STRETCH)).first()[0] or 1
    shards = shards.select(F.col("shard").cast("long"), "name", "width")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, data = None, None
        for batch in batches:
            sums = []
            for row in batch.select(["name", "width", "offset", "length"]).to_pylist():
                if row["name"] != name:
                    name, data = row["name"], store.open_input_file(posixpath.join(path, row["name"]))
                data.seek(row["offset"] * row["width"])
                ids = np.frombuffer(data.read(row["length"] * row["width"]), f"<u{row['width']}")
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), batch.column(3), pa.array(sums, pa.int64())],
                ["key", "copy", "start", "n_tokens", "ids_crc32"])

    # A stretch of a shard goes to one task, which then reads forward.
    stretch = F.floor(F.col("offset") / _STRETCH)
    located = (
        places.join(shards, "shard").repartition(stretches, "name", stretch).sortWithinPartitions("name", "offset")
        .select("key", "copy", "start", F.col("length").alias("n_tokens"), "name", "width", "offset", "length")
    )
    return located.mapInArrow(read, f"key {kind}, copy long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def keys_with_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every stored key: one row for each document, numbered among equal keys."""
    return docs.groupBy(key).count().select(key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("copy"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as a token store and read every document back by its key."""
    docs = read_table(spark, folder, "documents")
    store = fresh_folder(spark, "token-store")
    write_store(docs, store, default_tokenizer())
    return read_documents(spark, store, keys_with_copies(docs)).select("doc_id", "start", "n_tokens", "ids_crc32")
