"""Near-duplicate documents: an exact Jaccard join on word shingles through a MinHash LSH forest.

Two documents are linked if the sets of their five-word shingles have a Jaccard similarity of
at least ``THRESHOLD``.  The steps:

1. One pass over the texts gives each document a fingerprint of its shingle set and a path of
   ``DEPTH`` MinHash values in each of ``TREES`` trees.  Documents with equal sets form one class
   and only its smallest key goes on.
2. Each tree is a prefix trie, held as its sorted paths: classes below one node stand side by
   side.  Classes are candidates if they share a prefix in some tree.
3. Among candidates, similarity is counted exactly from the shingles.  Large groups are dealt
   into chunks and each pair of chunks is a task of its own, so a task's memory is bounded.
4. The links found tell how many such links a shorter prefix would add: a pair of similarity s
   shares n values in some tree with the probability 1 - (1 - s^n)^TREES.  The prefix is shortened,
   and candidates are checked again, until the expected share of links found is ``TARGET_RECALL``.

The result has one row for each document: ``class_id`` (the smallest key among the documents it
is linked to, directly or through others), ``same_as`` (the smallest key with the same shingles)
and ``links`` (how many other documents it is linked to).

Edge cases: words are separated by white space and compared in lower case; a text of fewer
than five words is one shingle; documents without words (null, empty, blank) are never linked.
Rows with an equal key count as one document each but share its class.  Rows with a null key
are left out of the join and get their own row with null ``class_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quintal.llm.common import read_table, stored, texts

WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH, SHORTEST = 20, 8, 4
TARGET_RECALL = 0.999
SHINGLES_PER_CHUNK = 100_000
#: Steps of similarity, from the threshold to 1, in which links are counted.
STEPS = 20
#: A table of at most this many small rows may be sent to every executor.
BROADCAST_ROWS = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_DRAW = np.random.default_rng(11)
_FACTORS = (_DRAW.integers(1, 1 << 31, TREES * DEPTH) * 2 + 1).astype(np.uint32)[:, None]
_SHIFTS = _DRAW.integers(0, 1 << 32, TREES * DEPTH).astype(np.uint32)[:, None]


def meeting(similarity: np.ndarray, length: int) -> np.ndarray:
    """Probability that pairs of these similarities share a prefix of ``length`` values in some tree."""
    return 1 - (1 - similarity**length) ** TREES


def prefix_length(links: np.ndarray, length: int) -> int:
    """The longest prefix, up to ``length``, that is expected to meet the target recall.

    ``links`` counts the links found with ``length`` values by similarity, from the threshold to 1 in
    equal steps.  Without any, all links are taken to lie at the threshold.
    """
    similarity = np.linspace(THRESHOLD, 1, len(links))
    there = links / meeting(similarity, length) if links.any() else np.eye(1, len(links))[0]
    while length > SHORTEST and (there * meeting(similarity, length)).sum() < TARGET_RECALL * there.sum():
        length -= 1
    return length


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """64-bit hashes of the distinct word shingles of a text, computed with whole arrays."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[True, data <= 32, True].astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        if not len(begin):
            return np.zeros(0, np.uint64)
        if len(self.up) < len(data) + 1:
            self.up, self.down = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        sums = np.r_[np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)])]
        words = _mixed((sums[end] - sums[begin]) * self.down[begin])
        if len(self.up) > 1 << 21:  # don't keep what one very long text needed
            self.up = self.down = np.ones(1, np.uint64)
        size = min(WORDS, len(words))
        shingles = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            shingles = _mixed(shingles * np.uint64(_BASE) + words[k:len(words) - size + 1 + k])
        return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of all trees, one path after another."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(small), 4096):
        np.minimum(least, (small[at:at + 4096] * _FACTORS ^ _SHIFTS).min(1), out=least)
    return least


def fingerprints(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, number of shingles, a 128-bit fingerprint of their set, and the path in each tree."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sizes, first, second, values = [], [], [], [np.zeros(0, np.uint32)]
            for content in texts(batch, "text"):
                found = shingler(content)
                sizes.append(len(found))
                first.append(int(_mixed(found).sum().view(np.int64)))
                second.append(int(np.bitwise_xor.reduce(_mixed(found + np.uint64(7))).view(np.int64)))
                values.append(signature(found))
            # Bytes in this order sort like the values.
            paths = np.concatenate(values).astype(">u4").tobytes()
            ends = pa.array(np.arange(len(sizes) * TREES + 1, dtype=np.int32) * 4 * DEPTH)
            flat = pa.Array.from_buffers(pa.binary(), len(sizes) * TREES, [None, ends.buffers()[1], pa.py_buffer(paths)])
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TREES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.ListArray.from_arrays(offsets, flat)], ["id", "size", "sum", "xor", "paths"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        work, "id long, size int, sum long, xor long, paths array<binary>")


def prefix_tries(classes: DataFrame) -> DataFrame:
    """The sorted paths of all trees, without those that share less than ``SHORTEST`` values with a neighbour.

    ``shared`` is the number of leading values in common with the path before.
    """
    paths = classes.select("same_as", F.posexplode("paths").alias("tree", "path")).withColumn("node", F.substring("path", 1, 4 * SHORTEST))
    order = Window.partitionBy("tree", "node").orderBy("path", "same_as")
    before = F.lag("path").over(order)
    longer = [(F.substring("path", 1, 4 * n) == F.substring("before", 1, 4 * n)).cast("int") for n in range(SHORTEST + 1, DEPTH + 1)]
    shared = F.when(F.col("before").isNotNull(), sum(longer, F.lit(SHORTEST))).otherwise(0)
    ranked = paths.withColumns({"before": before, "after": F.lead("path").over(order)})
    return ranked.where("before is not null or after is not null").select("tree", "node", "path", "same_as", shared.alias("shared"))


def candidate_pairs(tries: DataFrame, length: int) -> DataFrame:
    """Each class (a) with the first one (b) below the node that its leading ``length`` values lead to."""
    order = Window.partitionBy("tree", "node").orderBy("path", "same_as").rowsBetween(Window.unboundedPreceding, 0)
    first = F.last(F.when(F.col("shared") < length, F.col("same_as")), ignorenulls=True).over(order)
    return tries.select(F.col("same_as").alias("a"), first.alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected to, as (id, root).

    Alternating star contraction: nodes hang themselves on their smallest neighbour until every
    component is a star.  Each round writes its edges to the shared folder.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(inner.unionByName(least.withColumnRenamed("m", "b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b", "a").cast("long"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _links(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Exact links within one chunk, or between two chunks, of a group of candidates.

    ``root`` is the smallest key that a document is connected to by these links.
    """
    _, low, high = group
    rows = rows.sort_values("id", ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    size, copies = np.array([len(x) for x in sets]), rows["copies"].to_numpy()
    chunk, ids = rows["chunk"].to_numpy(), rows["id"].to_numpy()
    owner, shingle = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    start = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
    shared = np.diff(np.r_[start, len(shingle)])
    posting = np.repeat(np.arange(len(start)), shared)
    by_owner = np.argsort(owner, kind="stable")
    begins = np.r_[0, np.cumsum(size)]
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    alike = np.zeros((len(sets), STEPS + 1), np.int64)
    for k in range(len(sets)):
        own = posting[by_owner[begins[k]:begins[k + 1]]]
        own = own[shared[own] > 1]
        if not len(own):
            continue
        counts = shared[own]
        at = np.repeat(start[own] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        near = common >= THRESHOLD * (size + size[k] - common) - 1e-9
        near[k] = False
        if low != high:
            near &= chunk != chunk[k]
        near = np.flatnonzero(near)
        if len(near):
            links[k] = copies[near].sum()
            similarity = common[near] / (size[near] + size[k] - common[near])
            alike[k] = np.bincount(np.rint((similarity - THRESHOLD) / (1 - THRESHOLD) * STEPS).astype(int), minlength=STEPS + 1)
            met = np.unique(root[np.r_[k, near]])
            if len(met) > 1:  # all linked documents get one root, also those that were joined to others before
                root[np.isin(root, met)] = met[0]
    return pd.DataFrame({"id": ids, "links": links, "root": ids[root], "alike": list(alike)})


def _checked_links(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact links among candidates; ``docs`` has id and text."""
    groups = components(pairs).join(classes.select(F.col("same_as").alias("id"), "copies", "size"), "id")
    groups = stored(groups, "candidate-groups")
    sizes = groups.groupBy("root").agg(F.ceil(F.sum("size") / F.lit(SHINGLES_PER_CHUNK)).alias("chunks"))
    groups = groups.join(sizes, "root").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks")).drop("size")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            found = pa.array((shingler(x).tobytes() for x in texts(batch, "text")), pa.binary())
            rest = ["id", "root", "copies", "chunks", "chunk"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), found], [*rest, "shingles"])

    candidates = docs.join(_small(groups, groups.count()), "id")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other")
    dealt = (
        candidates.select("id", "root", "copies", "chunks", "chunk", "text")
        .mapInArrow(shingles, "id long, root long, copies long, chunks long, chunk long, shingles binary")
        .select("id", "root", "copies", "chunk", "shingles", other)
    )
    return stored(
        dealt.groupBy("root", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
        .applyInPandas(_links, "id long, links long, root long, alike array<long>"), "links")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, class_id, same_as and links of every document."""
    prints = stored(fingerprints(docs, key, text), "fingerprints")
    alike = ["sum", "xor", "size"]
    classes = stored(
        prints.where("size > 0 and id is not null").groupBy(*alike)
        .agg(F.min("id").alias("same_as"), F.count("*").alias("copies"), F.first("paths").alias("paths")), "classes")
    tries = stored(prefix_tries(classes), "prefix-tries")
    texts_by_id, length = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), DEPTH
    while True:
        found = _checked_links(texts_by_id, classes, candidate_pairs(tries, length))
        counts = found.agg(*[F.coalesce(F.sum(F.col("alike")[k]), F.lit(0)) for k in range(STEPS + 1)]).first()
        enough = prefix_length(np.array(counts, float), length)
        if enough == length:
            break
        length = enough
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("root", "class_id")
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(joined, "id", "left").withColumnRenamed("id", "same_as")
    classes = classes.drop("paths").join(linked, "same_as", "left").select(
        *alike, "same_as", F.coalesce("class_id", "same_as").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return prints.drop("paths").join(classes, alike, "left").select(
        F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("same_as", "id")).alias("same_as"),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).cast("long").alias("links"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents whose class has a smaller key; columns stay as they are."""
    surplus = stored(similar_groups(docs, key, text).where(F.col(key) != F.col("class_id")).select(key).distinct(), "surplus")
    return docs.join(_small(surplus, surplus.count()), key, "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates, and the number of links, of every document."""
    return similar_groups(read_table(spark, folder, "documents"))
