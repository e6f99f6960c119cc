"""Benchmark decontamination through a positional inverted index of the training documents.

``build_index`` stores the postings of every word.  A task indexes the documents it reads in
segments of some hundred thousand words, so postings never move between machines: a row of the
index holds one segment's words, how often each occurs, and their positions.

``phrase_matches`` looks up every window of some consecutive words of the benchmark texts.  In
each segment a window starts from the positions of its rarest word, and the lists of its other
words, shifted by their places in the window, are intersected from the rarest on.  ``near_matches``
finds benchmark texts whose words all lie close together, in any order.

The benchmark texts are written to files of bounded size that the tasks read one by one, so
neither table has to fit in memory.

Odd rows: a null or wordless text matches nothing, as document or as benchmark text; repeated
documents get one row each; a repeated item id counts once; a null item id reads ``null``; a
benchmark text shorter than a window is one window.
"""

from __future__ import annotations

import posixpath
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quintal.llm.common import each_row, fresh_folder, open_folder, read_table
from quintal.llm.plain_words import plain_words

SEGMENT_WORDS = 400_000
ITEMS_PER_FILE = 20_000
_POSITION_BITS = 32


class _Segment:
    """Documents of one task on their way into a row of the index."""

    def __init__(self):
        self.keys, self.lengths, self.words = [], [], array("q")
        self.number: dict[bytes, int] = defaultdict(count().__next__)

    def add(self, key, text: bytes | None) -> None:
        words = plain_words(text)
        self.keys.append(key)
        self.lengths.append(len(words))
        self.words.extend(map(self.number.__getitem__, words))

    def row(self) -> list:
        """Keys, word counts, vocabulary, frequencies, and the steps from each position to the next."""
        terms = np.frombuffer(self.words, np.int64)
        # An unused position behind each document keeps phrases from running into the next one.
        places = np.arange(len(terms)) + np.repeat(np.arange(len(self.lengths)), self.lengths)
        postings = np.sort(terms << _POSITION_BITS | places)
        steps = np.diff(postings & (1 << _POSITION_BITS) - 1, prepend=0).astype(np.int32)
        counts = np.bincount(terms, minlength=len(self.number)).astype(np.int32)
        return [self.keys, self.lengths, b" ".join(self.number), counts.tobytes(), steps.tobytes()]


def build_index(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index all documents in the new folder ``folder``; one row per segment."""
    schema = T.StructType([
        T.StructField("keys", T.ArrayType(docs.schema[key].dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("terms", T.BinaryType()), T.StructField("counts", T.BinaryType()), T.StructField("steps", T.BinaryType())])
    arrow_schema = to_arrow_schema(schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = _Segment()
        for batch in batches:
            for name, data in zip(*batch.columns):
                segment.add(name.as_py(), data.as_py())
                if len(segment.words) >= SEGMENT_WORDS:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.fieldNames(), segment.row()))], arrow_schema)
                    segment = _Segment()
        if segment.keys:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.fieldNames(), segment.row()))], arrow_schema)

    path = posixpath.join(folder, "segments")
    docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(index, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


class Postings:
    """One segment of the index: sorted (word, position) pairs and where each word's pairs begin."""

    def __init__(self, lengths, terms: bytes, counts: bytes, steps: bytes):
        self.number = {term: k for k, term in enumerate(terms.split())}
        self.counts = np.frombuffer(counts, np.int32).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.places = np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64)
        self.pairs = np.repeat(np.arange(len(self.counts)), self.counts) << _POSITION_BITS | self.places
        self.lengths = np.asarray(lengths, np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1

    def of(self, term: int) -> np.ndarray:
        return self.places[self.first[term]:self.first[term] + self.counts[term]]

    def holds(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each word occurs at each place."""
        wanted = terms << _POSITION_BITS | places
        found = np.searchsorted(self.pairs, wanted)
        return self.pairs[np.minimum(found, len(self.pairs) - 1)] == wanted

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


class Phrases:
    """The windows of some benchmark texts, as rows of word numbers; -1 fills up short ones."""

    def __init__(self, ids: list[str], texts: list[bytes], width: int):
        number: dict[bytes, int] = defaultdict(count().__next__)
        self.ids = ids
        self.items = [[number[w] for w in plain_words(text)] for text in texts]
        rows = [(k, item[i:i + width]) for k, item in enumerate(self.items) if item
                for i in range(max(1, len(item) - width + 1))]
        self.words = list(number)
        self.item = np.array([k for k, _ in rows], np.int64)
        self.windows = np.full((len(rows), width), -1)
        for k, (_, window) in enumerate(rows):
            self.windows[k, :len(window)] = window

    def numbers_in(self, postings: Postings) -> np.ndarray:
        """The segment's number of each benchmark word, -1 where it doesn't occur; the last entry is for filling."""
        return np.array([*[postings.number.get(w, -1) for w in self.words], -1], np.int64)


def occurrences(postings: Postings, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(window, place) of every exact occurrence of a window in the segment."""
    numbers = phrases.numbers_in(postings)
    filling = phrases.windows < 0
    present = np.flatnonzero(((numbers[phrases.windows] >= 0) | filling).all(1))
    if not len(present):
        return present, present
    terms = numbers[phrases.windows[present]]
    rarity = np.where(filling[present], np.iinfo(np.int64).max, postings.counts[terms])
    offsets = np.argsort(rarity, axis=1, kind="stable")  # places in the window, the rarest word's first
    terms = np.take_along_axis(terms, offsets, 1)
    sizes = postings.counts[terms[:, 0]]
    row = np.repeat(np.arange(len(present)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = postings.places[postings.first[terms[row, 0]] + within] - offsets[row, 0]
    for k in range(1, terms.shape[1]):
        kept = (terms[row, k] < 0) | postings.holds(terms[row, k], place + offsets[row, k])
        row, place = row[kept], place[kept]
    return present[row], place


def _stretches(postings: Postings, phrases: Phrases) -> tuple[np.ndarray, ...]:
    """(item, first place, place behind the end) of every stretch of overlapping or touching occurrences of one item."""
    window, place = occurrences(postings, phrases)
    item, end = phrases.item[window], place + (phrases.windows[window] >= 0).sum(1)
    order = np.lexsort((place, item))
    item, place, end = item[order], place[order], end[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (place[1:] > end[:-1])
    first = np.flatnonzero(new)
    return item[first], place[first], end[np.r_[first[1:], len(item)] - 1] if len(first) else end


def _store_phrases(phrases: DataFrame, item: str, text: str, folder: str) -> str:
    path = posixpath.join(folder, "phrases")
    phrases.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"), F.col(text).cast("binary").alias("text")
                   ).write.option("maxRecordsPerFile", ITEMS_PER_FILE).parquet(path)
    return path


@lru_cache(maxsize=2)
def _load(path: str, name: str, width: int) -> Phrases:
    files, root = open_folder(path)
    table = pq.read_table(posixpath.join(root, name), filesystem=files)
    return Phrases(table["item"].to_pylist(), table["text"].to_pylist(), width)


def _blocks(path: str, width: int) -> Iterator[Phrases]:
    files, root = open_folder(path)
    for name in sorted(f.base_name for f in files.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(".parquet")):
        yield _load(path, name, width)


def phrase_matches(index: DataFrame, phrases: DataFrame, folder: str, width: int = 10, item: str = "item_id",
                   text: str = "text") -> DataFrame:
    """For each document: doc_id, n_words, n_hit (words in any match) and its matches.

    A match is (item, first_word, n_words): a stretch of the document, from its word ``first_word``
    (0 is the first), covered by windows of ``width`` consecutive words of the benchmark text
    ``item``.  ``folder`` must be new; it receives the benchmark texts.
    """
    path = _store_phrases(phrases, item, text, folder)
    match = T.StructType([T.StructField("item", T.StringType()), T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])
    schema = T.StructType([
        T.StructField("doc_id", index.schema["keys"].dataType.elementType), T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(match))])

    def work(segment: dict) -> Iterator[dict]:
        keys, postings = segment.pop("keys"), Postings(**segment)
        changes = np.zeros(postings.lengths.sum() + len(keys) + 1, np.int64)
        matches: dict[int, list] = defaultdict(list)
        for block in _blocks(path, width) if len(postings.pairs) else ():
            items, first, end = _stretches(postings, block)
            np.add.at(changes, first, 1)
            np.add.at(changes, end, -1)
            document = postings.document(first)
            for doc, number, start, words in zip(document.tolist(), items.tolist(), (first - postings.starts[document]).tolist(), (end - first).tolist()):
                matches[doc].append({"item": block.ids[number], "first_word": start, "n_words": words})
        hit = np.add.reduceat(np.cumsum(changes) > 0, postings.starts, dtype=np.int64)
        for doc, key in enumerate(keys):
            yield {"doc_id": key, "n_words": int(postings.lengths[doc]), "n_hit": int(hit[doc]), "matches": matches.get(doc, [])}

    return each_row(index, work, schema)


def _shortest_span(places: list[np.ndarray], low: int, high: int) -> tuple[int, int] | None:
    """(words, first place) of the shortest span inside [low, high) with a place of every list."""
    inside = [p[np.searchsorted(p, low):np.searchsorted(p, high)] for p in places]
    events = sorted((int(at), k) for k, part in enumerate(inside) for at in part)
    last, best = {}, None
    for at, k in events:
        last[k] = at
        if len(last) == len(places):
            first = min(last.values())
            best = min(best or (high, 0), (at - first + 1, first))
    return best


def near_matches(index: DataFrame, phrases: DataFrame, folder: str, reach: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """doc_id, item, first_word and n_words of each document's shortest span of at most ``reach`` words
    that holds every distinct word of a benchmark text, in any order; the first such span at ties.

    ``folder`` must be new; it receives the benchmark texts.
    """
    path = _store_phrases(phrases, item, text, folder)
    schema = T.StructType([
        T.StructField("doc_id", index.schema["keys"].dataType.elementType), T.StructField("item", T.StringType()),
        T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])

    def work(segment: dict) -> Iterator[dict]:
        keys, postings = segment.pop("keys"), Postings(**segment)
        for block in _blocks(path, 1) if len(postings.pairs) else ():
            numbers = block.numbers_in(postings)
            for name, words in zip(block.ids, block.items):
                terms = sorted({int(numbers[w]) for w in words}, key=lambda t: postings.counts[t])
                if not terms or -1 in terms:
                    continue
                places = [postings.of(t) for t in terms]
                anchors = places[0]
                for other in places[1:]:
                    at = np.searchsorted(other, anchors - reach)
                    anchors = anchors[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] <= anchors + reach)]
                best: dict[int, tuple[int, int]] = {}
                for anchor, doc in zip(anchors.tolist(), postings.document(anchors).tolist()):
                    start = int(postings.starts[doc])
                    span = _shortest_span(places, max(start, anchor - reach + 1), min(start + int(postings.lengths[doc]), anchor + reach))
                    if span and span[0] <= reach:
                        best[doc] = min(best.get(doc, span), span)
                for doc, (n_words, first) in best.items():
                    yield {"doc_id": keys[doc], "item": name, "first_word": first - int(postings.starts[doc]), "n_words": n_words}

    return each_row(index, work, schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and which ones."""
    work = fresh_folder(spark, "phrase-index")
    index = build_index(read_table(spark, folder, "documents"), work)
    found = phrase_matches(index, read_table(spark, folder, "benchmark"), work)
    items = F.array_sort(F.array_distinct("matches.item"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
