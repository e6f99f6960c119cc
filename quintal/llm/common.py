"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quintal.session import work_path


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared working folder; no two runs get the same one."""
    return work_path(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later stages and retries after a lost executor read the
    files instead of computing the rows again.
    """
    path = posixpath.join(fresh_folder(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it, for reading and writing bytes in tasks."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def texts(batch: pa.RecordBatch, column: str) -> Iterator[str]:
    """The strings of one column, one at a time; null counts as empty."""
    for value in batch.column(batch.schema.get_field_index(column)):
        yield value.as_py() or ""


def held_out(key: str = "doc_id"):
    """True for the fifth of the keys that no classifier may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


class Memo(dict):
    """Remembers what ``make`` gives for short strings; emptied when full, so its memory is bounded."""

    def __init__(self, make, most: int = 400_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, text: str):
        made = self.make(text)
        if len(self) >= self.most:
            self.clear()
        if len(text) <= 64:
            self[text] = made
        return made


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_characters: int = 100_000):
    """Texts to fit a two-class model on: (texts, 0/1 labels, share of label 1 among all usable labels).

    Takes at most ``per_class`` documents of each class, chosen by a hash of the key, whose
    texts have at most ``most_characters``; the held-out fifth of the keys is never read.
    The sample is bounded, so it may go to the driver.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("label"))
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= most_characters)
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "label").toPandas()
        .sort_values(["doc_id", "text"])
    )
    return rows["text"].tolist(), rows["label"].to_numpy(), counts.get(1, 0) / max(1, sum(counts.values()))


def log_odds_shift(y, share: float) -> float:
    """What to add to the log-odds of a model fitted on labels ``y`` where label 1 has this ``share``."""
    fitted, share = (min(max(x, 0.01), 0.99) for x in (float(y.mean()) if len(y) else 0.5, share))
    return math.log(share / (1 - share)) - math.log(fitted / (1 - fitted))


def with_score(docs: DataFrame, score, text: str = "text", column: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with ``score(text)`` as a last column; an old column of that name goes."""
    docs = docs.drop(column)
    at, names = docs.columns.index(text), [*docs.columns, column]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array((score(x.as_py() or "") for x in batch.column(at)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names)

    return docs.mapInArrow(work, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def predictions(docs: DataFrame, score, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` up) of every document."""
    return with_score(docs.select("doc_id", "text"), score).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def numbered(df: DataFrame, order: list, column: str) -> DataFrame:
    """``df`` with each row's number in ``order``, from 1, in a last column.

    Rows are dealt over tasks by ranges of the order, so no task sorts them all and no key is too
    frequent; each range then starts where the ones before it end.  Equal rows come in any order.
    """
    at = F.monotonically_increasing_id()
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", at.alias("__at"))
    kept = stored(dealt.withColumn("__range", F.shiftrightunsigned("__at", 33)), "numbered")
    sizes = kept.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"))  # one row for each task
    before = F.coalesce(F.sum("__rows").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select("__range", before.alias("__before"))
    number = F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1
    return kept.join(F.broadcast(firsts), "__range").select(*df.columns, number.alias(column))


def each_row(df: DataFrame, work, schema: T.StructType | str) -> DataFrame:
    """The rows (as dicts) that ``work`` makes of each row of ``df``, one large row in memory at a time."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                yield pa.RecordBatch.from_pylist(list(work(row)), arrow_schema)

    return df.mapInArrow(run, schema)
