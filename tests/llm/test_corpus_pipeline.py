"""The whole pipeline over a small table with nulls, repeated texts and columns of documents."""

import os

from conftest import data_root
from pyspark.sql import functions as F

import corpus_pipeline
from quintal.llm.common import read_table


def test_each_kept_text_is_packed_whole_and_once(spark):
    folder = os.path.join(data_root(), "odd")
    docs = read_table(spark, folder, "documents")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    sequences = packed.groupby("sequence_id")["length"].sum()
    assert sequences.max() <= 4096
    pieces = packed.sort_values(["doc_id", "piece"])
    assert (pieces.groupby("doc_id")["length"].cumsum() - pieces["length"] == pieces["start"]).all()
    kept = spark.createDataFrame([(int(k),) for k in packed["doc_id"].unique()], "doc_id long")
    texts = docs.join(kept, "doc_id")
    assert 0 < texts.count() == len(packed["doc_id"].unique()) < docs.count()
    assert texts.where("text rlike '[a-z]'").groupBy(F.lower("text")).count().where("count > 1").isEmpty()
