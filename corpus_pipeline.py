"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``.  All stages but the last keep the columns of
``documents``.  ``folder`` holds the tables that the classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quintal.llm import packing, quality, similar_texts, surrogates, toxicity
from quintal.llm.common import read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = toxicity.fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def good_only(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return similar_texts.keep_one_of_each(docs).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return surrogates.pseudonymise(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", good_only),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
