"""Persistable feature stages: rare-category indexing, population scaling, assembly.

``RareCategoryIndexer`` learns, from training rows only, which categories are
frequent ("own") and pools the rest into one shared slot.  It emits category
indices carrying ML nominal metadata, so MLlib's ``OneHotEncoder`` builds sparse
indicators without scanning the data: own categories first, in ascending text
order, then the shared slot if training produced one.  A value never seen in
training goes to the shared slot when it exists and to all zeros otherwise.

``PopulationScaler`` centres and divides by the population standard deviation
(1 for a constant column), which MLlib's ``StandardScaler`` does not offer.

Both fit with one aggregation whose result is bounded by the category domain or
the number of columns; only those fitted statistics reach the driver.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_SUFFIX = "__idx"
VECTOR_SUFFIX = "__vec"


class _RareParams(HasInputCols, HasOutputCols):
    minCount = Param(Params._dummy(), "minCount", "categories seen fewer times share one slot", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(minCount=10)

    def getMinCount(self) -> int:
        return self.getOrDefault(self.minCount)


def category_counts(df: DataFrame, columns) -> DataFrame:
    """(column_name, category, train_rows) over the given rows, categories as text."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in columns])).alias("u")
    ).select("u.column_name", "u.category")
    return long.where(F.col("category").isNotNull()).groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("train_rows"))


class RareCategoryIndexer(Estimator, _RareParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, minCount=10):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "RareCategoryIndexerModel":
        cols = self.getInputCols()
        counts = category_counts(df, cols).collect()
        vocab = {}
        for c in cols:
            own = sorted(r["category"] for r in counts if r["column_name"] == c and r["train_rows"] >= self.getMinCount())
            rare = any(r["column_name"] == c and r["train_rows"] < self.getMinCount() for r in counts)
            vocab[c] = {"own": own, "infrequent": rare}
        model = RareCategoryIndexerModel(inputCols=cols, outputCols=self.getOutputCols(), vocabulary=json.dumps(vocab))
        return model


class RareCategoryIndexerModel(Model, _RareParams, DefaultParamsReadable, DefaultParamsWritable):
    vocabulary = Param(Params._dummy(), "vocabulary", "JSON: column -> own categories and infrequent flag", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, vocabulary=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def vocab(self) -> dict:
        return json.loads(self.getOrDefault(self.vocabulary))

    def slot_count(self, column: str) -> int:
        """Length of the indicator block of a column."""
        v = self.vocab()[column]
        return len(v["own"]) + (1 if v["infrequent"] else 0)

    def _transform(self, df: DataFrame) -> DataFrame:
        vocab, text = self.vocab(), "__text"
        for c, o in zip(self.getInputCols(), self.getOutputCols()):
            own = vocab[c]["own"]
            # Own categories take 0..k-1 by a hashed lookup.  Everything else takes slot k: the
            # shared slot when training had rare categories, else the slot OneHotEncoder drops
            # (dropLast), which gives all zeros.
            lookup = StringIndexerModel.from_labels(own, inputCol=text, outputCol=o, handleInvalid="keep")
            df = lookup.transform(df.withColumn(text, F.col(c).cast("string"))).drop(text)
            slots = len(own) + (2 if vocab[c]["infrequent"] else 1)
            df = df.withMetadata(o, {"ml_attr": {"type": "nominal", "name": o, "num_vals": slots}})
        return df


class _ScaleParams(HasInputCols, HasOutputCols):
    pass


class PopulationScaler(Estimator, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        scales = []
        for i in range(len(cols)):
            s = row[f"s{i}"]
            scales.append(1.0 if s is None or s == 0 else float(s))
        return PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, scales=scales)


class PopulationScalerModel(Model, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "population deviations (1 when 0)", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales)))

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for (c, m, s), o in zip(self.statistics(), self.getOutputCols()):
            out[o] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        return df.withColumns(out)


def feature_stages(categorical, numeric, min_count: int = 10, scale: bool = False, output: str = "features"):
    """Stages turning raw model columns into one vector: indicators, then numerics."""
    idx_cols = [c + INDEX_SUFFIX for c in categorical]
    vec_cols = [c + VECTOR_SUFFIX for c in categorical]
    stages = [
        RareCategoryIndexer(inputCols=list(categorical), outputCols=idx_cols, minCount=min_count),
        OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True, handleInvalid="error"),
    ]
    num_cols = list(numeric)
    if scale:
        scaled = [c + "__scaled" for c in numeric]
        stages.append(PopulationScaler(inputCols=list(numeric), outputCols=scaled))
        num_cols = scaled
    stages.append(VectorAssembler(inputCols=vec_cols + num_cols, outputCol=output, handleInvalid="error"))
    return stages


def feature_pipeline(categorical, numeric, min_count: int = 10, scale: bool = False) -> Pipeline:
    return Pipeline(stages=feature_stages(categorical, numeric, min_count, scale))
