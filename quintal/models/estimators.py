"""Regressors of the project, as MLlib estimators inside one Pipeline each.

Every model pipeline is: rare-category indexer, one-hot encoder, (scaler),
assembler, regressor, all fitted on training rows only.  Boosted trees take the
category indices directly.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.config import DEFAULT_CONFIG, GradientBoostingSettings, StudyConfig
from quintal.functions.quantiles import medians
from quintal.models.boosting import BoostedTrees
from quintal.models.features import INDEX_SUFFIX, RareCategoryIndexer, feature_stages
from quintal.models.forest import DeepForest


class MedianRegressor(Estimator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the exact training median of the label for every row."""

    @keyword_only
    def __init__(self, *, labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianModel":
        row = medians(df, self.getLabelCol()).first()
        value = float(row["median"]) if row is not None else float("nan")
        return MedianModel(labelCol=self.getLabelCol(), predictionCol=self.getPredictionCol(), median=value)


class MedianModel(Model, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    median = Param(Params._dummy(), "median", "training median", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, labelCol="label", predictionCol="prediction", median=None):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def getMedian(self) -> float:
        return self.getOrDefault(self.median)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getPredictionCol(), F.lit(self.getMedian()))


def _features(cfg: StudyConfig, include_month: bool, scale: bool = False):
    return feature_stages(cfg.categorical_features, cfg.numeric(include_month), cfg.rare_min_count, scale)


def median_pipeline(cfg: StudyConfig = DEFAULT_CONFIG) -> Pipeline:
    return Pipeline(stages=[MedianRegressor(labelCol=cfg.target)])


def linear_pipeline(cfg: StudyConfig = DEFAULT_CONFIG, include_month: bool = True) -> Pipeline:
    """Least squares with intercept and no penalty on scaled numerics and indicators.

    The solver is left to MLlib: the normal equations take at most 4,096 features.
    """
    reg = LinearRegression(
        featuresCol="features", labelCol=cfg.target, regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False, solver="auto", maxIter=1000, tol=1e-12,
    )
    return Pipeline(stages=_features(cfg, include_month, scale=True) + [reg])


def _indexer(cfg: StudyConfig) -> RareCategoryIndexer:
    """Trees split on category indices, which gives the same splits as their indicators."""
    return RareCategoryIndexer(inputCols=list(cfg.categorical_features), minCount=cfg.rare_min_count,
                               outputCols=[c + INDEX_SUFFIX for c in cfg.categorical_features])


def random_forest_pipeline(cfg: StudyConfig = DEFAULT_CONFIG, include_month: bool = True, n_trees: int = 200,
                           min_rows_per_leaf: int = 2, seed: int = 42) -> Pipeline:
    """Forest of trees without a depth limit; every feature is considered at each split."""
    indexer = _indexer(cfg)
    forest = DeepForest(inputCols=indexer.getOutputCols(), numericCols=list(cfg.numeric(include_month)), labelCol=cfg.target,
                        trees=n_trees, minRowsPerLeaf=min_rows_per_leaf, seed=seed)
    return Pipeline(stages=[indexer, forest])


def boosting_pipeline(settings: GradientBoostingSettings, cfg: StudyConfig = DEFAULT_CONFIG, include_month: bool = False) -> Pipeline:
    indexer = _indexer(cfg)
    trees = BoostedTrees(inputCols=indexer.getOutputCols(), numericCols=list(cfg.numeric(include_month)),
                         labelCol=cfg.target, settings=settings)
    return Pipeline(stages=[indexer, trees])
