"""Fitting and scoring on the time-based split.

Model rows are persisted once and repartitioned to the cluster's parallelism
before training (the source files may be a single row group).  Independent fits
(grid points, backtest folds, candidate models) are submitted from a thread pool,
so Spark schedules their jobs side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.config import DEFAULT_CONFIG, GradientBoostingSettings, StudyConfig
from quintal.functions.frames import attach_row
from quintal.models import estimators as E
from quintal.models.metrics import regression_metrics
from quintal.models.registry import fit_cached


ROWS_PER_PARTITION = 200_000
ROWS_PER_SCORING_TASK = 20_000
ENOUGH_TASKS = 64


def training_frame(rows: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Persisted, evenly partitioned copy of the model rows used by every fit.

    Partitions are sized by row count: tree training runs one job per tree level,
    so small inputs train fastest in few partitions, and large inputs get as many
    partitions as their size calls for.
    """
    return spread(rows, rows_per_partition).persist(StorageLevel.MEMORY_AND_DISK)


def spread(rows: DataFrame, rows_per_partition: int = ROWS_PER_SCORING_TASK) -> DataFrame:
    """Rows dealt evenly over partitions of that size; files would give few and uneven scoring tasks.

    Every scoring task reads the whole model, so once there are enough tasks they get more rows each.
    """
    n = rows.count()
    return rows.repartition(max(1, min(-(-n // rows_per_partition), max(ENOUGH_TASKS, -(-n // ROWS_PER_PARTITION)))))


def only(rows: DataFrame, *splits: str) -> DataFrame:
    return rows.where(F.col("split").isin(list(splits)))


def fit(pipeline: Pipeline, train: DataFrame, key: dict) -> PipelineModel:
    return fit_cached(train.sparkSession, key, pipeline, train)


def fit_many(jobs: list, workers: int | None = None) -> list:
    """Run ``(pipeline, train, key)`` fits concurrently; results keep input order."""
    if not jobs:
        return []
    sc = jobs[0][1].sparkSession.sparkContext
    # Small fits are bound by job scheduling, not by cores, so up to two fits per
    # core overlap well; on a cluster each fit is itself distributed.
    n = workers or max(1, min(len(jobs), 2 * sc.defaultParallelism))
    with ThreadPoolExecutor(max_workers=n) as pool:
        futures = [pool.submit(fit, p, t, k) for p, t, k in jobs]
        return [f.result() for f in futures]


def model_row(name: str, train: DataFrame, scored: DataFrame, label: str = "declared_value") -> DataFrame:
    """model, train_rows, validation_rows, mae, rmse, r2."""
    m = regression_metrics(scored, label).withColumnRenamed("rows", "validation_rows")
    t = train.agg(F.count(F.lit(1)).alias("train_rows"))
    return attach_row(m, t).select(
        F.lit(name).alias("model"), F.col("train_rows").cast("long"), F.col("validation_rows").cast("long"), "mae", "rmse", "r2"
    )


def key_for(name: str, cfg: StudyConfig, include_month: bool, train_role: str, settings=None) -> dict:
    """Settings that identify a fit.  ``train_role`` only documents the caller:
    the training rows are identified by their fingerprint in the fit store."""
    return {
        "model": name,
        "include_month": include_month,
        "rare_min_count": cfg.rare_min_count,
        "study_year": cfg.study_year,
        "settings": asdict(settings) if settings is not None else None,
    }


def boosting_fit_job(settings: GradientBoostingSettings, train: DataFrame, cfg: StudyConfig, include_month: bool, train_role: str):
    return (
        E.boosting_pipeline(settings, cfg, include_month),
        train,
        key_for("boosted_trees", cfg, include_month, train_role, settings),
    )


def fit_boosting(points: list[tuple[GradientBoostingSettings, DataFrame]], cfg: StudyConfig) -> list[PipelineModel]:
    """Boosted trees without the month for every (settings, training rows).

    Settings that differ only in the number of trees share the longest fit, whose first trees are those of the shorter ones.
    """
    keys = [(replace(settings, n_trees=0), id(train)) for settings, train in points]
    longest = {}
    for key, point in zip(keys, points):
        longest[key] = max(longest.get(key, point), point, key=lambda p: p[0].n_trees)
    fitted = fit_many([boosting_fit_job(settings, train, cfg, False, "selection") for settings, train in longest.values()])
    models = dict(zip(longest, fitted))
    return [PipelineModel([*models[key].stages[:-1], models[key].stages[-1].with_trees(settings.n_trees)])
            for key, (settings, _) in zip(keys, points)]


def candidate_jobs(rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> dict:
    """The five candidate models of the validation comparison, as fit jobs."""
    from quintal.config import FIRST_BOOSTING

    train = only(rows, "train")
    return {
        "median": (E.median_pipeline(cfg), train, key_for("median", cfg, True, "train")),
        "linear": (E.linear_pipeline(cfg, True), train, key_for("linear", cfg, True, "train")),
        "random_forest": (E.random_forest_pipeline(cfg, True), train, key_for("random_forest", cfg, True, "train")),
        "boosted_trees": boosting_fit_job(FIRST_BOOSTING, train, cfg, True, "train"),
        "boosted_trees_no_month": boosting_fit_job(FIRST_BOOSTING, train, cfg, False, "train"),
    }
