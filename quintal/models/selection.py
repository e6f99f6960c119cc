"""Model selection by time: validation comparison, ablation, grid search and an
expanding-window backtest with its ranking.

Selection never looks at December: grid points and candidates are scored on the
November rows, and backtest folds train on all months before their validation
month.  Ties are resolved explicitly (lowest error, then lowest grid index or
candidate name), never by row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintal.config import DEFAULT_CONFIG, FIRST_BOOSTING, GradientBoostingSettings, StudyConfig
from quintal.functions.frames import attach_row, union_all
from quintal.models import training as T
from quintal.models.metrics import regression_metrics
from quintal.operators.splits import fold_rows, fold_table

GRID_DEPTHS = (4, 6, 8)
GRID_RATES = (0.03, 0.05)
GRID_TREES = (500, 800)
# Backtest finalists: name -> (depth, trees), all at rate 0.05.
FINALISTS = (("d8_n800", 8, 800), ("d8_n500", 8, 500), ("d6_n800", 6, 800))
TIE_TOLERANCE = 0.01


def compare_models(rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, names=None) -> DataFrame:
    """Validation metrics of the candidate models, fitted on 'train'."""
    jobs = T.candidate_jobs(rows, cfg)
    names = list(names or jobs)
    models = T.fit_many([jobs[n] for n in names])
    val = T.only(rows, "validation")
    parts = [T.model_row(n, jobs[n][1], m.transform(val)) for n, m in zip(names, models)]
    return union_all(parts)


def feature_ablation(rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, settings: GradientBoostingSettings = FIRST_BOOSTING) -> DataFrame:
    """Boosting with and without the month; difference = without - with."""
    train, val = T.only(rows, "train"), T.only(rows, "validation")
    with_m, without_m = T.fit_many(
        [T.boosting_fit_job(settings, train, cfg, True, "train"), T.boosting_fit_job(settings, train, cfg, False, "train")]
    )
    a = regression_metrics(with_m.transform(val))
    b = regression_metrics(without_m.transform(val))

    def long(df, name):
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias(name)) for m in ("mae", "rmse", "r2")])).alias("u")
        ).select("u.*")

    return long(a, "with_month").join(long(b, "without_month"), "metric").select(
        "metric", "with_month", "without_month", (F.col("without_month") - F.col("with_month")).alias("difference")
    )


def grid_points(depths=GRID_DEPTHS, rates=GRID_RATES, trees=GRID_TREES, base: GradientBoostingSettings = FIRST_BOOSTING):
    """Grid in order depth, rate, trees (depth outermost); index starts at 1."""
    pts = []
    for d in depths:
        for r in rates:
            for n in trees:
                pts.append(GradientBoostingSettings(max_depth=d, learning_rate=r, n_trees=n, row_sampling=base.row_sampling,
                                                    feature_sampling=base.feature_sampling, l2_leaf_penalty=base.l2_leaf_penalty,
                                                    seed=base.seed, max_bins=base.max_bins))
    return pts


def grid_search(rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, points=None) -> DataFrame:
    """Fit every grid point on 'train' (no month), score 'validation', select one."""
    points = list(points or grid_points())
    train, val = T.only(rows, "train"), T.only(rows, "validation")
    models = T.fit_boosting([(s, train) for s in points], cfg)
    parts = []
    for i, (s, m) in enumerate(zip(points, models), start=1):
        met = regression_metrics(m.transform(val))
        parts.append(met.select(
            F.lit(i).alias("grid_index"), F.lit(s.max_depth).alias("max_depth"), F.lit(float(s.learning_rate)).alias("learning_rate"),
            F.lit(s.n_trees).alias("n_trees"), "mae", "rmse", "r2",
        ))
    allp = union_all(parts)
    best = F.row_number().over(Window.orderBy(F.asc("mae"), F.asc("grid_index")))
    return allp.withColumn("selected", best == 1).orderBy("grid_index")


def backtest(rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, finalists=FINALISTS, rate: float = 0.05) -> DataFrame:
    """Each finalist on each expanding fold; encoders are refitted per fold.

    ``rows`` are model rows (no split column needed); December never enters
    because no fold's training or validation range reaches it.
    """
    folds = [r.asDict() for r in fold_table(rows.sparkSession, cfg).collect()]
    trains = [fold_rows(rows, f, "train") for f in folds]
    jobs, meta = [], []
    for name, depth, trees in finalists:
        s = GradientBoostingSettings(max_depth=depth, learning_rate=rate, n_trees=trees, row_sampling=FIRST_BOOSTING.row_sampling,
                                     feature_sampling=FIRST_BOOSTING.feature_sampling, l2_leaf_penalty=FIRST_BOOSTING.l2_leaf_penalty,
                                     seed=FIRST_BOOSTING.seed, max_bins=FIRST_BOOSTING.max_bins)
        for f, train in zip(folds, trains):
            jobs.append((s, train))
            meta.append((name, f, train))
    models = T.fit_boosting(jobs, cfg)
    parts = []
    for (name, f, train), m in zip(meta, models):
        val = fold_rows(rows, f, "validation")
        met = regression_metrics(m.transform(val)).withColumnRenamed("rows", "validation_rows")
        met = attach_row(met, train.agg(F.count(F.lit(1)).alias("train_rows")))
        parts.append(met.select(
            F.lit(name).alias("candidate"), F.lit(int(f["fold"])).alias("fold"), F.lit(int(f["validation_month"])).alias("validation_month"),
            F.col("train_rows").cast("long"), F.col("validation_rows").cast("long"), "mae", "rmse", "r2",
        ))
    return union_all(parts).orderBy("candidate", "fold")


def backtest_ranking(results: DataFrame, tolerance: float = TIE_TOLERANCE) -> DataFrame:
    """Mean error, stability and fold wins per candidate; a winner only when the
    lead over the runner-up exceeds the tolerance."""
    best = F.min("mae").over(Window.partitionBy("fold"))
    wins = results.withColumn("__win", (F.col("mae") - best) <= F.lit(tolerance))
    per = wins.groupBy("candidate").agg(
        F.avg("mae").alias("mean_mae"), F.stddev_pop("mae").alias("mae_std"), F.min("mae").alias("min_mae"),
        F.max("mae").alias("max_mae"), F.avg("rmse").alias("mean_rmse"), F.avg("r2").alias("mean_r2"),
        F.count_if("__win").cast("int").alias("wins"),
    )
    order = Window.orderBy(F.asc("mean_mae"), F.asc("candidate"))
    ranked = per.withColumn("rank", F.row_number().over(order).cast("int")).withColumn("__next", F.lead("mean_mae").over(order))
    winner = (F.col("rank") == 1) & F.coalesce(F.col("__next") - F.col("mean_mae") > F.lit(tolerance), F.lit(True))
    return ranked.select("candidate", "mean_mae", "mae_std", "min_mae", "max_mae", "mean_rmse", "mean_r2", "wins", "rank",
                         winner.alias("winner")).orderBy("rank")
