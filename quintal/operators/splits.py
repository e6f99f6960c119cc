"""Model rows and time-based splits.

Splits are by transaction date, never by payment month, and every range is
half-open.  A split is a column on the rows (the label stays in the row), so one
scan serves training, validation and test.  Rows outside the study year that
reach a split are an error, raised inside the plan with ``raise_error``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal import schema as S
from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.operators import cleaning
from quintal.sources.tables import date_range


def _guard_range(df: DataFrame, start: dt.date, end: dt.date, what: str) -> DataFrame:
    d = F.col("transaction_date")
    bad = d.isNull() | (d < F.lit(start)) | (d >= F.lit(end))
    return df.withColumn(
        "transaction_date",
        F.when(bad, F.raise_error(F.concat(F.lit(f"{what}: row dated outside [{start}, {end}): "), d.cast("string")))).otherwise(d),
    )


def model_dataset(processed: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, exclude_anomalies: bool = True,
                  include_month: bool = True, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The ten model columns of the usable rows.

    Rows with a null feature or target are left out (``feature_gate`` counts them);
    with ``exclude_anomalies`` so are rows whose flag is true or null.  The month is
    always present as a column; ``include_month`` only says whether models use it.
    """
    rows = date_range(processed, start, end)
    rows = cleaning.with_transaction_month(rows)
    rows = _guard_range(rows, cfg.year_start, cfg.year_end, "model_dataset")
    needed = list(cfg.features(True)) + [cfg.target]
    keep = F.lit(True)
    for c in needed:
        keep = keep & F.col(c).isNotNull()
    if exclude_anomalies:
        keep = keep & F.coalesce(~F.col("flag_low_unit_value") & ~F.col("flag_below_reference"), F.lit(False))
    return rows.where(keep).select(*S.MODEL_COLUMNS)


def excluded_rows(processed: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, exclude_anomalies: bool = True) -> DataFrame:
    """One-row report of the rows ``model_dataset`` leaves out, by reason."""
    rows = cleaning.with_transaction_month(processed)
    null_any = F.lit(False)
    for c in list(cfg.features(True)) + [cfg.target]:
        null_any = null_any | F.col(c).isNull()
    flagged = ~F.coalesce(~F.col("flag_low_unit_value") & ~F.col("flag_below_reference"), F.lit(False))
    return rows.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(null_any).alias("null_feature_or_target"),
        F.count_if(~null_any & flagged).alias("anomalies" if exclude_anomalies else "anomalies_kept"),
    )


def split_label(cfg: StudyConfig = DEFAULT_CONFIG):
    r = cfg.split_ranges()
    d = F.col("transaction_date")
    expr = None
    for name in ("train", "validation", "test"):
        lo, hi = r[name]
        cond = (d >= F.lit(lo)) & (d < F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def temporal_split(model_rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Train January–October, validation November, test December (half-open)."""
    rows = _guard_range(model_rows, cfg.year_start, cfg.year_end, "temporal_split")
    return rows.withColumn("split", split_label(cfg))


def selection_split(processed: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, include_month: bool = True) -> DataFrame:
    """Train and validation rows only; the test month is excluded at the read, and
    any row that still reaches this step dated outside the window is an error."""
    start, end = cfg.year_start, cfg.month_start(cfg.test_month)
    rows = model_dataset(processed, cfg, exclude_anomalies=True, include_month=include_month, start=start, end=end)
    rows = _guard_range(rows, start, end, "selection_split")
    return rows.withColumn("split", split_label(cfg))


def fold_table(spark, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    months = range(cfg.backtest_first_month, cfg.backtest_last_month + 1)
    return spark.createDataFrame(
        [(k, m, cfg.year_start, cfg.month_start(m), cfg.month_end(m)) for k, m in enumerate(months, start=1)],
        "fold int, validation_month int, train_start date, validation_start date, validation_end date",
    )


def fold_rows(model_rows: DataFrame, fold: dict, role: str) -> DataFrame:
    """Training (``role='train'``) or validation rows of one fold, by date."""
    d = F.col("transaction_date")
    if role == "train":
        return model_rows.where((d >= F.lit(fold["train_start"])) & (d < F.lit(fold["validation_start"])))
    return model_rows.where((d >= F.lit(fold["validation_start"])) & (d < F.lit(fold["validation_end"])))


def expanding_folds(model_rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sizes and date spans of the expanding-window folds.

    The rows are first reduced to one row per month (at most 12), and the folds
    are a range join of that small table to the 5-row fold table, so the rows
    themselves are scanned once.
    """
    monthly = model_rows.groupBy(F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")
    )
    folds = fold_table(model_rows.sparkSession, cfg)
    j = folds.join(F.broadcast(monthly), (monthly["month_start"] >= folds["train_start"]) & (monthly["month_start"] < folds["validation_end"]))
    is_train = F.col("month_start") < F.col("validation_start")
    agg = j.groupBy("fold", "validation_month").agg(
        F.sum(F.when(is_train, F.col("rows"))).alias("train_rows"),
        F.sum(F.when(~is_train, F.col("rows"))).alias("validation_rows"),
        F.min(F.when(is_train, F.col("first"))).alias("train_first_date"),
        F.max(F.when(is_train, F.col("last"))).alias("train_last_date"),
        F.min(F.when(~is_train, F.col("first"))).alias("validation_first_date"),
        F.max(F.when(~is_train, F.col("last"))).alias("validation_last_date"),
    )
    return folds.select("fold", "validation_month").join(agg, ["fold", "validation_month"], "left").select(
        "fold",
        "validation_month",
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("validation_rows", F.lit(0)).cast("long").alias("validation_rows"),
        "train_first_date",
        "train_last_date",
        "validation_first_date",
        "validation_last_date",
    ).orderBy("fold")
