"""Composite profiling reports, each one long table (section, key, metric, value).

They gather the profiles a data team reads together before a modelling run; the
sections are the same operators that are available on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.functions.frames import union_all
from quintal.operators import cleaning, gates, profiling


def as_report(section: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Melt every non-key column of ``df`` into (metric, value as text) rows."""
    metrics = [c for c in df.columns if c not in keys]
    key = F.concat_ws(":", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    return df.select(
        F.lit(section).alias("section"),
        key.alias("key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])).alias("u"),
    ).select("section", "key", "u.metric", "u.value")


def scope_rows_with_features(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-scope rows of every year, with derived columns and flags."""
    return cleaning.quality_flags(cleaning.derive_features(cleaning.scope_filter(interim, cfg), cfg), cfg)


def apartment_profile_report(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    scope = scope_rows_with_features(interim, cfg)
    return union_all([
        as_report("funnel", profiling.record_funnel(interim, cfg), ["step_order", "step"]),
        as_report("completeness", profiling.completeness(scope), ["column_name"]),
        as_report("numeric_summary", profiling.numeric_summary(scope), ["column_name"]),
        as_report("cardinality", profiling.cardinality(scope), ["column_name"]),
        as_report("top_neighbourhoods", profiling.top_categories(scope).where(F.col("column_name") == "neighbourhood"), ["column_name", "rank"]),
        as_report("scope_checks", gates.processed_gate(scope, cfg), ["rule"]),
    ])


def quality_profile_report(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    scope = scope_rows_with_features(interim, cfg)
    extremes = profiling.extreme_rows(scope)
    postal = profiling.completeness(scope.select("postal_code", "postal_norm", "postal_prefix"))
    return union_all([
        as_report("quantiles", profiling.quantile_profile(scope, ("declared_value", "value_per_m2", "built_area")), ["column_name", "q"]),
        as_report("low_unit_values", extremes.where(F.col("ranking") == "under_1000_unit_value"), ["ranking", "rank"]),
        as_report("extreme_rows", extremes.where(F.col("ranking") != "under_1000_unit_value"), ["ranking", "rank"]),
        as_report("suspicious_labels", profiling.suspicious_labels(scope), ["rank"]),
        as_report("postal_completeness", postal, ["column_name"]),
    ])


def model_dataset_audit(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    scope = cleaning.scope_filter(interim, cfg)
    future = scope.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("completion_year") > cfg.study_year).alias("future_completion_year"),
        F.count_if(F.col("completion_year") == 0).alias("zero_completion_year"),
        F.count_if(F.col("completion_year").isNull()).alias("null_completion_year"),
    )
    return union_all([
        as_report("threshold_sweep", profiling.threshold_sweep(scope, cfg), ["measure", "cutoff"]),
        as_report("price_floors", profiling.price_floor_sweep(scope), ["floor"]),
        as_report("completion_years", future, []),
        as_report("prefix_groups", profiling.group_size_profile(scope), []),
    ])
