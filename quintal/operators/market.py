"""Market analytics over valid sales: monthly trend, slices, bands, domains.

Counts and medians per month come from one partial/final aggregation plus the
bracketed exact median of :mod:`quintal.functions.quantiles`; no operator here
sorts or collects a month's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.functions.labels import (
    band_bounds,
    band_label,
    band_ordinal,
    currency_text,
    integer_text,
    month_name,
    pattern_label,
    clean_text,
)
from quintal.functions.frames import combine_rows
from quintal.functions.quantiles import medians


def monthly_trend(valid: DataFrame) -> DataFrame:
    """Valid sales and exact median declared price per transaction month.

    Valid rows always carry a declared value (a null value gives null flags), so
    the month's row count comes from the same pass as the median's sketch.
    """
    med = medians(valid.where(F.col("transaction_month").isNotNull()), "declared_value", by=["transaction_month"])
    return med.select(
        F.col("transaction_month").cast("int").alias("transaction_month"),
        month_name(F.col("transaction_month")).alias("month_name"),
        F.col("rows").cast("long").alias("rows"),
        F.col("median").cast("double").alias("median_value"),
    ).orderBy("transaction_month")


def price_by_location_month(valid: DataFrame) -> DataFrame:
    """Valid sales and exact median price per square metre for each postal prefix and month.

    A zero area gives an infinite price, which counts as the largest; undefined prices
    are left out of the median, and a group with no other price has none.
    """
    keys = ["postal_prefix", "transaction_month"]
    placed = valid.where(F.col("postal_prefix").isNotNull()).withColumn("value_per_m2", F.expr("if(isnan(value_per_m2), null, value_per_m2)"))
    med = medians(placed.where(F.col("value_per_m2").isNotNull()), "value_per_m2", by=keys).select(*keys, "median")
    return placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).join(med, keys, "left").select(
        "postal_prefix", F.col("transaction_month").cast("int").alias("transaction_month"), "rows",
        F.col("median").cast("double").alias("median_value_per_m2"))


def approx_monthly_median(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Monthly counts with a one-pass sketch median (rank error <= rows / accuracy).

    Valid rows always carry a declared value (a null value gives null flags), so
    the count and the sketch see the same rows.
    """
    return (
        valid.where(F.col("transaction_month").isNotNull())
        .groupBy("transaction_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("declared_value", 0.5, accuracy).alias("approx_median"),
        )
        .select(
            F.col("transaction_month").cast("int").alias("transaction_month"),
            month_name(F.col("transaction_month")).alias("month_name"),
            F.col("rows").cast("long").alias("rows"),
            F.col("approx_median").cast("double").alias("approx_median"),
        )
        .orderBy("transaction_month")
    )


def price_bands(valid: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both closures of the six price bands: right-closed for slices, left for errors."""
    right = band_ordinal(F.col("declared_value"), cfg, "right")
    left = band_ordinal(F.col("declared_value"), cfg, "left")
    return valid.withColumns(
        {
            "band_right_ordinal": right,
            "band_right": band_label(right),
            "band_left_ordinal": left,
            "band_left": band_label(left),
        }
    )


@dataclass(frozen=True)
class MarketSlice:
    """A market slice.  Empty lists mean no restriction; ``band`` is a right-closed
    band name or None."""

    min_area: float | None = None
    max_area: float | None = None
    months: tuple = ()
    patterns: tuple = ()
    prefixes: tuple = ()
    band: str | None = None


def slice_filter(valid: DataFrame, sl: MarketSlice, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    if sl.min_area is not None and sl.max_area is not None and sl.min_area > sl.max_area:
        raise ValueError("minimum area above maximum area")
    cond = F.lit(True)
    if sl.min_area is not None:
        cond = cond & (F.col("built_area") >= F.lit(float(sl.min_area)))
    if sl.max_area is not None:
        cond = cond & (F.col("built_area") <= F.lit(float(sl.max_area)))
    if sl.months:
        cond = cond & F.col("transaction_month").isin([int(m) for m in sl.months])
    if sl.patterns:
        cond = cond & F.col("pattern_code").isin([int(p) for p in sl.patterns])
    if sl.prefixes:
        cond = cond & F.col("postal_prefix").isin([str(p) for p in sl.prefixes])
    if sl.band is not None:
        lo, hi = band_bounds(sl.band, cfg)
        if lo is not None:
            cond = cond & (F.col("declared_value") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("declared_value") <= F.lit(hi))
    return valid.where(F.coalesce(cond, F.lit(False)))


def slice_kpis(valid: DataFrame, sl: MarketSlice, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, median price, median area, median unit value and share of valid sales."""
    part = slice_filter(valid, sl, cfg)
    long = part.select(
        F.explode(
            F.array(
                F.struct(F.lit("value").alias("m"), F.col("declared_value").alias("x")),
                F.struct(F.lit("area").alias("m"), F.col("built_area").alias("x")),
                F.struct(F.lit("unit").alias("m"), F.col("value_per_m2").alias("x")),
            )
        ).alias("kv")
    ).select("kv.m", "kv.x")
    med = medians(long, "x", by=["m"])
    # Every slice row emits one 'value' entry, so that group's row count is the
    # slice size: the medians' first pass also counts the slice.
    wide = med.groupBy().agg(
        F.max(F.when(F.col("m") == "value", F.col("rows"))).alias("rows"),
        F.max(F.when(F.col("m") == "value", F.col("median"))).alias("median_value"),
        F.max(F.when(F.col("m") == "area", F.col("median"))).alias("median_area"),
        F.max(F.when(F.col("m") == "unit", F.col("median"))).alias("median_value_per_m2"),
    )
    counts = combine_rows(valid.agg(F.count(F.lit(1)).alias("total")), wide)
    return (
        counts
        .where(F.col("rows") > 0)
        .select(
            F.col("rows").cast("long"),
            "median_value",
            "median_area",
            "median_value_per_m2",
            (F.lit(100.0) * F.col("rows") / F.col("total")).alias("share_pct"),
        )
    )


def sliced_monthly_trend(valid: DataFrame, sl: MarketSlice, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly trend of a slice over all months (the slice's month list is ignored)."""
    all_months = MarketSlice(sl.min_area, sl.max_area, (), sl.patterns, sl.prefixes, sl.band)
    return monthly_trend(slice_filter(valid, all_months, cfg))


def band_distribution(valid: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows per right-closed price band, in band order; empty bands are absent."""
    ordinal = band_ordinal(F.col("declared_value"), cfg, "right")
    return (
        valid.select(ordinal.alias("band_ordinal"))
        .where(F.col("band_ordinal").isNotNull())
        .groupBy("band_ordinal")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("band_ordinal").cast("int"),
            band_label(F.col("band_ordinal")).alias("band"),
            F.col("rows").cast("long"),
        )
        .orderBy("band_ordinal")
    )


def filter_domains(valid: DataFrame) -> DataFrame:
    """Distinct months and prefixes present, and the exact area range.

    Distinct values are found by a grouped aggregation (bounded domains: 12 months,
    at most 10^4 prefixes) before the one-row collection into arrays.
    """
    months = valid.select(F.col("transaction_month").alias("v")).where(F.col("v").isNotNull()).distinct()
    prefixes = valid.select(F.col("postal_prefix").alias("v")).where(F.col("v").isNotNull()).distinct()
    m = months.agg(F.sort_array(F.collect_list(F.col("v").cast("int"))).alias("months"))
    p = prefixes.agg(F.sort_array(F.collect_list("v")).alias("prefixes"))
    a = valid.agg(F.min("built_area").alias("area_min"), F.max("built_area").alias("area_max"))
    return combine_rows(m, p, a).select("months", "prefixes", "area_min", "area_max")


def postal_prefixes(valid: DataFrame, levels: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Valid sales per location prefix of the padded postal code, at several lengths.

    One pass: each row emits one (level, prefix) per level and the aggregate is
    combined map-side, so the hot postal code adds one partial row per task.
    """
    pairs = F.array(
        *[F.struct(F.lit(int(n)).alias("level"), F.substring("postal_norm", 1, int(n)).alias("prefix")) for n in levels]
    )
    return (
        valid.where(F.col("postal_norm").isNotNull())
        .select(F.explode(pairs).alias("p"))
        .groupBy("p.level", "p.prefix")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("level").cast("int"), "prefix", F.col("rows").cast("long"))
        .orderBy("level", "prefix")
    )


def pattern_labels(patterns: DataFrame) -> DataFrame:
    return patterns.select(
        "pattern_code", pattern_label(F.col("pattern_code"), F.col("pattern_description")).alias("pattern_label")
    )


def pattern_dictionary(valid: DataFrame) -> DataFrame:
    """One label per construction-standard code present; the greatest trimmed
    non-empty description wins when a code has several."""
    return (
        valid.where(F.col("pattern_code").isNotNull())
        .groupBy("pattern_code")
        .agg(F.max(clean_text(F.col("pattern_description"))).alias("description"))
        .select("pattern_code", pattern_label(F.col("pattern_code"), F.col("description")).alias("pattern_label"))
        .orderBy("pattern_code")
    )


def locale_format(trend: DataFrame) -> DataFrame:
    """Brazilian report columns of the monthly trend."""
    return trend.select(
        "transaction_month",
        integer_text(F.col("rows")).alias("rows_text"),
        currency_text(F.col("median_value")).alias("median_text"),
    )


def market_overview(valid: DataFrame, sl: MarketSlice, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One slice's headline figures, monthly trend and band chart as one long table
    (section, key, metric, value)."""
    kpis = slice_kpis(valid, sl, cfg)
    k = kpis.select(
        F.lit("kpis").alias("section"),
        F.lit("").alias("key"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                    for c in ("rows", "median_value", "median_area", "median_value_per_m2", "share_pct")
                ]
            )
        ).alias("kv"),
    )
    trend = sliced_monthly_trend(valid, sl, cfg)
    t = trend.select(
        F.lit("monthly_trend").alias("section"),
        F.col("month_name").alias("key"),
        F.explode(
            F.array(
                F.struct(F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")),
                F.struct(F.lit("median_value").alias("metric"), F.col("median_value").alias("value")),
            )
        ).alias("kv"),
    )
    bands = band_distribution(slice_filter(valid, sl, cfg), cfg)
    b = bands.select(
        F.lit("bands").alias("section"),
        F.col("band").alias("key"),
        F.struct(F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")).alias("kv"),
    )
    return k.unionByName(t).unionByName(b).select("section", "key", "kv.metric", "kv.value")
