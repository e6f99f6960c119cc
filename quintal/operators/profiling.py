"""Profiling aggregates of the filing tables.

Each profile is one (or a few) aggregation passes: several counts, cutoffs or
columns are evaluated inside one ``agg`` and then unpivoted, instead of one scan
per rule.  Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge, so no task ever sorts a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintal import schema as S
from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.functions.frames import attach_row, union_all
from quintal.functions.numeric import not_nan, safe_pct
from quintal.functions.postal import padded_postal, prefix
from quintal.functions.quantiles import MIDPOINT, NEAREST, order_statistics
from quintal.operators import cleaning

PROFILE_QUANTILES = (0.001, 0.005, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.995, 0.999)
UPPER_QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99, 0.995, 0.999)
UNIT_VALUE_CUTOFFS = (100.0, 250.0, 500.0, 750.0, 1000.0, 1250.0, 1500.0, 1750.0, 2000.0)
RATIO_CUTOFFS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75)
PRICE_FLOORS = (1.0, 1000.0, 10000.0, 25000.0, 50000.0, 75000.0, 100000.0, 125000.0, 150000.0)
# Words that mark a building name typed where a district name belongs.
BUILDING_WORDS = ("TORRE", "BLOCO", "EDIFICIO", "EDIFÍCIO", "APTO", "APART", "COND")
SUMMARY_COLUMNS = (
    "declared_value",
    "built_area",
    "ideal_fraction",
    "property_age",
    "reference_value_prop",
    "value_per_m2",
    "value_to_reference",
)
CARDINALITY_COLUMNS = (
    "cadastre_id",
    "street",
    "neighbourhood",
    "postal_norm",
    "postal_prefix",
    "pattern_code",
    "use_description",
)
IDENTITY_COLUMNS = ("cadastre_id", "street", "neighbourhood", "postal_code", "registry_number")


def _unpivot_counts(agg_row: DataFrame, items: Sequence[tuple], key_fields: Sequence[str], value_name: str) -> DataFrame:
    """Turn a one-row aggregate with columns c0..cn into one row per item."""
    structs = []
    for i, item in enumerate(items):
        fields = [F.lit(v).alias(k) for k, v in zip(key_fields, item)]
        structs.append(F.struct(*fields, F.col(f"c{i}").alias(value_name)))
    return agg_row.select(F.explode(F.array(*structs)).alias("u")).select("u.*")


def _ok(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def record_funnel(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows surviving each successive scope rule, and the apartment rule alone."""
    d = cleaning.derived_columns(cfg)
    sale = _ok(F.col("nature") == F.lit(cfg.sale_nature))
    apt = _ok(F.col("use_code") == F.lit(cfg.apartment_use_code))
    full = _ok(F.abs(F.col("transfer_pct") - F.lit(cfg.full_share_pct)) < F.lit(cfg.share_tolerance))
    year = _ok(cleaning.in_study_year(cfg))
    valid = _ok(~(d["value_per_m2"] < F.lit(cfg.min_unit_value)) & ~(d["value_to_reference"] < F.lit(cfg.min_reference_ratio)))
    preds = [
        F.lit(True),
        sale,
        sale & apt,
        sale & apt & full,
        sale & apt & full & year,
        sale & apt & full & year & valid,
        apt,
    ]
    names = ["raw", "sale", "apartment", "full_transfer", "study_year", "valid", "apartment_only"]
    row = interim.agg(*[F.count_if(p).alias(f"c{i}") for i, p in enumerate(preds)])
    out = _unpivot_counts(row, [(i + 1, n) for i, n in enumerate(names)], ("step_order", "step"), "rows")
    return out.select(F.col("step_order").cast("int"), "step", F.col("rows").cast("long"))


def completeness(df: DataFrame) -> DataFrame:
    """Non-null count and percentage of every column (NaN counts as a value)."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    out = row.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(cols)])).alias("u"),
    )
    return out.select(
        F.col("u.column_name").alias("column_name"),
        F.col("u.non_null").cast("long").alias("non_null"),
        safe_pct(F.col("u.non_null"), F.col("__rows")).alias("pct"),
    )


def _long_values(df: DataFrame, columns: Sequence[str], drop_nan: bool = True) -> DataFrame:
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])).alias("u")
    ).select("u.column_name", "u.x")
    keep = not_nan(F.col("x")) if drop_nan else F.col("x").isNotNull()
    return long.where(keep)


def _column_grid(spark, columns: Sequence[str], qs: Sequence[float] | None = None) -> DataFrame:
    if qs is None:
        return spark.createDataFrame([(c,) for c in columns], "column_name string")
    return spark.createDataFrame([(c, float(q)) for c in columns for q in qs], "column_name string, q double")


def numeric_summary(processed: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """n, min, exact median, mean and max per column; nulls and NaN ignored."""
    long = _long_values(processed, columns)
    v = F.col("__qv")
    stats = order_statistics(
        long, "x", [0.5], by=["column_name"], rule=MIDPOINT,
        extras={"min_value": F.min(v), "mean_value": F.avg(v), "max_value": F.max(v)},
    )
    grid = _column_grid(processed.sparkSession, columns)
    return grid.join(F.broadcast(stats), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "min_value",
        F.col("value").alias("median_value"),
        "mean_value",
        "max_value",
    )


def quantile_profile(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = PROFILE_QUANTILES) -> DataFrame:
    """Exact nearest-rank quantiles per column; nulls and NaN dropped, infinities kept."""
    long = _long_values(df, columns)
    qv = order_statistics(long, "x", quantiles, by=["column_name"], rule=NEAREST).select("column_name", "q", "value")
    grid = _column_grid(df.sparkSession, columns, quantiles)
    return grid.join(qv, ["column_name", "q"], "left").select("column_name", "q", "value")


def approx_quantile_profile(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = PROFILE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """One-pass sketch quantiles (rank error at most n / accuracy) per column."""
    long = _long_values(df, columns)
    sk = long.groupBy("column_name").agg(F.percentile_approx("x", [float(q) for q in quantiles], accuracy).alias("vals"))
    sk = sk.select("column_name", F.posexplode("vals").alias("i", "value"))
    qs = df.sparkSession.createDataFrame([(i, float(q)) for i, q in enumerate(quantiles)], "i int, q double")
    sk = sk.join(F.broadcast(qs), "i").select("column_name", "q", "value")
    grid = _column_grid(df.sparkSession, columns, quantiles)
    return grid.join(sk, ["column_name", "q"], "left").select("column_name", "q", F.col("value").cast("double"))


def cardinality(df: DataFrame, columns: Sequence[str] = CARDINALITY_COLUMNS) -> DataFrame:
    """Distinct values per column, with and without null as a value.

    Values are compared as stored (cast to text, which is exact for integers);
    the distinct step is a hash aggregation with map-side combining, so hot
    values collapse before the shuffle.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("u")
    ).select("u.column_name", "u.v")
    distinct = long.distinct()
    counts = distinct.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_with_null"), F.count("v").alias("distinct_non_null")
    )
    grid = _column_grid(df.sparkSession, columns)
    return grid.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_with_null", F.lit(0)).cast("long").alias("distinct_with_null"),
        F.coalesce("distinct_non_null", F.lit(0)).cast("long").alias("distinct_non_null"),
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS, log_buckets: int = 16) -> DataFrame:
    """Distinct counts of identifying columns from HyperLogLog sketches, nulls not counted.

    A sketch of ``2 ** log_buckets`` buckets has a standard error of ``1.04 / 2 ** (log_buckets / 2)``,
    0.4% by default.  Each task keeps one sketch per column, and only sketches are shuffled.
    """
    sketches = df.agg(*[F.hll_sketch_agg(F.col(c).cast("string"), log_buckets).alias(c) for c in columns])
    return sketches.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.hll_sketch_estimate(c).alias("distinct_estimate"))
                            for c in columns])).alias("u")
    ).select("u.column_name", F.coalesce("u.distinct_estimate", F.lit(0)).cast("long").alias("distinct_estimate"))


def threshold_sweep(scope: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG,
                    unit_cutoffs: Sequence[float] = UNIT_VALUE_CUTOFFS, ratio_cutoffs: Sequence[float] = RATIO_CUTOFFS) -> DataFrame:
    """Rows below each candidate cutoff of unit value and of reference ratio."""
    d = cleaning.derived_columns(cfg)
    items, aggs = [], []
    for measure, cuts in (("value_per_m2", unit_cutoffs), ("value_to_reference", ratio_cutoffs)):
        for c in cuts:
            aggs.append(F.count_if(d[measure] < F.lit(float(c))).alias(f"c{len(items)}"))
            items.append((measure, float(c)))
    row = scope.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    out = row.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"), F.col(f"c{i}").alias("below")) for i, (m, c) in enumerate(items)])).alias("u"),
    )
    return out.select(
        "u.measure", F.col("u.cutoff").cast("double").alias("cutoff"), F.col("u.below").cast("long").alias("below"),
        safe_pct(F.col("u.below"), F.col("__rows")).alias("pct"),
    )


def price_floor_sweep(scope: DataFrame, floors: Sequence[float] = PRICE_FLOORS) -> DataFrame:
    """Rows kept (declared value >= floor) and removed (the rest, nulls included)."""
    row = scope.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col("declared_value") >= F.lit(float(f))).alias(f"c{i}") for i, f in enumerate(floors)])
    out = row.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(float(f)).alias("floor"), F.col(f"c{i}").alias("kept")) for i, f in enumerate(floors)])).alias("u"),
    )
    return out.select(
        F.col("u.floor").alias("floor"),
        F.col("u.kept").cast("long").alias("kept"),
        (F.col("__rows") - F.col("u.kept")).cast("long").alias("removed"),
        safe_pct(F.col("__rows") - F.col("u.kept"), F.col("__rows")).alias("pct_removed"),
    )


def group_size_profile(scope: DataFrame, thresholds: Sequence[int] = (5, 10, 20, 50)) -> DataFrame:
    """How rows spread over 4-digit postal prefixes: size statistics, small groups."""
    sizes = (
        scope.where(F.col("postal_code").isNotNull())
        .select(prefix(padded_postal(F.col("postal_code")), 4).alias("g"))
        .groupBy("g")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    stats = sizes.agg(
        F.count(F.lit(1)).alias("groups"),
        F.min("size").alias("min_size"),
        F.avg("size").alias("mean_size"),
        F.max("size").alias("max_size"),
        *[F.count_if(F.col("size") < F.lit(t)).alias(f"groups_under_{t}") for t in thresholds],
    )
    med = order_statistics(sizes, "size", [0.5], rule=MIDPOINT).select(F.col("value").alias("median_size"))
    return attach_row(stats, med).select(
        F.col("groups").cast("long"),
        F.col("min_size").cast("long"),
        F.col("median_size").cast("double"),
        F.col("mean_size").cast("double"),
        F.col("max_size").cast("long"),
        *[F.col(f"groups_under_{t}").cast("long") for t in thresholds],
    )


def period_distribution(model_rows: DataFrame) -> DataFrame:
    """Share (half-even, 2 decimals) of the model rows per month, with first and last date."""
    per = model_rows.groupBy("transaction_month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date")
    )
    total = model_rows.agg(F.count(F.lit(1)).alias("__total"))
    return attach_row(per, total).select(
        F.col("transaction_month").cast("int"),
        F.col("rows").cast("long"),
        F.bround(F.lit(100.0) * F.col("rows") / F.col("__total"), 2).alias("pct"),
        "first_date",
        "last_date",
    ).orderBy("transaction_month")


def sheet_row_counts(interim: DataFrame) -> DataFrame:
    """Rows per monthly sheet summed over workbooks, and the number of workbooks."""
    return (
        interim.groupBy("source_sheet", "source_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
        .select("source_sheet", F.col("source_month").cast("tinyint"), F.col("rows").cast("long"), F.col("files").cast("long"))
        .orderBy("source_month", "source_sheet")
    )


def flag_overlap(processed: DataFrame) -> DataFrame:
    """How the two anomaly flags overlap, and how many rows remain."""
    a, b = F.col("flag_low_unit_value"), F.col("flag_below_reference")
    return processed.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(a).cast("long").alias("low_unit"),
        F.count_if(b).cast("long").alias("below_reference"),
        F.count_if(a & ~b).cast("long").alias("low_unit_only"),
        F.count_if(b & ~a).cast("long").alias("below_reference_only"),
        F.count_if(a & b).cast("long").alias("both"),
        F.count_if(_ok(a) | _ok(b)).cast("long").alias("either"),
        F.count_if(a.isNull() | b.isNull()).cast("long").alias("null_flag"),
        F.count_if(~a & ~b).cast("long").alias("remaining"),
    )


def source_audit(processed: DataFrame) -> DataFrame:
    """Late filings (payment month differs from transaction month) and zero
    reference values, among processed and among valid rows, in one pass."""
    is_valid = _ok(~F.col("flag_low_unit_value") & ~F.col("flag_below_reference"))
    mismatch = _ok(F.col("source_month").cast("int") != F.month("transaction_date"))
    zero = _ok(F.col("reference_value_prop") == 0)
    row = processed.agg(
        F.count(F.lit(1)).alias("c0"), F.count_if(mismatch).alias("c1"), F.count_if(zero).alias("c2"),
        F.count_if(is_valid).alias("c3"), F.count_if(is_valid & mismatch).alias("c4"), F.count_if(is_valid & zero).alias("c5"),
    )
    return row.select(
        F.explode(
            F.array(
                F.struct(F.lit("processed").alias("population"), F.col("c0").alias("rows"), F.col("c1").alias("month_mismatch"), F.col("c2").alias("zero_reference")),
                F.struct(F.lit("valid").alias("population"), F.col("c3").alias("rows"), F.col("c4").alias("month_mismatch"), F.col("c5").alias("zero_reference")),
            )
        ).alias("u")
    ).select(
        "u.population",
        F.col("u.rows").cast("long").alias("rows"),
        F.col("u.month_mismatch").cast("long").alias("month_mismatch"),
        F.col("u.zero_reference").cast("long").alias("zero_reference"),
    )


def _ranked_top(counts: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Top-k rows of a small count table with ranks 1..k (ties already broken)."""
    top = counts.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_categories(processed: DataFrame, neighbourhoods: int = 15, prefixes: int = 20) -> DataFrame:
    """Most frequent neighbourhoods and prefixes, and every construction standard."""
    parts = []
    for col, k in (("neighbourhood", neighbourhoods), ("postal_prefix", prefixes)):
        counts = processed.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        ranked = _ranked_top(counts, [F.desc("rows"), F.asc("value")], k)
        parts.append(ranked.select(F.lit(col).alias("column_name"), "rank", "value", "rows"))
    counts = processed.where(F.col("pattern_code").isNotNull()).groupBy(F.col("pattern_code").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    ranked = _ranked_top(counts, [F.desc("rows"), F.asc("code")], None)
    parts.append(ranked.select(F.lit("pattern_code").alias("column_name"), "rank", F.col("code").cast("string").alias("value"), "rows"))
    return union_all(parts).select("column_name", "rank", "value", F.col("rows").cast("long"))


def extreme_rows(processed: DataFrame, k: int = 20, low_unit_k: int = 30, low_unit_limit: float = 1000.0) -> DataFrame:
    """Cheapest, dearest, smallest and largest sales, and the lowest unit values."""
    ident = [F.asc(c) for c in S.ROW_IDENTITY]
    cols = [*S.ROW_IDENTITY, "declared_value", "built_area", "value_per_m2"]
    specs = [
        ("lowest_value", "declared_value", True, k),
        ("highest_value", "declared_value", False, k),
        ("lowest_area", "built_area", True, k),
        ("highest_area", "built_area", False, k),
        ("highest_unit_value", "value_per_m2", False, k),
        ("unit_value", "value_per_m2", True, max(k, low_unit_k)),
    ]
    parts = []
    for name, key, asc, n in specs:
        order = [F.asc(key) if asc else F.desc(key)] + ident
        ranked = _ranked_top(processed.where(not_nan(F.col(key))).select(*cols), order, n)
        parts.append(ranked.select(F.lit(name).alias("ranking"), "rank", *cols))
    # The lowest unit values serve two rankings.
    both = F.array(
        F.when(F.col("rank") <= k, F.lit("lowest_unit_value")),
        F.when((F.col("rank") <= low_unit_k) & (F.col("value_per_m2") < low_unit_limit), F.lit("under_1000_unit_value")))
    parts.append(parts.pop().select(F.explode(F.array_compact(both)).alias("ranking"), "rank", *cols))
    return union_all(parts)


def suspicious_labels(scope: DataFrame, words: Sequence[str] = BUILDING_WORDS, k: int = 50) -> DataFrame:
    """Neighbourhood texts that contain a building word, most frequent first."""
    up = F.upper(F.col("neighbourhood"))
    cond = None
    for w in words:
        c = up.contains(F.lit(w))
        cond = c if cond is None else (cond | c)
    counts = scope.where(_ok(cond)).groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("rows"))
    ranked = _ranked_top(counts, [F.desc("rows"), F.asc("neighbourhood")], k)
    return ranked.select("rank", "neighbourhood", F.col("rows").cast("long"))
