"""Data-quality gates: every rule evaluated in one pass, reported as rows.

A gate returns ``(rule, violations, passed)``; :func:`enforce` collects that small
report and raises, naming every failed rule.  Rules about the schema are checked
on the driver from the DataFrame's columns; rules about rows are ``count_if``
aggregates in a single scan, with the null policy stated per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintal import schema as S
from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.functions.frames import attach_row


class GateFailure(RuntimeError):
    """Raised by :func:`enforce` when a gate has failed rules."""


def _ok(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def _report(spark, rules: Sequence[tuple[str, Column]], agg_source: DataFrame | None) -> DataFrame:
    """Evaluate ``(name, violations expression)`` pairs in one aggregation."""
    if agg_source is None:
        agg_source = spark.range(1)
    row = agg_source.agg(*[expr.cast("long").alias(f"r{i}") for i, (_, expr) in enumerate(rules)])
    out = row.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations")) for i, (n, _) in enumerate(rules)])).alias("u")
    )
    return out.select(
        F.col("u.rule").alias("rule"),
        F.coalesce(F.col("u.violations"), F.lit(0)).cast("long").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`GateFailure` naming every failed rule; return the report."""
    failed = [r["rule"] + f" ({r['violations']})" for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise GateFailure("failed rules: " + ", ".join(failed))
    return report


def interim_gate(interim: DataFrame, expected_rows: int | None = None, expected_columns: int | None = None) -> DataFrame:
    cols = interim.columns
    missing_official = [c for c in S.SHEET_COLUMNS if c not in cols]
    missing_lineage = [c for c in S.LINEAGE_COLUMNS if c not in cols]
    unnamed = [c for c in cols if c.startswith(S.UNNAMED_PREFIX)]
    rules = [
        ("rows_present", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)),
        ("official_columns_present", F.lit(len(missing_official))),
        ("lineage_columns_present", F.lit(len(missing_lineage))),
        ("no_unnamed_columns", F.lit(len(unnamed))),
    ]
    if "source_month" in cols:
        months = interim.where(F.col("source_month").isNotNull()).select("source_month").distinct()
        month_check = months.agg(
            (F.lit(12) - F.count_if(F.col("source_month").between(1, 12)) + F.count_if(~F.col("source_month").between(1, 12))).alias("m")
        )
    else:
        month_check = interim.sparkSession.range(1).select(F.lit(12).alias("m"))
    present = [c for c in S.LINEAGE_COLUMNS if c in cols]
    any_null = F.lit(False)
    for c in present:
        any_null = any_null | F.col(c).isNull()
    rules.append(("lineage_not_null", F.count_if(any_null)))
    if expected_rows is not None:
        rules.append(("expected_rows", F.when(F.count(F.lit(1)) != expected_rows, 1).otherwise(0)))
    if expected_columns is not None:
        rules.append(("expected_columns", F.lit(0 if len(cols) == expected_columns else 1)))
    base = _report(interim.sparkSession, rules, interim)
    months_row = month_check.select(F.lit("months_complete").alias("rule"), F.col("m").cast("long").alias("violations")).withColumn(
        "passed", F.col("violations") == 0
    )
    order = {n: i for i, n in enumerate(["rows_present", "official_columns_present", "lineage_columns_present", "no_unnamed_columns", "months_complete", "lineage_not_null"])}
    out = base.unionByName(months_row)
    return out.orderBy(F.coalesce(*[F.when(F.col("rule") == n, F.lit(i)) for n, i in order.items()], F.lit(99)), "rule")


def processed_gate(processed: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, expected_rows: int | None = None) -> DataFrame:
    """The processed table's promises, one rule per row; a null checked value fails."""
    in_year = (F.col("transaction_date") >= F.lit(cfg.year_start)) & (F.col("transaction_date") < F.lit(cfg.year_end))
    rules = [
        ("scope_nature", F.count_if(~_ok(F.col("nature") == F.lit(cfg.sale_nature)))),
        ("scope_use", F.count_if(~_ok(F.col("use_code") == F.lit(cfg.apartment_use_code)))),
        ("scope_share", F.count_if(~_ok(F.abs(F.col("transfer_pct") - F.lit(cfg.full_share_pct)) < F.lit(cfg.share_tolerance)))),
        ("date_present", F.count_if(F.col("transaction_date").isNull())),
        ("date_in_year", F.count_if(~_ok(in_year))),
        ("postal_norm_length", F.count_if(~_ok(F.length("postal_norm") == 8))),
        ("postal_prefix_length", F.count_if(~_ok(F.length("postal_prefix") == 4))),
        ("value_positive", F.count_if(~_ok(~(F.col("declared_value") <= 0)))),
        ("area_positive", F.count_if(~_ok(~(F.col("built_area") <= 0)))),
        ("completion_not_future", F.count_if(~_ok(~(F.col("completion_year") > cfg.study_year)))),
        ("age_non_negative", F.count_if(~_ok(~(F.col("property_age") < 0)))),
        ("fraction_range", F.count_if(~_ok((F.col("ideal_fraction") > 0) & (F.col("ideal_fraction") <= 1)))),
        ("flags_not_null", F.count_if(F.col("flag_low_unit_value").isNull() | F.col("flag_below_reference").isNull())),
    ]
    if expected_rows is not None:
        rules.append(("expected_rows", F.when(F.count(F.lit(1)) != expected_rows, 1).otherwise(0)))
    return _report(processed.sparkSession, rules, processed)


def feature_gate(rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, include_month: bool = True) -> DataFrame:
    """Model input checks: dates in the year, required columns, no null feature or
    target, and no leaking column among the features."""
    cols = rows.columns
    required = [c for c in S.MODEL_COLUMNS if c not in cols]
    features = cfg.features(include_month)
    leaking = [c for c in features if c in cfg.leakage_columns]
    in_year = (F.col("transaction_date") >= F.lit(cfg.year_start)) & (F.col("transaction_date") < F.lit(cfg.year_end))
    rules = [
        ("date_present", F.count_if(F.col("transaction_date").isNull())),
        ("date_in_year", F.count_if(F.col("transaction_date").isNotNull() & ~_ok(in_year))),
        ("required_columns", F.lit(len(required))),
    ]
    for c in ("built_area", "postal_prefix", "pattern_code", "property_age", "ideal_fraction", "transaction_month", "declared_value"):
        rules.append((f"null_{c}", F.count_if(F.col(c).isNull()) if c in cols else F.lit(0)))
    rules.append(("leakage", F.lit(len(leaking))))
    return _report(rows.sparkSession, rules, rows)


SPLIT_ORDER = ("train", "validation", "test")


def split_gate(split_rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, splits: Sequence[str] = SPLIT_ORDER) -> DataFrame:
    """Each split non-empty, inside its range, before the next, and complete."""
    ranges = cfg.split_ranges()
    spark = split_rows.sparkSession
    spec = spark.createDataFrame(
        [(i + 1, s, ranges[s][0], ranges[s][1]) for i, s in enumerate(splits)],
        "split_order int, split string, range_start date, range_end date",
    )
    per = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date")
    )
    joined = spec.join(per, "split", "left")
    joined = joined.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    total = split_rows.agg(F.count(F.lit(1)).alias("__all"))
    known_total = per.where(F.col("split").isin(list(splits))).agg(F.sum("rows").alias("__known"))
    joined = attach_row(attach_row(joined, total), known_total)
    from pyspark.sql import Window

    nxt = F.lead("first_date").over(Window.orderBy("split_order"))
    return joined.select(
        "split_order",
        "split",
        "rows",
        "first_date",
        "last_date",
        ((F.col("rows") > 0)
         & _ok((F.col("first_date") >= F.col("range_start")) & (F.col("last_date") < F.col("range_end")))).alias("in_range"),
        F.when(nxt.isNull() & (F.col("split_order") == len(splits)), F.lit(True)).otherwise(_ok(F.col("last_date") < nxt)).alias("before_next"),
        (F.col("__known") == F.col("__all")).alias("complete"),
    ).orderBy("split_order")
