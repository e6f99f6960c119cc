"""From interim filings to the processed and analysis tables.

The chain is shuffle-free: scope and year filters, derived columns and flags are
narrow transformations that fuse into one whole-stage-codegen span over the scan,
with the filters pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal import schema as S
from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.functions.numeric import ieee_divide
from quintal.functions.postal import padded_postal, prefix


def in_scope(cfg: StudyConfig = DEFAULT_CONFIG):
    """Predicate of the fixed scope: sales of whole apartments.  Null fails."""
    return (
        (F.col("nature") == F.lit(cfg.sale_nature))
        & (F.col("use_code") == F.lit(cfg.apartment_use_code))
        & (F.abs(F.col("transfer_pct") - F.lit(cfg.full_share_pct)) < F.lit(cfg.share_tolerance))
    )


def in_study_year(cfg: StudyConfig = DEFAULT_CONFIG, column: str = "transaction_date"):
    """Half-open date range of the study year (pushable, unlike ``year(d) = Y``)."""
    return (F.col(column) >= F.lit(cfg.year_start)) & (F.col(column) < F.lit(cfg.year_end))


def scope_filter(df: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.where(in_scope(cfg))


def year_filter(df: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.where(in_study_year(cfg))


def derived_columns(cfg: StudyConfig = DEFAULT_CONFIG) -> dict:
    norm = padded_postal(F.col("postal_code"))
    return {
        "postal_norm": norm,
        "postal_prefix": prefix(norm, 4),
        "property_age": (F.lit(cfg.study_year).cast("long") - F.col("completion_year")).cast("long"),
        "value_per_m2": ieee_divide(F.col("declared_value"), F.col("built_area")),
        "value_to_reference": ieee_divide(F.col("declared_value"), F.col("reference_value_prop")),
    }


def derive_features(df: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Padded postal code, its 4-digit prefix, property age and the two ratios."""
    return df.withColumns(derived_columns(cfg))


def quality_flags(df: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag implausibly low unit values and ratios to the reference value.

    Spark orders NaN above every number, so NaN is never flagged, +infinity is not
    and -infinity is; a null ratio gives a null flag.  No row is removed.
    """
    return df.withColumns(
        {
            "flag_low_unit_value": F.col("value_per_m2") < F.lit(cfg.min_unit_value),
            "flag_below_reference": F.col("value_to_reference") < F.lit(cfg.min_reference_ratio),
        }
    )


def processed_rows(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scope, study year, derived columns and flags: the processed table's rows."""
    out = quality_flags(derive_features(year_filter(scope_filter(interim, cfg), cfg), cfg), cfg)
    return out.select(*S.PROCESSED_COLUMNS)


def with_transaction_month(df: DataFrame) -> DataFrame:
    return df.withColumn("transaction_month", F.month("transaction_date").cast("int"))


def valid_records(processed: DataFrame) -> DataFrame:
    """Processed rows with both flags false (a null flag drops the row), plus month."""
    out = processed.where(~F.col("flag_low_unit_value") & ~F.col("flag_below_reference"))
    return with_transaction_month(out)


def in_analysis(df: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``in_analysis``: whether ``valid_records`` would keep the row."""
    flagged = quality_flags(derive_features(df, cfg), cfg)
    kept = in_scope(cfg) & in_study_year(cfg) & ~F.col("flag_low_unit_value") & ~F.col("flag_below_reference")
    return flagged.withColumn("in_analysis", F.coalesce(kept, F.lit(False)))
