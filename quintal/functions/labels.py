"""Readable labels: month names, price bands, construction-standard labels and
Brazilian number formats, all as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quintal.config import BAND_LABELS, MONTH_NAMES, PATTERN_GRADES, StudyConfig

EM_DASH_SEPARATOR = " — "


def month_name(month: Column) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.try_element_at(names, month.cast("int"))


def sheet_names(year: int) -> list[str]:
    """Monthly sheet names of a workbook: JAN-2025 ... DEZ-2025."""
    return [f"{m.upper()}-{year}" for m in MONTH_NAMES]


def band_ordinal(value: Column, cfg: StudyConfig, closed: str = "right") -> Column:
    """Band 1..6 of a price.  ``closed='right'`` gives (lo, hi]; 'left' gives [lo, hi)."""
    if closed not in ("right", "left"):
        raise ValueError("closed must be 'right' or 'left'")
    expr = None
    for i, cut in enumerate(cfg.price_cuts, start=1):
        cond = (value <= F.lit(cut)) if closed == "right" else (value < F.lit(cut))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    top = len(cfg.price_cuts) + 1
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("int")).otherwise(
        expr.otherwise(F.lit(top))
    )


def band_label(ordinal: Column) -> Column:
    labels = F.array(*[F.lit(b) for b in BAND_LABELS])
    return F.try_element_at(labels, ordinal)


def band_bounds(name: str, cfg: StudyConfig) -> tuple:
    """(lo, hi) of a right-closed band name; lo or hi is None when open."""
    if name not in BAND_LABELS:
        raise ValueError(f"unknown price band: {name!r}")
    i = BAND_LABELS.index(name)
    cuts = (None,) + tuple(cfg.price_cuts) + (None,)
    return cuts[i], cuts[i + 1]


def clean_text(text: Column) -> Column:
    """Trim all surrounding whitespace (tabs and no-break spaces too); '' becomes null."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def pattern_grade(code: Column) -> Column:
    grades = F.array(*[F.lit(g) for g in PATTERN_GRADES])
    return F.try_element_at(grades, (F.pmod(code, F.lit(10)) + 1).cast("int"))


def pattern_label(code: Column, description: Column) -> Column:
    """'22 — Padrão C — RESIDENCIAL VERTICAL', skipping absent parts."""
    return F.concat_ws(
        EM_DASH_SEPARATOR, code.cast("string"), pattern_grade(code), clean_text(description)
    )


def _swap_separators(text: Column) -> Column:
    return F.translate(text, ",.", ".,")


def integer_text(value: Column) -> Column:
    """63807 -> '63.807'."""
    return _swap_separators(F.format_number(value.cast("long"), 0))


def currency_text(value: Column) -> Column:
    """228857.12 -> 'R$ 228.857,12'; rounds the exact binary value (2.675 -> 2,67)."""
    return F.concat(F.lit("R$ "), _swap_separators(F.format_number(value.cast("double"), 2)))
