"""Arithmetic with the IEEE meaning the reports need.

Spark runs in ANSI mode, where dividing by zero raises.  The ratios of this project
must instead give +/-infinity (by the numerator's sign) or NaN for 0/0, and null
when either operand is null.  Everything stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    num = numerator.cast("double")
    den = denominator.cast("double")
    zero_div = (
        F.when((num > 0) & ~F.isnan(num), F.lit(INF))  # NaN sorts above every number
        .when(num < 0, F.lit(-INF))
        .otherwise(F.lit(float("nan")))
    )
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, zero_div)
        .otherwise(num / den)
    )


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def round_half_even(c: Column, digits: int) -> Column:
    return F.bround(c, digits)


def safe_pct(part: Column, total: Column) -> Column:
    """100 * part / total, 0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * part.cast("double") / total)
