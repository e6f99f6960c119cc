"""Exact order statistics (quantiles, medians) without one task per group.

Spark's exact ``percentile``/``median`` aggregates keep every distinct value of a
group in one buffer on one task; for a month of a multi-year store that does not
fit.  Here the rank is bracketed instead:

1. one aggregation gives the group size ``n`` and a Greenwald-Khanna sketch
   (``percentile_approx``), whose rank error is at most ``n / accuracy``;
2. the sketch gives values ``lo <= x_k <= hi`` around each wanted position ``k``
   with a wide safety margin; groups smaller than ``exact_below`` rows use the
   whole value range, so they never depend on the sketch;
3. a second pass counts the rows below ``lo`` and pre-aggregates the rows inside
   ``[lo, hi]`` to (value, count) pairs (ties collapse map-side, so a hot value
   costs one row), and a window over that small bracket finds the exact element.

If a bracket ever missed its position the query fails loudly (``raise_error``)
instead of returning a wrong value.  Group keys must come from a bounded domain
(months, columns, splits, 4-digit prefixes): the per-group bounds are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_V = "__qv"
_N = "__qn"
_K = "__qkey"

NEAREST = "nearest"
MIDPOINT = "midpoint"


def _positions(n: Column, q: float, rule: str) -> tuple[Column, Column]:
    x = (n - 1).cast("double") * F.lit(float(q))
    if rule == NEAREST:
        k = F.floor(x + F.lit(0.5))
        return k, k
    if rule == MIDPOINT:
        return F.floor(x), F.ceil(x)
    raise ValueError(f"unknown rule {rule!r}")


def _join_on(
    by: Sequence[str], left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on group keys, null keys matching null keys; ``right`` is broadcast."""
    if not by:
        return left.withColumn(_K, F.lit(0)).join(
            F.broadcast(right.withColumn(_K, F.lit(0))), on=_K, how=how
        ).drop(_K)
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") if c in by else F.col(c) for c in right.columns]
    )
    cond = None
    for c in by:
        e = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = e if cond is None else cond & e
    joined = left.join(F.broadcast(renamed), on=cond, how=how)
    return joined.drop(*[f"__r_{c}" for c in by])


def order_statistics(
    df: DataFrame,
    value: str | Column,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    rule: str = NEAREST,
    accuracy: int = 20_000,
    exact_below: int | None = None,
    extras: dict | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group; nulls are ignored (drop NaN first).

    Returns ``by + [q, rows, n, value] + extras``: one row per group that has at
    least one value, and per quantile.  ``rows`` counts the group's rows, ``n``
    its non-null values.  ``rule`` is ``'nearest'`` (element
    ``floor((n-1)q + 0.5)``, 0-based, ascending) or ``'midpoint'`` (mean of
    elements ``floor((n-1)q)`` and ``ceil((n-1)q)``, the usual median at q = 0.5).
    ``extras`` maps names to aggregate expressions over the value column
    (``F.col("__qv")``), computed in the same first pass.

    The input is read twice: once for sizes and sketches, once for the brackets.
    """
    by = list(by)
    qs = [float(q) for q in quantiles]
    if exact_below is None:
        exact_below = 2 * accuracy
    vcol = F.col(value) if isinstance(value, str) else value
    base = df.select(*[F.col(c) for c in by], vcol.cast("double").alias(_V))

    margin = 10.0 / accuracy
    fractions = []
    for q in qs:
        fractions += [max(0.0, q - margin), min(1.0, q + margin)]
    extras = dict(extras or {})
    stats = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__qrows"),
        F.count(_V).alias(_N),
        F.percentile_approx(_V, fractions, accuracy).alias("__qa"),
        *[e.alias(f"__qx_{k}") for k, e in extras.items()],
    ).where(F.col(_N) > 0)
    small = F.col(_N) < F.lit(exact_below)
    req_cols = []
    for i, q in enumerate(qs):
        pa, pb = _positions(F.col(_N), q, rule)
        lo = F.when(small, F.lit(float("-inf"))).otherwise(F.col("__qa")[2 * i])
        # NaN is the largest double in Spark's ordering, so it closes the full range.
        hi = F.when(small, F.lit(float("nan"))).otherwise(F.col("__qa")[2 * i + 1])
        req_cols.append(F.struct(lo.alias("lo"), hi.alias("hi"), pa.alias("pa"), pb.alias("pb")))
    carried = ["__qrows", _N] + [f"__qx_{k}" for k in extras]
    bounds = stats.select(*by, *carried, F.array(*req_cols).alias("__qr"))

    joined = _join_on(by, base.where(F.col(_V).isNotNull()), bounds)
    v = F.col(_V)
    # Per row and request: one entry 'below the bracket' (value dropped, so all such
    # rows of a task collapse into one partial count), or one entry with the value
    # when it lies inside the bracket; rows above the bracket emit nothing.
    entries = []
    for i, q in enumerate(qs):
        r = F.col("__qr")[i]
        meta = [F.lit(i).alias("i"), F.lit(q).alias("q"), r["pa"].alias("pa"), r["pb"].alias("pb")]
        entries.append(
            F.when(v < r["lo"], F.struct(*meta, F.lit(True).alias("below"), F.lit(None).cast("double").alias("v")))
            .when(v <= r["hi"], F.struct(*meta, F.lit(False).alias("below"), v.alias("v")))
        )
    keyed = by + carried + ["__qi", "q", "__pa", "__pb"]
    counted = (
        joined.select(*by, *carried, F.explode(F.array(*entries)).alias("__qe"))
        .where(F.col("__qe").isNotNull())
        .select(*by, *carried, F.col("__qe.i").alias("__qi"), F.col("__qe.q").alias("q"),
                F.col("__qe.pa").alias("__pa"), F.col("__qe.pb").alias("__pb"),
                F.col("__qe.below").alias("__qbelow"), F.col("__qe.v").alias(_V))
        .groupBy(*keyed, "__qbelow", _V)
        .agg(F.count(F.lit(1)).alias("__qc"))
    )
    w = Window.partitionBy(*[F.col(c) for c in by + ["__qi"]]).orderBy(F.desc("__qbelow"), F.asc(_V)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = counted.withColumn("__qcum", F.sum("__qc").over(w))
    prev = F.col("__qcum") - F.col("__qc")
    inside = ~F.col("__qbelow")
    at_a = inside & (prev <= F.col("__pa")) & (F.col("__pa") < F.col("__qcum"))
    at_b = inside & (prev <= F.col("__pb")) & (F.col("__pb") < F.col("__qcum"))
    picked = counted.groupBy(*keyed).agg(
        F.max(F.when(at_a, F.col(_V))).alias("__va"),
        F.max(F.when(at_b, F.col(_V))).alias("__vb"),
    )
    # Every (group, request) must find its element; a miss fails the query.
    missing = F.col("__va").isNull() | F.col("__vb").isNull()
    result = (F.col("__va") + F.col("__vb")) / F.lit(2.0) if rule == MIDPOINT else F.col("__va")
    return picked.select(
        *by,
        "q",
        F.col("__qrows").alias("rows"),
        F.col(_N).alias("n"),
        F.when(missing, F.raise_error(F.lit("quantile bracket missed its rank")))
        .otherwise(result)
        .cast("double")
        .alias("value"),
        *[F.col(f"__qx_{k}").alias(k) for k in extras],
    )


def medians(df: DataFrame, value: str | Column, by: Sequence[str] = (), **kw) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count),
    with the group's row count ``rows`` and value count ``n``."""
    out = order_statistics(df, value, [0.5], by=by, rule=MIDPOINT, **kw)
    return out.select(*by, "rows", "n", F.col("value").alias("median"), *[c for c in out.columns if c not in (*by, "q", "rows", "n", "value")])
