"""Exact order statistics against a sort in Python, on both code paths."""

from __future__ import annotations

import math
import random

import pytest

from quintal.functions.quantiles import MIDPOINT, NEAREST, medians, order_statistics


def _nearest(xs, q):
    xs = sorted(xs)
    return xs[math.floor((len(xs) - 1) * q + 0.5)]


def _midpoint(xs, q):
    xs = sorted(xs)
    x = (len(xs) - 1) * q
    return (xs[math.floor(x)] + xs[math.ceil(x)]) / 2


@pytest.mark.parametrize("exact_below", [None, 0])
def test_grouped_quantiles_match_sorting(spark, exact_below):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 2000), (None, 9)):
        for _ in range(n):
            # Few distinct values, so ties are common; one hot value.
            rows.append((g, float(rng.choice([1, 2, 2, 3, 5, 8, 13, 500, 500, 500]) + rng.randint(0, 3))))
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0]
    kw = {"accuracy": 100} if exact_below == 0 else {}
    got = {(r["g"], r["q"]): r["value"] for r in order_statistics(df, "x", qs, by=["g"], rule=NEAREST, exact_below=exact_below, **kw).collect()}
    for g in ("a", "b", "c", "d", None):
        xs = [x for gg, x in rows if gg == g]
        for q in qs:
            assert got[(g, q)] == _nearest(xs, q), (g, q)
    med = {r["g"]: r["median"] for r in medians(df, "x", by=["g"], exact_below=exact_below, **kw).collect()}
    for g in ("a", "b", "c", "d", None):
        xs = [x for gg, x in rows if gg == g]
        assert med[g] == _midpoint(xs, 0.5)


def test_median_of_one_to_four_and_nearest_rank(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert medians(df, "x").first()["median"] == 2.5
    assert order_statistics(df, "x", [0.5], rule=NEAREST).first()["value"] == 3.0


def test_infinities_count_and_nulls_are_ignored(spark):
    df = spark.createDataFrame([(float("inf"),), (1.0,), (None,), (float("-inf"),), (2.0,)], "x double")
    got = {r["q"]: r["value"] for r in order_statistics(df, "x", [0.0, 0.5, 1.0], rule=MIDPOINT).collect()}
    assert got == {0.0: float("-inf"), 0.5: 1.5, 1.0: float("inf")}
