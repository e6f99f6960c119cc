"""Approximate profiles stay within their stated errors of the exact ones."""

from __future__ import annotations

from quintal.operators import profiling


def test_distinct_estimates(spark):
    df = spark.range(300_000).selectExpr("id % 50000 as many", "if(id % 3 = 0, null, id % 7) as few", "cast(null as string) as none")
    got = {r["column_name"]: r["distinct_estimate"] for r in profiling.approx_cardinality(df, ["many", "few", "none"]).collect()}
    assert abs(got["many"] - 50_000) < 0.02 * 50_000
    assert got["few"] == 7 and got["none"] == 0
    empty = profiling.approx_cardinality(df.where("many < 0"), ["many"]).collect()
    assert [tuple(r) for r in empty] == [("many", 0)]


def test_quantiles_are_values_near_their_rank(spark):
    n = 100_000
    df = spark.range(n).selectExpr("cast((id * 7919) % 100000 as double) as v")  # every rank is its own value
    for r in profiling.approx_quantile_profile(df, ["v"]).collect():
        assert abs(r["value"] - int((n - 1) * r["q"] + 0.5)) <= 0.001 * n
