"""Studies of price levels: a repeat-sales index, assessment ratios, local outliers and late filings."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintal import schema as S
from quintal.functions.frames import union_all
from quintal.functions.numeric import is_finite
from quintal.functions.quantiles import medians


def month_pairs(valid: DataFrame) -> DataFrame:
    """Properties sold in more than one month: (earlier, later, pairs, growth), growth being the sum of log price ratios.

    A property's price in a month is its exact median there; each month pairs with the property's next one.
    """
    sold = valid.where("cadastre_id is not null and declared_value > 0 and not isnan(declared_value)")
    counts = sold.groupBy("cadastre_id", "transaction_month", "declared_value").agg(F.count(F.lit(1)).alias("times"))
    prices = counts.groupBy("cadastre_id", "transaction_month").agg(F.percentile("declared_value", 0.5, F.col("times")).alias("price"))
    later = Window.partitionBy("cadastre_id").orderBy("transaction_month")
    pairs = prices.select(
        F.col("transaction_month").alias("earlier"), F.lead("transaction_month").over(later).alias("later"),
        F.log(F.lead("price").over(later) / F.col("price")).alias("ratio")).where("later is not null")
    return pairs.groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("pairs"), F.sum("ratio").alias("growth"))


def solve_index(pairs: list[tuple[int, int, int, float]]) -> list[tuple[int, int, float | None]]:
    """(month, pairs, index) by least squares over month pairs; 100 in the first month, null without a link to it."""
    months = sorted({m for a, b, *_ in pairs for m in (a, b)})
    linked = set(months[:1])
    for _ in months:
        linked |= {m for a, b, *_ in pairs if a in linked or b in linked for m in (a, b)}
    place = {m: k for k, m in enumerate(sorted(linked))}
    weights, growth = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, n, total in pairs:
        if a in linked:
            i, j = place[a], place[b]
            weights[[i, j], [i, j]] += n
            weights[[i, j], [j, i]] -= n
            growth[i] -= total
            growth[j] += total
    levels = np.r_[0.0, np.linalg.solve(weights[1:, 1:], growth[1:])] if len(place) > 1 else np.zeros(len(place))
    return [(m, sum(n for a, b, n, _ in pairs if m in (a, b)), 100 * math.exp(levels[place[m]]) if m in linked else None) for m in months]


def repeat_sales_index(valid: DataFrame) -> DataFrame:
    """Monthly price index from properties sold more than once.  The driver gets at most one row per pair of months."""
    pairs = [tuple(r) for r in month_pairs(valid).collect()]
    return valid.sparkSession.createDataFrame(solve_index(pairs), "transaction_month int, pairs long, index_value double")


def assessment_ratio_study(valid: DataFrame) -> DataFrame:
    """Level and spread of reference values over declared prices, for each postal prefix and for all sales."""
    sold = valid.where("reference_value_prop > 0 and declared_value > 0").select(
        "postal_prefix", "reference_value_prop", "declared_value", (F.col("reference_value_prop") / F.col("declared_value")).alias("ratio"))
    both = union_all([sold.where("postal_prefix is not null"), sold.withColumn("postal_prefix", F.lit("ALL"))])
    middle = medians(both, "ratio", by=["postal_prefix"]).select("postal_prefix", F.col("median").alias("median_ratio"))
    # At most one median for each four-digit prefix.
    return both.join(F.broadcast(middle), "postal_prefix").groupBy("postal_prefix", "median_ratio").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("ratio").alias("mean_ratio"),
        (F.sum("reference_value_prop") / F.sum("declared_value")).alias("weighted_ratio"),
        F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))).alias("deviation")).select(
        "postal_prefix", "rows", "median_ratio", "mean_ratio", "weighted_ratio",
        (100 * F.col("deviation") / F.col("median_ratio")).alias("dispersion"), (F.col("mean_ratio") / F.col("weighted_ratio")).alias("price_bias"))


def local_price_outliers(processed: DataFrame) -> DataFrame:
    """How far each sale's price per square metre lies from the median of its postal prefix and construction
    standard, as a logarithm and in units of the typical distance there."""
    place = ["postal_prefix", "pattern_code"]
    rows = processed.where(is_finite(F.col("value_per_m2")) & (F.col("value_per_m2") > 0)).dropna(subset=place).select(
        *S.ROW_IDENTITY, *place, "value_per_m2")
    middle = medians(rows, "value_per_m2", by=place).select(*place, F.col("n").alias("peers"), F.col("median").alias("local_median"))
    # Places are bounded by the prefixes and standards, so their medians may be broadcast.
    measured = rows.join(F.broadcast(middle), place).withColumn("deviation", F.log(F.col("value_per_m2") / F.col("local_median")))
    spread = medians(measured, F.abs("deviation"), by=place).select(*place, F.col("median").alias("spread"))
    return measured.join(F.broadcast(spread), place).select(
        *S.ROW_IDENTITY, "value_per_m2", "peers", "local_median", "deviation",
        F.when(F.col("spread") > 0, F.col("deviation") / F.col("spread")).alias("score"))


def late_filing_forecast(valid: DataFrame) -> DataFrame:
    """Sales filed so far and expected in the end for each month, from how earlier months filled up.

    Delays are whole months from sale to payment; one row per month and delay is all that is compared.
    """
    filed = valid.where(F.col("source_month").between(1, 12)).groupBy(
        F.col("transaction_month").alias("m"), (F.col("source_month") - F.col("transaction_month")).cast("int").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    steps = filed.sparkSession.range(1, 12).select(F.col("id").cast("int").alias("step"))
    # How much the months that have had time for it grew from one delay to the next.
    seen = filed.join(F.broadcast(steps), (F.col("d") <= F.col("step")) & (F.col("m") <= 12 - F.col("step"))).groupBy("step").agg(
        F.sum("n").alias("now"), F.sum(F.when(F.col("d") < F.col("step"), F.col("n")).otherwise(0)).alias("before"))
    growth = seen.select("step", F.when(F.col("before") > 0, F.col("now") / F.col("before")).otherwise(1.0).alias("growth"))
    rows = filed.groupBy(F.col("m").alias("transaction_month")).agg(F.sum("n").alias("rows"))
    return rows.join(F.broadcast(growth), F.col("step") > 12 - F.col("transaction_month"), "left").groupBy("transaction_month", "rows").agg(
        F.coalesce(F.product("growth"), F.lit(1.0)).alias("factor")).select(
        "transaction_month", "rows", (F.col("rows") * F.col("factor")).alias("expected_rows"), (1 / F.col("factor")).alias("completeness"))
