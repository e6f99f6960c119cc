"""Drift of estimate requests from the rows that the published model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintal.config import DEFAULT_CONFIG, StudyConfig

RANGES = 64


def _running(counts: DataFrame, by: list[str]) -> DataFrame:
    """Adds ``upto``, the sum of ``n`` over the group's values up to each row's own, and the group's ``total``.

    Values are counted range by range and shifted by what the ranges before hold, so no task sorts a whole group.
    """
    inside = Window.partitionBy(*by, "range").orderBy("value")
    group = Window.partitionBy(*by)
    totals = counts.groupBy(*by, "range").agg(F.sum("n").alias("in_range"))
    totals = totals.select(*by, "range", F.sum("in_range").over(group).alias("total"),
                           (F.sum("in_range").over(group.orderBy("range")) - F.col("in_range")).alias("before"))
    return counts.withColumn("upto", F.sum("n").over(inside)).join(totals, [*by, "range"]).withColumn(
        "upto", F.col("upto") + F.col("before")).drop("before", "range")


def _long(rows: DataFrame, features: tuple, data_type: str, keys: tuple = ()) -> DataFrame:
    """One row per feature: keys, feature, value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(data_type).alias("value")) for c in features])
    return rows.select(*keys, F.explode(pairs).alias("pair")).select(*keys, "pair.*").groupBy(*keys, "feature", "value").agg(
        F.count(F.lit(1)).alias("n"))


def _range_of(cuts: dict[str, list[float]]) -> Column:
    """Number of the feature's cuts up to a value."""
    number = F.lit(0)
    for feature, values in cuts.items():
        found = F.size(F.filter(F.array(*map(F.lit, values)).cast("array<double>"), lambda cut: cut <= F.col("value")))
        number = F.when(F.col("feature") == feature, found).otherwise(number)
    return number


def numeric_drift(requests: DataFrame, training: DataFrame, features: tuple) -> DataFrame:
    """Largest distance between the two distribution functions, for each month and number."""
    cuts = dict(zip(features, training.approxQuantile(list(features), [k / RANGES for k in range(1, RANGES)], 0.005)))
    asked = _long(requests, features, "double", ("request_month",)).withColumn("range", _range_of(cuts))
    trained = _long(training, features, "double").withColumn("range", _range_of(cuts))
    # Both functions only step at values, so the largest distance lies at or just below a value asked about.
    places = asked.select("feature", "value", "range", F.lit(0).cast("long").alias("n")).distinct()
    at = _running(trained.unionByName(places).groupBy("feature", "value", "range").agg(F.sum("n").alias("n")), ["feature"]).select(
        "feature", "value", F.col("n").alias("own"), F.col("upto").alias("trained_upto"), F.col("total").alias("trained_total"))
    both = _running(asked, ["request_month", "feature"]).join(at, ["feature", "value"])
    share, trained_share = F.col("upto") / F.col("total"), F.try_divide("trained_upto", "trained_total")
    below = (F.col("upto") - F.col("n")) / F.col("total")
    trained_below = F.try_divide(F.col("trained_upto") - F.col("own"), "trained_total")
    outside = (F.col("trained_upto") == 0) | (F.col("trained_upto") - F.col("own") == F.col("trained_total"))
    return both.groupBy("request_month", "feature").agg(
        F.sum("n").alias("requests"), F.max(F.greatest(F.abs(share - trained_share), F.abs(below - trained_below))).alias("distance"),
        (F.sum(F.when(outside, F.col("n")).otherwise(0)) / F.sum("n")).alias("unseen_share"))


def category_drift(requests: DataFrame, training: DataFrame, features: tuple) -> DataFrame:
    """Half the sum of the differences between the shares of all categories, for each month and feature."""
    asked = _long(requests, features, "string", ("request_month",))
    asked = asked.withColumn("total", F.sum("n").over(Window.partitionBy("request_month", "feature")))
    trained = _long(training, features, "string")
    trained = trained.select("feature", "value", (F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).alias("trained_share"))
    both = asked.join(trained, ["feature", "value"], "left").withColumn("seen", F.coalesce("trained_share", F.lit(0.0)))
    # Categories that nobody asked about add their whole share, which is 1 less the shares met here.
    difference = F.sum(F.abs(F.col("n") / F.col("total") - F.col("seen")) - F.col("seen"))
    return both.groupBy("request_month", "feature").agg(
        F.sum("n").alias("requests"), ((difference + 1) / 2).alias("distance"),
        (F.sum(F.when(F.col("trained_share").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("unseen_share"))


def request_drift(accepted: DataFrame, training: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distance of each month's accepted requests from the training rows, feature by feature: 0 is alike, 1 apart."""
    utc = F.to_utc_timestamp("requested_at", F.current_timezone())
    monthly = accepted.withColumn("request_month", F.trunc(utc.cast("date"), "month"))
    return numeric_drift(monthly, training, cfg.numeric_features).unionByName(category_drift(monthly, training, cfg.categorical_features))
