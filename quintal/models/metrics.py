"""Regression metrics as one groupable aggregation, and a reference predictor.

R² uses the population variance of the label; for a constant label it is 1 when
every error is 0 and 0 otherwise (MLlib's evaluator would give NaN or -inf).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.functions.numeric import ieee_divide
from quintal.functions.quantiles import medians
from quintal.functions.frames import attach_row


def regression_metrics(scored: DataFrame, label: str = "declared_value", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    e = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("__mse"),
        F.var_pop(F.col(label)).alias("__var"),
        F.max(F.abs(e)).alias("__maxabs"),
    )
    r2 = (
        F.when(F.col("__var") == 0, F.when(F.col("__maxabs") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("__mse") / F.col("__var"))
    )
    return agg.select(*by, F.col("rows").cast("long"), "mae", F.sqrt("__mse").alias("rmse"), r2.alias("r2"))


def unit_value_predictor(train: DataFrame, rows: DataFrame, key: str = "postal_prefix") -> DataFrame:
    """Deterministic predictor: area x the training median unit value of the prefix,
    or of all training rows when the prefix has none.  Prefixes are a bounded
    domain, so the per-prefix medians are broadcast."""
    unit = ieee_divide(F.col("declared_value"), F.col("built_area"))
    t = train.select(key, unit.alias("__unit"))
    per = medians(t, "__unit", by=[key]).select(F.col(key).alias("__k"), F.col("median").alias("__pm"))
    overall = medians(t, "__unit").select(F.col("median").alias("__gm"))
    out = rows.join(F.broadcast(per), rows[key].eqNullSafe(per["__k"]), "left")
    out = attach_row(out, overall)
    return out.withColumn("prediction", F.col("built_area") * F.coalesce(F.col("__pm"), F.col("__gm"))).drop("__k", "__pm", "__gm")
