"""Small DataFrame combinators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ONE = "__one"


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast on a constant key: each row meets exactly one
    partner, so the output has as many rows as ``df``.
    """
    return (
        df.withColumn(_ONE, F.lit(1))
        .join(F.broadcast(one_row.withColumn(_ONE, F.lit(1))), on=_ONE, how="left")
        .drop(_ONE)
    )


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Side by side combination of one-row aggregates."""
    return reduce(attach_row, frames)


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
