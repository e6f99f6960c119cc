"""Recorded sales that back a price estimate: those nearest in area, in the same place and standard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintal import schema as S

_PLACE = ["postal_prefix", "pattern_code"]


def comparable_sales(requests: DataFrame, sales: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` sales nearest in built area to each request (request_id, received_at, built_area, place).

    A place is a postal prefix with a construction standard.  Ties go to later sales, then to the
    smaller source.  No request meets all sales of its place: sales of one area are cut to their
    first few, the distinct areas of a place are numbered in order, and a request reads only the
    numbers next to its own.  Rows of a frequent place are spread by area; what one task numbers is
    one row per distinct area.
    """
    first = [F.desc("transaction_date"), *S.ROW_IDENTITY]
    distinct = sales.where("built_area is not null and not isnan(built_area)").dropDuplicates(list(S.ROW_IDENTITY))
    same_area = Window.partitionBy(*_PLACE, "built_area").orderBy(*first)
    details = F.struct(*S.ROW_IDENTITY, "transaction_date", "built_area", "declared_value", "value_per_m2")
    areas = distinct.withColumn("__n", F.row_number().over(same_area)).where(F.col("__n") <= most).groupBy(
        *_PLACE, "built_area").agg(F.collect_list(details).alias("sales"))
    asked = requests.select(*_PLACE, "built_area").distinct().withColumn("sales", F.lit(None).cast(areas.schema["sales"].dataType))
    # For a sold area its own number, for an area asked about the number of sold areas up to it.
    numbered = areas.unionByName(asked).withColumn("number", F.count("sales").over(Window.partitionBy(*_PLACE).orderBy("built_area")))
    near = numbered.where("sales is null").select(
        *_PLACE, F.col("built_area").alias("asked_area"), F.explode(F.sequence(F.col("number") - most + 1, F.col("number") + most)).alias("number"))
    found = near.join(numbered.where("sales is not null").select(*_PLACE, "number", "sales"), [*_PLACE, "number"]).select(
        *_PLACE, "asked_area", F.explode("sales").alias("sale"))
    found = found.select(*_PLACE, "asked_area", F.abs(F.col("sale.built_area") - F.col("asked_area")).alias("area_gap"), "sale.*")
    nearest = Window.partitionBy(*_PLACE, "asked_area").orderBy("area_gap", *first)
    found = found.withColumn("comparable_rank", F.row_number().over(nearest)).where(F.col("comparable_rank") <= most)
    keys = requests.select("request_id", "received_at", *_PLACE, F.col("built_area").alias("asked_area"))
    return keys.join(found, [*_PLACE, "asked_area"]).select(
        "request_id", "received_at", "comparable_rank", "area_gap", *S.ROW_IDENTITY, "transaction_date", "built_area",
        "declared_value", "value_per_m2")
