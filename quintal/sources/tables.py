"""Reading and writing stage tables with declared schemas.

Every reader passes a schema, so types are never inferred from the files and a
column that drifts to another type fails at the scan instead of silently widening.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quintal import schema as S


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, struct: T.StructType) -> DataFrame:
    return spark.read.schema(struct).parquet(path)


def read_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Filing rows, one per row of a monthly sheet, with lineage (the interim shape)."""
    return _read(spark, table_path(folder, "transfers"), S.INTERIM_SCHEMA)


def read_sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "sheet_headers"), S.SHEET_HEADERS_SCHEMA)


def read_price_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "price_requests"), S.PRICE_REQUESTS_SCHEMA)


def read_pattern_types(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "pattern_types"), S.PATTERN_TYPES_SCHEMA)


def read_use_types(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, table_path(folder, "use_types"), S.USE_TYPES_SCHEMA)


def parquet_scan(spark: SparkSession, path: str, struct: T.StructType | None = None) -> DataFrame:
    """Read a stage table; a missing path is an error (Spark raises PATH_NOT_FOUND)."""
    reader = spark.read
    if struct is not None:
        reader = reader.schema(struct)
    return reader.parquet(path)


def date_range(df: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
               column: str = "transaction_date", partition_column: str | None = None) -> DataFrame:
    """Rows with ``start <= column < end``.  Both bounds or neither must be given.

    The range is a plain comparison so Parquet can skip row groups; with a table
    partitioned by month, the partition column is bounded too so whole folders are
    pruned.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is None:
        return df
    if start >= end:
        raise ValueError("start must be before end")
    out = df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))
    if partition_column is not None:
        first = start.year * 100 + start.month
        last_day = end - dt.timedelta(days=1)
        last = last_day.year * 100 + last_day.month
        out = out.where(F.col(partition_column).between(first, last))
    return out


def write_table(df: DataFrame, path: str, partition_by: tuple = (), mode: str = "overwrite") -> None:
    """Write a stage table as zstd Parquet, replacing it (or only its partitions).

    Rows of a partitioned table are brought together first, so that a partition gets few files of
    a sound size; adaptive execution splits the partitions that are too large for one task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text stored with ``write_text``, None if there is none."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:  # nothing is stored there
        return None
    return "\n".join(r["value"] for r in rows)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
