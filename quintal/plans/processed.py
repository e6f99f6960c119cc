"""Building and refreshing the processed table.

The processed table is written partitioned by transaction period (``yyyymm``),
so date-range reads prune folders.  Next to it, a small table fingerprints every
source sheet it was built from (row count and an order-free row hash); a refresh
compares the new interim rows with those fingerprints and rebuilds only the
periods that new, changed or removed sheets touch.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal import schema as S
from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.operators import cleaning, gates
from quintal.sources.tables import read_text, write_table, write_text

PERIOD = "transaction_period"


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn(PERIOD, (F.year("transaction_date") * 100 + F.month("transaction_date")).cast("int"))


def current_processed(spark: SparkSession, source: str, interim: DataFrame, folder: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored processed table of the filings in ``source``, built first when those files are new or changed.

    Each build goes to a folder of its own under ``folder``, so frames over an earlier one stay readable.
    The table keeps its period column, by which date ranges leave whole folders out.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    stamp = files.agg(F.count(F.lit(1)).alias("files"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("hash")).first()
    pointer = posixpath.join(folder, f"current-{stamp['files']}-{stamp['hash']}")
    table = read_text(spark, pointer)
    if table is None:
        table = posixpath.join(folder, uuid.uuid4().hex)
        build_processed(spark, interim, table, cfg)
        write_text(spark, pointer, table)
    return spark.read.schema(_with_period(interim.sparkSession.createDataFrame([], S.PROCESSED_SCHEMA)).schema).parquet(_paths(table)["table"])


def sheet_fingerprints(interim: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in S.INTERIM_COLUMNS]
    return interim.groupBy("source_file", "source_sheet").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("row_hash")
    )


def _paths(table_path: str) -> dict:
    return {
        "table": posixpath.join(table_path, "rows"),
        "sheets": posixpath.join(table_path, "sheets"),
        "gate": posixpath.join(table_path, "gate_report"),
    }


def read_processed(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(_paths(table_path)["table"]).select(*S.PROCESSED_COLUMNS)


def build_processed(spark: SparkSession, interim: DataFrame, table_path: str, cfg: StudyConfig = DEFAULT_CONFIG,
                    enforce: bool = False) -> DataFrame:
    """Clean, gate (report written; a failed rule stops the write when enforcing)
    and write the processed table, replacing it.  Returns the gate report."""
    p = _paths(table_path)
    rows = cleaning.processed_rows(interim, cfg)
    report = gates.processed_gate(rows, cfg)
    write_table(report, p["gate"])
    report = spark.read.parquet(p["gate"])
    if enforce:
        gates.enforce(report)
    write_table(_with_period(rows), p["table"], partition_by=(PERIOD,))
    write_table(sheet_fingerprints(interim), p["sheets"])
    return report


def refresh_processed(spark: SparkSession, interim: DataFrame, table_path: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild only the transaction periods touched by new, changed or removed
    sheets; returns the periods that were rewritten (empty on a rerun).

    A touched period is replaced by dynamic partition overwrite; a period left
    with no rows at all is replaced by an empty file set.
    """
    p = _paths(table_path)
    old = spark.read.parquet(p["sheets"])
    new = sheet_fingerprints(interim)
    keys = ["source_file", "source_sheet"]
    changed = (
        new.alias("n").join(old.alias("o"), keys, "full_outer")
        .where(
            F.col("n.rows").isNull() | F.col("o.rows").isNull()
            | (F.col("n.rows") != F.col("o.rows")) | (F.col("n.row_hash") != F.col("o.row_hash"))
        )
        .select(*keys)
    )
    new_rows = _with_period(cleaning.processed_rows(interim, cfg))
    current = spark.read.parquet(p["table"])
    touched = (
        new_rows.join(changed, keys, "left_semi").select(PERIOD)
        .unionByName(current.join(changed, keys, "left_semi").select(PERIOD))
        .distinct()
    )
    periods = sorted(r[PERIOD] for r in touched.collect())
    if periods:
        part = new_rows.where(F.col(PERIOD).isin(periods))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(PERIOD).parquet(p["table"]))
        # A touched period with no rows left gets an empty file set in its own
        # folder (dynamic overwrite writes nothing for a period without rows).
        kept = {r[PERIOD] for r in part.select(PERIOD).distinct().collect()}
        empty = spark.createDataFrame([], cleaning.processed_rows(interim, cfg).schema)
        for period in periods:
            if period not in kept:
                empty.write.mode("overwrite").parquet(posixpath.join(p["table"], f"{PERIOD}={period}"))
        # The old fingerprints were consumed by the collect above, so the sheet
        # table can be replaced in place.
        write_table(new, p["sheets"])
    return spark.createDataFrame([(int(x),) for x in periods], "transaction_period int")
