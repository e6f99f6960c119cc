"""Filings looked at across sheets: repeated ones, one record per property, usable neighbourhoods."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quintal import schema as S
from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.operators.cleaning import in_analysis

# So many row hashes take some 150 MB in each executor.
MOST_SENT_HASHES = 3_000_000
BUILDING_WORDS = "TORRE|BLOCO|EDIFICIO|APTO|APART|COND"


def duplicate_filings(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Filings that occur more than once, told apart into repeated deliveries and repeated entries.

    Rows are one filing when all 28 sheet columns are equal, null equalling null.  Row hashes find the
    few rows that can have a copy, so only those are grouped by their whole contents.  Those hashes are
    sent to the rows, which stay where they are; only where copies abound do whole rows move to be matched.
    """
    sheet = list(S.SHEET_COLUMNS)
    hashed = interim.withColumn("__hash", F.xxhash64(*sheet))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash").localCheckpoint()
    repeated = F.broadcast(repeated) if repeated.count() <= MOST_SENT_HASHES else repeated.hint("merge")
    copies = hashed.join(repeated, "__hash", "left_semi").groupBy(*sheet, *S.ROW_IDENTITY).agg(F.count(F.lit(1)).alias("deliveries"))
    filings = copies.groupBy(*sheet).agg(
        F.min(F.struct(*S.ROW_IDENTITY)).alias("first"), F.sum("deliveries").alias("rows"), F.count(F.lit(1)).alias("sheet_rows"))
    return in_analysis(filings.where("rows > 1"), cfg).select(
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in S.ROW_IDENTITY], "rows", "sheet_rows", "in_analysis")


def property_register(interim: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record per property: the newest usable value of each feature, and how many features have several.

    The newest filing has the latest date; ties go to the greatest source.
    """
    usable = {
        "postal_code": F.col("postal_code").between(1, 99_999_999),
        "built_area": F.col("built_area").between(*cfg.request_area_range),
        "pattern_code": F.col("pattern_code").isNotNull(),
        "completion_year": F.col("completion_year").between(cfg.request_first_year, cfg.study_year),
        "ideal_fraction": F.col("ideal_fraction").between(*cfg.request_fraction_range),
    }
    age = F.struct(F.col("transaction_date").isNotNull(), "transaction_date", *S.ROW_IDENTITY)
    newest, several = [], F.lit(0)
    for name, good in usable.items():
        value = F.when(good, F.col(name))
        newest.append(F.max_by(value, F.when(good, age)).alias(name))
        several = several + F.coalesce(F.min(value) < F.max(value), F.lit(False)).cast("int")
    # Copies of a sheet row are equal, so they only matter for the number of filings.
    rows = interim.where("cadastre_id is not null").select("cadastre_id", "transaction_date", *S.ROW_IDENTITY, *usable).distinct()
    return rows.groupBy("cadastre_id").agg(
        F.count(F.lit(1)).alias("filings"), F.max("transaction_date").alias("last_transaction_date"), *newest,
        several.alias("conflicts")).select(
        "cadastre_id", "filings", "last_transaction_date", *usable, "conflicts")


@F.pandas_udf(T.StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Upper case without accents, with single spaces between the words."""

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = unicodedata.normalize("NFD", name.upper())
        return re.sub(r"\s+", " ", "".join(c for c in letters if not unicodedata.combining(c))).strip()

    return names.map(plain)


def neighbourhood_fill(interim: DataFrame) -> DataFrame:
    """A usable neighbourhood for every filing: its own, or the most frequent one of its postal code."""
    spellings = interim.select("neighbourhood").where("neighbourhood is not null").distinct().withColumn("plain", plain_form("neighbourhood"))
    usable = spellings.where((F.col("plain") != "") & ~F.col("plain").rlike(BUILDING_WORDS))
    rows = interim.select(*S.ROW_IDENTITY, "postal_code", "neighbourhood").join(usable, "neighbourhood", "left")
    frequent = rows.where("plain is not null and postal_code != 0").groupBy("postal_code", "plain").agg(F.count(F.lit(1)).alias("n"))
    # Most rows first, then the smallest name: the minimum of (-n, name).
    common = frequent.groupBy("postal_code").agg(F.min(F.struct((-F.col("n")).alias("n"), "plain"))["plain"].alias("common"))
    return rows.join(common, "postal_code", "left").select(
        *S.ROW_IDENTITY, F.coalesce("plain", "common").alias("neighbourhood_clean"),
        F.when(F.col("plain").isNotNull(), "own").when(F.col("common").isNotNull(), "postal_code").otherwise("none").alias("origin"))
