"""Filings read straight from delivered .xlsx workbooks, and stackings of their sheets.

One task decodes a workbook, since its sheets share one list of strings.  The cells are written
once, as (file, sheet, row number, cells with their kind), and every job reads them from there.

Three ways to stack the monthly sheets:

* ``workbook_filings``: accepted sheets only, with the declared types;
* ``stack_diagonal``: all sheets by column name, further columns kept beside the official ones;
* ``stack_relaxed``: accepted sheets with the types they were delivered in, one row per cell.
"""

from __future__ import annotations

import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quintal import schema as S
from quintal.config import DEFAULT_CONFIG, StudyConfig
from quintal.functions.labels import sheet_names
from quintal.sources.tables import write_table
from quintal.sources.workbooks import rejection_reason, sheet_conformance
from quintal.sources.xlsx import decode_workbook

SHEET = ("source_file", "source_sheet")
CELLS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_sheet", T.StringType()),
    T.StructField("sheet_position", T.IntegerType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())]))),
])
_BATCH_ROWS = 20_000
_DAMAGES = (zipfile.BadZipFile, zlib.error, ParseError, KeyError, ValueError, IndexError, OverflowError)


def _decoded(name: str, content: bytes) -> Iterator[tuple]:
    """Rows of a workbook; a row without a sheet name tells that it can't be read to its end."""
    try:
        yield from decode_workbook(name, content)
    except _DAMAGES:
        yield name, None, None, None, None


def decode_workbooks(workbooks: DataFrame, folder: str) -> DataFrame:
    """Write the cells of all ``workbooks`` (source_file, content) to the new folder ``folder`` and return them."""
    schema = to_arrow_schema(CELLS)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, content in zip(*files.columns):
                rows = []
                for row in _decoded(name.as_py(), content.as_py()):
                    rows.append(row)
                    if len(rows) == _BATCH_ROWS:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    files = workbooks.select("source_file", "content")
    path = posixpath.join(folder, "cells")
    write_table(files.repartition(max(1, files.count())).mapInArrow(decode, CELLS), path)
    return workbooks.sparkSession.read.schema(CELLS).parquet(path)


def _unreadable(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("source_sheet").isNull()).select("source_file").distinct()


def monthly_cells(cells: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cells of the monthly sheets of all readable workbooks."""
    return cells.where(F.col("source_sheet").isin(sheet_names(cfg.study_year))).join(_unreadable(cells), "source_file", "left_anti")


def sheet_headers(cells: DataFrame) -> DataFrame:
    """Row 1 of each sheet as its header; blank names become __UNNAMED__n."""
    named = F.transform("cells", lambda c, i: F.when(
        F.trim(c["value"]) != "", c["value"]).otherwise(F.concat(F.lit(S.UNNAMED_PREFIX), i.cast("string"))))
    return cells.where("row_number = 1").select(*SHEET, "sheet_position", named.alias("header"))


def accepted_sheets(cells: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(accepted sheets, rejected ones with their reason).

    A workbook that can't be read or lacks a monthly sheet is rejected whole, with a null sheet; a
    sheet with a wrong header alone.
    """
    conf = sheet_conformance(sheet_headers(cells.where(F.col("source_sheet").isNotNull())), cfg)
    unreadable = _unreadable(cells).withColumn("reason", F.lit("unreadable workbook"))
    months = conf.groupBy("source_file").agg(F.count_if("is_monthly").alias("months"))
    lacking = months.where(F.col("months") < len(sheet_names(cfg.study_year))).join(unreadable, "source_file", "left_anti").select(
        "source_file", F.lit("monthly sheet missing").alias("reason"))
    whole = unreadable.unionByName(lacking)
    single = rejection_reason(conf.where("is_monthly")).join(whole, "source_file", "left_anti")
    rejected = whole.withColumn("source_sheet", F.lit(None).cast("string")).unionByName(single.select("source_file", "source_sheet", "reason"))
    return conf.where("accepted").join(whole, "source_file", "left_anti").select(*SHEET), rejected


# -- cell values ------------------------------------------------------------------------

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Day zero of the workbooks' day numbers, and the days from 1900-03-01 to 9999-12-31.
_DAY_ZERO = "1899-12-30"
_DAYS = (61, 2_958_465)


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _day(number: Column) -> Column:
    """The date of a day number; times of day are dropped, numbers outside the calendar give null."""
    day = F.floor(number)
    return F.when(day.between(*_DAYS), F.date_add(F.lit(_DAY_ZERO).cast("date"), day.try_cast("int")))


def _typed(cell: Column, data_type: T.DataType) -> Column:
    """A cell in a declared type, null where it doesn't fit; a date may be a day number or an ISO text."""
    text = cell["value"]
    if isinstance(data_type, T.DateType):
        iso = F.when(text.rlike(r"^\d{4}-\d\d-\d\d( 00:00:00)?$"), F.substring(text, 1, 10).try_cast("date"))
        return F.when(cell["kind"] == "text", iso).otherwise(_day(_number(text)))
    if isinstance(data_type, T.LongType):
        number = _number(text)
        return F.coalesce(F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast("long")), F.when(number == F.rint(number), number.try_cast("long")))
    return _number(text) if isinstance(data_type, T.DoubleType) else text


def _as_text(cell: Column) -> Column:
    return F.when(cell["kind"] == "date", F.date_format(_day(_number(cell["value"])), "yyyy-MM-dd")).otherwise(cell["value"])


# -- stacking -----------------------------------------------------------------------------

def _named_columns(cells: DataFrame) -> DataFrame:
    """(sheet, name, 0-based position) of all header names but blank ones."""
    return sheet_headers(cells).select(*SHEET, F.posexplode("header").alias("position", "column_name")).where(
        ~F.col("column_name").startswith(S.UNNAMED_PREFIX))


def stack_diagonal(cells: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of monthly sheets by column name: lineage, the official columns typed, and the other ones as text.

    ``other_names`` lists a sheet's further names in header order, ``other_values`` their cells.  The
    first of several columns with one name counts; rows without any filled named cell are left out.
    """
    names = F.filter(F.array_distinct("header"), lambda name: ~name.startswith(S.UNNAMED_PREFIX))
    official = F.array(*[F.lit(name) for name in S.OFFICIAL_HEADER])
    headers = sheet_headers(cells).select(
        *SHEET, F.transform(official, lambda name: F.array_position("header", name)).alias("__official"),
        F.filter(names, lambda name: ~F.array_contains(official, name)).alias("other_names"), "header").withColumn(
        "__others", F.transform("other_names", lambda name: F.array_position("header", name))).drop("header")

    def cell(position: Column) -> Column:
        return F.when(position > 0, F.try_element_at("cells", position.cast("int")))

    rows = cells.where("row_number > 1").join(headers, list(SHEET)).where(
        F.exists(F.concat("__official", "__others"), lambda position: cell(position).isNotNull()))
    month = F.array_position(F.array(*[F.lit(name) for name in sheet_names(cfg.study_year)]), F.col("source_sheet"))
    typed = [_typed(cell(F.col("__official")[k]), data_type).alias(ours) for k, (_, ours, data_type) in enumerate(S.OFFICIAL_COLUMNS)]
    return rows.select(
        *SHEET, month.cast("tinyint").alias("source_month"), (F.col("row_number") - 1).alias("source_row"), *typed, "other_names",
        F.transform("__others", lambda position: _as_text(cell(position))).alias("other_values"))


def workbook_filings(workbooks: DataFrame, folder: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed filings of all accepted monthly sheets of ``workbooks`` (source_file, content).

    ``folder`` must be new: it receives the decoded cells and the table ``rejected`` with a reason for each refusal.
    """
    cells = decode_workbooks(workbooks, folder)
    accepted, rejected = accepted_sheets(cells, cfg)
    write_table(rejected, posixpath.join(folder, "rejected"))
    return stack_diagonal(cells.join(accepted, list(SHEET), "left_semi"), cfg).select(*S.INTERIM_COLUMNS)


def ingest_workbooks(spark: SparkSession, delivery: str, folder: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the interim table from the .xlsx files in the folder ``delivery``.

    ``folder`` must be new: it receives the table ``interim`` and, as ``workbook_filings`` describes, ``rejected``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(delivery)
    rows = workbook_filings(files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content"), folder, cfg)
    write_table(rows, posixpath.join(folder, "interim"), partition_by=("source_month",))
    return spark.read.schema(S.INTERIM_SCHEMA).parquet(posixpath.join(folder, "interim")).select(*S.INTERIM_COLUMNS)


def column_types(cells: DataFrame) -> DataFrame:
    """(sheet, column_name, type) of all named columns.

    A column whose filled cells are all numbers or all dates has that type; with none it is
    ``empty``, otherwise ``text``.  Columns with one name in a sheet count as one.
    """
    kinds = cells.where("row_number > 1").select(*SHEET, F.posexplode("cells").alias("position", "cell")).where(
        F.col("cell").isNotNull()).groupBy(*SHEET, "position").agg(F.collect_set("cell.kind").alias("kinds"))
    return _named_columns(cells).join(kinds, [*SHEET, "position"], "left").groupBy(*SHEET, "column_name").agg(
        F.array_distinct(F.flatten(F.collect_list("kinds"))).alias("kinds")).select(
        *SHEET, "column_name", _common_type("kinds").alias("type"))


def _common_type(types: str) -> Column:
    return F.when(F.size(types) == 0, "empty").when(F.size(types) == 1, F.col(types)[0]).otherwise("text")


def stacked_types(types: DataFrame) -> DataFrame:
    """For each column name: its sheets by type, the type that stacking gives, and whether its filled sheets differ."""
    filled = F.collect_set(F.when(F.col("type") != "empty", F.col("type")))
    counts = [F.count_if(F.col("type") == kind).alias(f"{kind}_sheets") for kind in ("number", "date", "text", "empty")]
    return types.groupBy("column_name").agg(F.count(F.lit(1)).alias("sheets"), *counts, filled.alias("types")).select(
        "column_name", "sheets", "number_sheets", "date_sheets", "text_sheets", "empty_sheets",
        _common_type("types").alias("stacked_type"), (F.size("types") > 1).alias("drifts"))


def stack_relaxed(cells: DataFrame) -> DataFrame:
    """One row per filled official cell, in the one type that its column has over all these sheets.

    A column that is numeric in one sheet and text in another becomes text: dates as YYYY-MM-DD,
    other numbers as plain decimals.
    """
    types = stacked_types(column_types(cells)).select("column_name", "stacked_type")
    columns = _named_columns(cells).where(F.col("column_name").isin(list(S.OFFICIAL_HEADER)))
    # At most 28 column types.
    columns = columns.join(F.broadcast(types), "column_name").groupBy(*SHEET).agg(
        F.map_from_entries(F.collect_list(F.struct("position", F.struct("column_name", "stacked_type")))).alias("columns"))
    filled = cells.where("row_number > 1").join(columns, list(SHEET)).select(
        *SHEET, (F.col("row_number") - 1).alias("source_row"), "columns", F.posexplode("cells").alias("position", "cell")).select(
        "*", F.try_element_at("columns", F.col("position")).alias("column")).where("cell is not null and column is not null")
    number, kind = _number(F.col("cell.value")), F.col("column.stacked_type")
    return filled.select(
        *SHEET, "source_row", "column.column_name", "column.stacked_type", F.when(kind == "number", number).alias("number_value"),
        F.when(kind == "date", _day(number)).alias("date_value"), F.when(kind == "text", _as_text(F.col("cell"))).alias("text_value"))
