"""Workbook scan round trip: write small .xlsx files, read them back with Spark."""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from xml.sax.saxutils import escape

import pytest

from quintal import schema as S
from quintal.sources import sheets
from quintal.sources.xlsx import date_styles


# Style 1 is a built-in date format, style 2 a custom one, style 3 only looks like one.
STYLES = """<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts count="2">
<numFmt numFmtId="170" formatCode="dd/mm/yyyy"/><numFmt numFmtId="171" formatCode="0.00 &quot;days&quot;"/></numFmts>
<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>"""
MONTHS = [f"{m}-2025" for m in ("JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ")]
HEADER = list(S.OFFICIAL_HEADER)


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows, shared):
    out = ['<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, row in enumerate(rows, start=1):
        out.append(f'<row r="{r}">')
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, dt.date):
                out.append(f'<c r="{ref}" s="1"><v>{(v - dt.date(1899, 12, 30)).days}</v></c>')
            elif isinstance(v, (int, float)):
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif c % 2:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            else:
                if v not in shared:
                    shared.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def write_xlsx(path, sheets):
    """A minimal workbook with the given {name: rows}; made up for the test."""
    shared: list[str] = []
    parts = {f"xl/worksheets/sheet{i}.xml": _sheet_xml(rows, shared) for i, (_, rows) in enumerate(sheets.items(), start=1)}
    wb = ['<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>']
    rels = ['<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
    for i, name in enumerate(sheets, start=1):
        wb.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>')
    wb.append("</sheets></workbook>")
    rels.append("</Relationships>")
    sst = ['<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">']
    sst += [f"<si><t>{escape(s)}</t></si>" for s in shared]
    sst.append("</sst>")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", "".join(wb))
        zf.writestr("xl/_rels/workbook.xml.rels", "".join(rels))
        zf.writestr("xl/sharedStrings.xml", "".join(sst))
        zf.writestr("xl/styles.xml", STYLES)
        for name, xml in parts.items():
            zf.writestr(name, xml)


def delivered(spark, tmp_path, **books):
    """A table of workbooks; each is {sheet: rows}, or the bytes of a damaged one."""
    files = []
    for name, book in books.items():
        if isinstance(book, dict):
            write_xlsx(tmp_path / name, book)
            book = (tmp_path / name).read_bytes()
        files.append((name, bytearray(book)))
    return spark.createDataFrame(files, "source_file string, content binary")


def sheet_row(**values):
    """A sheet row with some of our columns filled."""
    return [values.get(name) for name in S.SHEET_COLUMNS]


def test_cells_that_do_not_fit_are_null(spark, tmp_path):
    day = dt.date(2025, 3, 7)
    rows = [
        sheet_row(cadastre_id=123.0, street=0.35, unit=" a ", postal_code="04571090", transaction_date=day, declared_value="1500.5"),
        sheet_row(cadastre_id="x", postal_code=12.5, transaction_date="2025-01-02 rubbish", declared_value="12d", completion_year="1e3"),
        sheet_row(cadastre_id="y", postal_code="12.5", transaction_date=99999999999, declared_value="NaN", completion_year=1e300),
        sheet_row(cadastre_id="z", transaction_date="2025-01-02", use_code=20.0, completion_year="2001 "),
        sheet_row(), sheet_row(transaction_date=60), sheet_row(postal_code=""),
    ]
    table = delivered(spark, tmp_path, book={m: [HEADER, *rows] if m == "JAN-2025" else [HEADER] for m in MONTHS})
    got = {r["source_row"]: r for r in sheets.workbook_filings(table, str(tmp_path / "out")).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert set(got[1].asDict()) == set(S.INTERIM_COLUMNS) and got[1]["source_month"] == 1
    assert [got[1][c] for c in ("cadastre_id", "street", "unit", "postal_code", "transaction_date", "declared_value")] == [
        "123", "0.35", " a ", 4571090, day, 1500.5]
    assert [got[2][c] for c in ("postal_code", "transaction_date", "declared_value", "completion_year")] == [None, None, None, 1000]
    assert [got[3][c] for c in ("postal_code", "transaction_date", "declared_value", "completion_year")] == [None] * 4
    assert [got[4][c] for c in ("transaction_date", "use_code", "completion_year")] == [dt.date(2025, 1, 2), 20, 2001]
    assert got[6]["transaction_date"] is None


def test_the_header_is_row_one(spark, tmp_path):
    values = sheet_row(nature="1.Compra e venda")
    year = {m: [HEADER, values] for m in MONTHS}
    late = {**year, "MAR-2025": [[None], [None], HEADER, values], "ABR-2025": [HEADER, [None], values], "MAI-2025": []}
    table = delivered(spark, tmp_path, late=late)
    # Row numbers are optional in the file format.
    with zipfile.ZipFile(tmp_path / "late") as old, zipfile.ZipFile(tmp_path / "plain", "w") as new:
        for name in old.namelist():
            new.writestr(name, re.sub(r'<row r="\d+"', "<row", old.read(name).decode()).replace("<row></row>", "<row/>"))
    plain = spark.createDataFrame([("plain", bytearray((tmp_path / "plain").read_bytes()))], table.schema)
    rows = sheets.workbook_filings(table.union(plain), str(tmp_path / "out")).collect()
    for name in ("late", "plain"):
        places = {r["source_sheet"]: r["source_row"] for r in rows if r["source_file"] == name}
        assert places == {m: 2 if m == "ABR-2025" else 1 for m in MONTHS if m not in ("MAR-2025", "MAI-2025")}


def test_workbooks_and_sheets_are_rejected_with_a_reason(spark, tmp_path):
    values = sheet_row(nature="1.Compra e venda")
    year = {m: [[*HEADER[:3], None, *HEADER[3:]], [*values[:3], "junk", *values[3:]]] for m in MONTHS}
    renamed = [h + " " if h == "Bairro" else h for h in HEADER]
    good = {**year, "NOV-2025": [renamed, values], "DEZ-2025": [[HEADER[1], HEADER[0], *HEADER[2:]], values], "NOTAS": [["Campo"], ["a"]]}
    table = delivered(spark, tmp_path, good=good, short={m: year[m] for m in MONTHS[:11]}, broken=b"no workbook")
    cut = spark.createDataFrame([("cut", bytearray((tmp_path / "good").read_bytes()[:900]))], table.schema)
    rows = sheets.workbook_filings(table.union(cut), str(tmp_path / "out")).collect()
    assert {r["source_file"] for r in rows} == {"good"} and len(rows) == 10
    rejected = {(r["source_file"], r["source_sheet"]): r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()}
    assert rejected == {
        ("good", "NOV-2025"): "missing: Bairro", ("good", "DEZ-2025"): "columns out of order", ("short", None): "monthly sheet missing",
        ("broken", None): "unreadable workbook", ("cut", None): "unreadable workbook",
    }


def test_interim_table_from_a_folder_of_workbooks(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    values = sheet_row(nature="1.Compra e venda")
    write_xlsx(source / "wb.xlsx", {m: [HEADER, values, values] for m in MONTHS})
    write_xlsx(source / "short.xlsx", {"JAN-2025": [HEADER, values]})
    out = sheets.ingest_workbooks(spark, str(source), str(tmp_path / "new"))
    assert out.count() == 24 and {(r["source_file"], r["source_month"]) for r in out.collect()} == {("wb.xlsx", k) for k in range(1, 13)}


@pytest.fixture
def mixed_cells(spark, tmp_path):
    """January and February differ in cell types; March has other columns and is never accepted."""
    day = dt.date(2025, 3, 7)
    jan = [HEADER, sheet_row(postal_code=4571090, transaction_date=day, ideal_fraction=0.35, registry_number=7, street="Rua A"),
           sheet_row(postal_code=1e22, registry_number=day)]
    feb = [HEADER, sheet_row(postal_code="04571-090", transaction_date=day, ideal_fraction=1e-7), [None] * 28]
    mar = [["Bairro ", "CEP", None, "CEP", "Extra", "Bairro"], ["b", 12, "junk", "13", day, "c"], [None, None, "junk"], [None, None, None, None, 0.5]]
    book = {**{m: [HEADER] for m in MONTHS}, "JAN-2025": jan, "FEV-2025": feb, "MAR-2025": mar}
    table = delivered(spark, tmp_path, book=book, broken=b"PK")
    return sheets.decode_workbooks(table, str(tmp_path / "cells"))


def test_column_types_and_their_drift(mixed_cells):
    types = sheets.stacked_types(sheets.column_types(sheets.monthly_cells(mixed_cells)))
    got = {r["column_name"]: tuple(r)[1:] for r in types.collect()}
    assert len(got) == 30
    assert got["CEP"] == (12, 1, 0, 2, 9, "text", True)
    assert got["Data de Transação"] == (11, 0, 2, 0, 9, "date", False)
    assert got["Matrícula do Imóvel"] == (11, 0, 0, 1, 10, "text", False)  # a number and a date in one sheet
    assert got["Fração Ideal"] == (11, 2, 0, 0, 9, "number", False)
    assert got["Extra"] == (1, 0, 0, 1, 0, "text", False)
    assert got["Bairro "] == (1, 0, 0, 1, 0, "text", False) and got["Número"] == (11, 0, 0, 0, 11, "empty", False)


def test_relaxed_stacking_turns_numbers_beside_text_into_text(mixed_cells):
    accepted, _ = sheets.accepted_sheets(mixed_cells)
    rows = sheets.stack_relaxed(mixed_cells.join(accepted, list(sheets.SHEET), "left_semi")).collect()
    day = dt.date(2025, 3, 7)
    assert {(r["source_sheet"], r["source_row"], *tuple(r)[3:]) for r in rows} == {
        ("JAN-2025", 1, "CEP", "text", None, None, "4571090"), ("JAN-2025", 2, "CEP", "text", None, None, "1" + "0" * 22),
        ("FEV-2025", 1, "CEP", "text", None, None, "04571-090"), ("JAN-2025", 1, "Nome do Logradouro", "text", None, None, "Rua A"),
        ("JAN-2025", 1, "Data de Transação", "date", None, day, None), ("FEV-2025", 1, "Data de Transação", "date", None, day, None),
        ("JAN-2025", 1, "Fração Ideal", "number", 0.35, None, None), ("FEV-2025", 1, "Fração Ideal", "number", 1e-7, None, None),
        ("JAN-2025", 1, "Matrícula do Imóvel", "text", None, None, "7"), ("JAN-2025", 2, "Matrícula do Imóvel", "text", None, None, "2025-03-07"),
    }


def test_diagonal_stacking_goes_by_name(mixed_cells):
    rows = {(r["source_sheet"], r["source_row"]): r for r in sheets.stack_diagonal(sheets.monthly_cells(mixed_cells)).collect()}
    assert set(rows) == {("JAN-2025", 1), ("JAN-2025", 2), ("FEV-2025", 1), ("MAR-2025", 1), ("MAR-2025", 3)}
    first = rows["MAR-2025", 1]
    assert (first["postal_code"], first["neighbourhood"], first["street"], first["source_month"]) == (12, "c", None, 3)
    assert (first["other_names"], first["other_values"]) == (["Bairro ", "Extra"], ["b", "2025-03-07"])
    assert rows["MAR-2025", 3]["other_values"] == [None, "0.5"]
    assert rows["JAN-2025", 1]["other_names"] == [] == rows["JAN-2025", 1]["other_values"]


def test_styles_tell_dates_from_numbers(tmp_path):
    write_xlsx(tmp_path / "book", {"JAN-2025": [HEADER]})
    with zipfile.ZipFile(tmp_path / "book") as book:
        assert date_styles(book) == {"1", "2"}
