"""Processed-table refresh rebuilds only the periods that changed sheets touch."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from conftest import interim_frame, sale
from quintal import schema as S
from quintal.operators import cleaning
from quintal.plans import processed as processed_table


def _rows(spark, items):
    return interim_frame(spark, [dict(sale(transaction_date=d, declared_value=v), source_sheet=sheet, source_month=m, source_row=r)
                                 for sheet, m, r, d, v in items])


def _multiset(df):
    return Counter(tuple(r) for r in df.select(*S.PROCESSED_COLUMNS).collect())


def test_refresh_touches_only_changed_periods(spark, tmp_path):
    table = str(tmp_path / "processed")
    jan = [("JAN-2025", 1, 1, dt.date(2025, 1, 3), 500000.0), ("JAN-2025", 1, 2, dt.date(2025, 1, 9), 600000.0),
           ("MAR-2025", 3, 1, dt.date(2025, 3, 2), 700000.0)]
    processed_table.build_processed(spark, _rows(spark, jan), table)
    # A new February sheet with a late January filing, and a changed March sheet.
    new = jan[:2] + [("MAR-2025", 3, 1, dt.date(2025, 3, 2), 710000.0),
                     ("FEV-2025", 2, 1, dt.date(2025, 1, 28), 550000.0), ("FEV-2025", 2, 2, dt.date(2025, 2, 14), 650000.0)]
    interim = _rows(spark, new)
    periods = [r[0] for r in processed_table.refresh_processed(spark, interim, table).collect()]
    assert periods == [202501, 202502, 202503]
    assert _multiset(processed_table.read_processed(spark, table)) == _multiset(cleaning.processed_rows(interim))
    assert processed_table.refresh_processed(spark, interim, table).count() == 0
    # Only the April sheet is new: the other periods keep their files.
    more = new + [("ABR-2025", 4, 1, dt.date(2025, 4, 2), 800000.0)]
    assert [r[0] for r in processed_table.refresh_processed(spark, _rows(spark, more), table).collect()] == [202504]
    assert _multiset(processed_table.read_processed(spark, table)) == _multiset(cleaning.processed_rows(_rows(spark, more)))


def test_refresh_empties_a_period_whose_sheet_disappears(spark, tmp_path):
    table = str(tmp_path / "processed")
    rows = [("JAN-2025", 1, 1, dt.date(2025, 1, 3), 500000.0), ("MAR-2025", 3, 1, dt.date(2025, 3, 2), 700000.0)]
    processed_table.build_processed(spark, _rows(spark, rows), table)
    interim = _rows(spark, rows[:1])
    assert [r[0] for r in processed_table.refresh_processed(spark, interim, table).collect()] == [202503]
    assert _multiset(processed_table.read_processed(spark, table)) == _multiset(cleaning.processed_rows(interim))
