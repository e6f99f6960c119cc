"""Time-based splits and their guards on the reference's fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from quintal.operators import gates, splits
from quintal import schema as S


def _model_rows(spark, dates):
    rows = []
    for i, d in enumerate(dates):
        rows.append((50.0 + 10 * i, f"0{i + 1}00", 20 + i, 5 * (i + 1), 0.01 * (i + 1), d.month if d else None,
                     200000.0 + 100000 * i, False, False, d))
    schema = ("built_area double, postal_prefix string, pattern_code long, property_age long, ideal_fraction double, "
              "transaction_month int, declared_value double, flag_low_unit_value boolean, flag_below_reference boolean, transaction_date date")
    return spark.createDataFrame(rows, schema).select(*S.MODEL_COLUMNS)


FIXTURE = [dt.date(2025, 1, 1), dt.date(2025, 10, 31), dt.date(2025, 11, 1), dt.date(2025, 11, 30), dt.date(2025, 12, 31)]


def test_temporal_split_fixture(spark):
    got = [r["split"] for r in splits.temporal_split(_model_rows(spark, FIXTURE)).orderBy("transaction_date").collect()]
    assert got == ["train", "train", "validation", "validation", "test"]


def test_temporal_split_rejects_rows_outside_the_year(spark):
    with pytest.raises(Exception):
        splits.temporal_split(_model_rows(spark, FIXTURE + [dt.date(2026, 1, 1)])).collect()


def test_split_gate_passes_on_fixture(spark):
    rep = gates.split_gate(splits.temporal_split(_model_rows(spark, FIXTURE))).collect()
    assert [r["rows"] for r in rep] == [2, 2, 1]
    assert all(r["in_range"] and r["before_next"] and r["complete"] for r in rep)


def test_expanding_folds_sizes(spark):
    dates = [dt.date(2025, m, 15) for m in range(1, 13)]
    folds = splits.expanding_folds(_model_rows(spark, dates)).collect()
    assert [(r["fold"], r["validation_month"], r["train_rows"], r["validation_rows"]) for r in folds] == [
        (1, 7, 6, 1), (2, 8, 7, 1), (3, 9, 8, 1), (4, 10, 9, 1), (5, 11, 10, 1)
    ]
