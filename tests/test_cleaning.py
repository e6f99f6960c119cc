"""Scope, year, derived columns and flags on small made-up filings."""

from __future__ import annotations

import datetime as dt
import math

from conftest import interim_frame, sale
from quintal.operators import cleaning, gates, profiling


def _processed(spark, rows):
    return cleaning.processed_rows(interim_frame(spark, rows))


def test_zero_reference_gives_infinite_ratio_and_keeps_row(spark):
    df = _processed(spark, [sale(reference_value_prop=0.0)])
    r = df.first()
    assert math.isinf(r["value_to_reference"]) and r["value_to_reference"] > 0
    assert r["flag_below_reference"] is False
    assert cleaning.valid_records(df).count() == 1


def test_zero_over_zero_is_nan_and_negative_infinity_is_flagged(spark):
    rows = [sale(declared_value=0.0, built_area=0.0), sale(declared_value=-5.0, built_area=0.0)]
    got = {r["source_row"]: r for r in _processed(spark, rows).collect()}
    assert math.isnan(got[1]["value_per_m2"]) and got[1]["flag_low_unit_value"] is False
    assert got[2]["value_per_m2"] == float("-inf") and got[2]["flag_low_unit_value"] is True


def test_thresholds_are_strict(spark):
    rows = [sale(declared_value=8000.0, built_area=80.0, reference_value_prop=80000.0)]
    r = _processed(spark, rows).first()
    assert r["value_per_m2"] == 100.0 and r["flag_low_unit_value"] is False
    assert r["value_to_reference"] == 0.1 and r["flag_below_reference"] is False


def test_null_reference_gives_null_flag_dropped_from_valid(spark):
    df = _processed(spark, [sale(reference_value_prop=None), sale()])
    assert df.where("flag_below_reference is null").count() == 1
    assert cleaning.valid_records(df).count() == 1
    assert profiling.flag_overlap(df).first()["null_flag"] == 1


def test_postal_padding_never_cuts(spark):
    df = _processed(spark, [sale(postal_code=4303000), sale(postal_code=123456789)])
    got = sorted((r["postal_norm"], r["postal_prefix"]) for r in df.collect())
    assert got == [("04303000", "0430"), ("123456789", "1234")]
    report = {r["rule"]: r["violations"] for r in gates.processed_gate(df).collect()}
    assert report["postal_norm_length"] == 1 and report["postal_prefix_length"] == 0


def test_year_filter_keeps_only_study_year(spark):
    dates = [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1), None]
    df = cleaning.year_filter(interim_frame(spark, [sale(transaction_date=d) for d in dates]))
    assert sorted(r["transaction_date"] for r in df.collect()) == [dt.date(2025, 1, 1), dt.date(2025, 12, 31)]


def test_scope_is_exact_about_text_and_strict_about_share(spark):
    rows = [
        sale(),
        sale(nature="1.Compra e Venda"),
        sale(nature="1.Compra e venda "),
        sale(use_code=21),
        sale(transfer_pct=100.00000000001),
        sale(transfer_pct=99.9999),
        sale(nature=None),
    ]
    kept = sorted(r["source_row"] for r in cleaning.scope_filter(interim_frame(spark, rows)).collect())
    assert kept == [1, 5]


def test_valid_records_have_months_and_no_flags(spark):
    rows = [
        sale(transaction_date=dt.date(2025, 6, 3), built_area=41.0, declared_value=333000.0),
        sale(transaction_date=dt.date(2025, 9, 27), built_area=66.6, declared_value=720500.0),
        sale(transaction_date=dt.date(2025, 12, 31), built_area=97.0, declared_value=2150.0),
        sale(transaction_date=dt.date(2025, 11, 1), built_area=260.0, declared_value=1990000.0, reference_value_prop=8e10),
        sale(transaction_date=dt.date(2025, 9, 1), built_area=73.0, declared_value=510000.0),
    ]
    got = sorted((r["source_row"], r["transaction_month"]) for r in cleaning.valid_records(_processed(spark, rows)).collect())
    assert got == [(1, 6), (2, 9), (5, 9)]


def test_processed_gate_enforce_names_every_failed_rule(spark):
    import pytest

    df = _processed(spark, [sale(built_area=0.0, completion_year=2030), sale()])
    with pytest.raises(gates.GateFailure) as err:
        gates.enforce(gates.processed_gate(df))
    text = str(err.value)
    for rule in ("area_positive", "completion_not_future", "age_non_negative"):
        assert rule in text


def test_dividing_nan_by_zero_gives_nan(spark):
    from quintal.functions.numeric import ieee_divide

    df = spark.createDataFrame([(float("nan"), 0.0), (2.0, 0.0), (-2.0, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(ieee_divide(df["a"], df["b"])).collect()]
    assert got[0] != got[0] and got[1:] == [float("inf"), float("-inf")]
