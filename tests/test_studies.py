"""Price studies, comparable sales and request comparisons with results worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import interim_frame, sale

from quintal.models import drift
from quintal.operators import cleaning, comparables, filings, price_studies


def valid(spark, rows):
    return cleaning.valid_records(cleaning.processed_rows(interim_frame(spark, [sale(**r) for r in rows])))


def sold(cadastre, month, price):
    return dict(cadastre_id=cadastre, transaction_date=dt.date(2025, month, 5), declared_value=price)


def test_repeat_sales_index_balances_contradicting_pairs(spark):
    rows = [
        sold("a", 2, 100_000.0), sold("a", 3, 110_000.0),
        sold("b", 3, 200_000.0), sold("b", 5, 240_000.0),
        sold("c", 2, 100_000.0), sold("c", 5, 150_000.0),
        sold("d", 7, 300_000.0), sold("d", 8, 330_000.0),  # never linked to February
        sold("e", 1, 500_000.0), sold(None, 1, 1e5), sold(None, 2, 2e5),  # no pair
    ]
    rows += [sold("f", 2, p) for p in (50_000.0, 90_000.0, 1e9, 110_000.0)] + [sold("f", 3, 110_000.0)]  # a median of 100,000
    got = {r["transaction_month"]: (r["pairs"], r["index_value"]) for r in price_studies.repeat_sales_index(valid(spark, rows)).collect()}
    # March is linked twice by ln 1.1; its way to May (ln 1.2) and the direct one (ln 1.5) share out their difference.
    miss = math.log(1.5) - math.log(1.1) - math.log(1.2)
    march = math.log(1.1) + miss / 5
    may = math.log(1.5) - 2 * miss / 5
    assert {m: n for m, (n, _) in got.items()} == {2: 3, 3: 3, 5: 2, 7: 1, 8: 1}
    assert got[2][1] == 100 and got[7][1] is None and got[8][1] is None
    assert got[3][1] == pytest.approx(100 * math.exp(march)) and got[5][1] == pytest.approx(100 * math.exp(may))


def test_index_of_nothing_is_empty(spark):
    assert price_studies.repeat_sales_index(valid(spark, [sold("a", 2, 1e5)])).count() == 0


def test_comparable_sales_are_the_nearest_with_ties_in_order(spark):
    day = dt.date(2025, 5, 5)
    areas = [(80.0, day), (90.0, day), (70.0, day), (90.0, dt.date(2025, 6, 1)), (100.0, day), (60.0, day), (80.0, day), (300.0, day)]
    rows = [dict(built_area=a, transaction_date=d, postal_code=4571090) for a, d in areas] + [dict(built_area=80.0, pattern_code=23)]
    sales = valid(spark, rows)
    sales = sales.union(sales.where("source_row = 1"))  # delivered twice
    asked = [(1, 80.0, "0457", 22), (2, 299.0, "0457", 22), (1, 80.0, "0457", 22), (3, 80.0, "0457", 23), (4, 80.0, "9999", 22), (5, 1.0, "0457", 22)]
    requests = spark.createDataFrame([(i, dt.datetime(2026, 1, 1), *r) for i, *r in asked],
                                     "request_id long, received_at timestamp, built_area double, postal_prefix string, pattern_code long")
    got: dict = {}
    for r in comparables.comparable_sales(requests, sales).orderBy("request_id", "comparable_rank").collect():
        got.setdefault(r["request_id"], []).append((r["comparable_rank"], r["source_row"], r["area_gap"]))
    near = [(1, 1, 0.0), (2, 7, 0.0), (3, 4, 10.0), (4, 2, 10.0), (5, 3, 10.0)]
    assert got[1] == [x for x in near for _ in range(2)]  # the repeated request is answered too
    assert [row for _, row, _ in got[2]] == [8, 5, 4, 2, 1] and got[3] == [(1, 9, 0.0)] and 4 not in got
    assert [row for _, row, _ in got[5]] == [6, 3, 1, 7, 4]


def test_repeated_filings_tell_delivery_from_entry(spark):
    same = sale(cadastre_id="x", landmark=None)
    rows = interim_frame(spark, [same, dict(same, source_row=1), same, sale(cadastre_id="x "), sale(cadastre_id="y", nature="other"),
                                 dict(sale(cadastre_id="y", nature="other"), source_sheet="ABR-2025")])
    got = sorted(map(tuple, filings.duplicate_filings(rows).collect()))
    assert got == [("wb.xlsx", "ABR-2025", 6, 2, 2, False), ("wb.xlsx", "JAN-2025", 1, 3, 2, True)]


def test_only_filings_with_a_copy_move_unless_copies_abound(spark, monkeypatch):
    rows = interim_frame(spark, [sale(cadastre_id=str(k // 2 if k < 6 else k)) for k in range(40)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent whole
    try:
        few = filings.duplicate_filings(rows)
        few_plan, found = few._jdf.queryExecution().executedPlan().toString(), sorted(map(tuple, few.collect()))
        monkeypatch.setattr(filings, "MOST_SENT_HASHES", 2)
        many = filings.duplicate_filings(rows)
        many_plan = many._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in few_plan and "SortMergeJoin" not in few_plan and "SortMergeJoin" in many_plan
        assert [r[3] for r in found] == [2, 2, 2] and sorted(map(tuple, many.collect())) == found
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_drift_is_the_largest_gap_between_the_distributions(spark):
    columns = "requested_at timestamp, built_area double, property_age long, ideal_fraction double, postal_prefix string, pattern_code long"
    new_year = dt.datetime(2026, 1, 31, 23, 59)
    asked = [(new_year, 10.0, 5, 0.1, "a", 1), (new_year, 99.0, 5, 0.1, "c", 1)]
    trained = [(None, float(x), 5, 0.1, "a" if x % 20 else "b", 1) for x in (10, 20, 30, 40)]
    got = {r["feature"]: tuple(r) for r in drift.request_drift(spark.createDataFrame(asked, columns), spark.createDataFrame(trained, columns)).collect()}
    month = dt.date(2026, 1, 1)
    assert got["built_area"] == (month, "built_area", 2, 0.5, 0.5)  # at 40 all training rows lie below, but half the requests
    assert got["property_age"] == (month, "property_age", 2, 0.0, 0.0)
    assert got["postal_prefix"] == (month, "postal_prefix", 2, 0.5, 0.5)
    assert got["pattern_code"] == (month, "pattern_code", 2, 0.0, 0.0)
