"""Permutation keeps multisets; plans push filters and stay on the JVM."""

from __future__ import annotations


from conftest import interim_frame, sale
from quintal.plans import jobs
from quintal.plans import processed as processed_table
from quintal.sources.tables import date_range
from quintal.config import DEFAULT_CONFIG as CFG


def test_date_range_reaches_parquet_and_partitions(spark, tmp_path):
    import datetime as dt

    base = str(tmp_path / "processed")
    rows = interim_frame(spark, [sale(transaction_date=dt.date(2025, m, 3)) for m in range(1, 13)])
    processed_table.build_processed(spark, rows, base, CFG)
    table = spark.read.parquet(base + "/rows")
    scan = date_range(table, dt.date(2025, 1, 1), dt.date(2025, 12, 1), partition_column="transaction_period")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "transaction_date" in plan
    assert "PartitionFilters" in plan and "transaction_period" in plan
    assert scan.count() == 11


def test_core_jobs_use_no_python_workers(spark, sf001):
    for name in ("monthly_trend", "numeric_summary", "quantile_profile", "cardinality", "extreme_rows", "temporal_split"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
