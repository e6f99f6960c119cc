"""Published models follow their rows, and earlier results outlive later runs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from quintal.config import GradientBoostingSettings
from quintal.plans import jobs

TINY = GradientBoostingSettings(max_depth=2, n_trees=3)
SCHEMA = ("built_area double, postal_prefix string, pattern_code long, property_age long, ideal_fraction double, "
          "declared_value double, transaction_date date")


def _sales(spark, price):
    return spark.createDataFrame(
        [(40.0 + i, "0100", 21, i % 9, 0.01, price * (40.0 + i), dt.date(2025, 1 + i % 12, 2)) for i in range(40)], SCHEMA)


def test_a_result_can_be_read_after_the_job_ran_again(spark, sf001):
    first = jobs.build_processed(spark, sf001)
    second = jobs.build_processed(spark, sf001)
    assert first.count() == second.count() > 0


def test_a_refreshed_table_can_be_read_after_the_next_refresh(spark, sf001):
    first = jobs.processed_partition_refresh(spark, sf001)
    second = jobs.processed_partition_refresh(spark, sf001)
    assert first.count() == second.count() > 0


def test_date_ranges_leave_out_whole_folders_of_the_stored_table(spark, sf001):
    plan = jobs.date_range_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_period" in plan and "PushedFilters: [IsNotNull(transaction_date)" in plan
