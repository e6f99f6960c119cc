"""Median price per square metre by place and month, against plain Python."""

import math
from collections import defaultdict
from statistics import median

from quintal.plans import jobs


def test_equals_plain_medians(spark, sf001):
    prices, rows = defaultdict(list), defaultdict(int)
    for r in jobs.valid_records(spark, sf001).select("postal_prefix", "transaction_month", "value_per_m2").collect():
        if r[0] is not None:
            rows[r[0], r[1]] += 1
            if r[2] is not None and not math.isnan(r[2]):
                prices[r[0], r[1]].append(r[2])
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.price_by_location_month(spark, sf001).collect()}
    assert {k: n for k, (n, _) in got.items()} == rows
    for key, (_, value) in got.items():
        want = median(prices[key]) if prices[key] else None
        assert value == want or math.isclose(value, want, rel_tol=1e-12)
