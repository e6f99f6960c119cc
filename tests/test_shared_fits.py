"""How many fits model selection asks for, and how rows are dealt for scoring."""

from __future__ import annotations

import pytest

from quintal.models import selection, training


class Asked(Exception):
    """Stops a selection job where it would start to fit."""


@pytest.fixture
def fits_of(spark, monkeypatch):
    rows = spark.createDataFrame([], "split string, transaction_date date, declared_value double")

    def stop(jobs, workers=None):
        raise Asked(len(jobs))

    def fits(job) -> int:
        monkeypatch.setattr(training, "fit_many", stop)
        with pytest.raises(Asked) as asked:
            job(rows)
        return asked.value.args[0]

    return fits


def test_backtest_fits_once_for_both_tree_counts(fits_of):
    assert fits_of(selection.backtest) == 10


def test_grid_fits_once_for_both_tree_counts(fits_of):
    assert fits_of(selection.grid_search) == 6


def test_rows_to_score_are_dealt_evenly(spark):
    parts = training.spread(spark.range(100).coalesce(1), 30).rdd.glom().map(len).collect()
    assert len(parts) == 4 and max(parts) - min(parts) <= 1
