"""Boosted trees against values worked out by hand, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline

from quintal.config import GradientBoostingSettings
from quintal.models import boosting
from quintal.models.boosting import BoostedTrees, Slots, ensemble_values, fit_ensemble
from quintal.models.features import RareCategoryIndexer

ONE_STUMP = GradientBoostingSettings(max_depth=1, learning_rate=0.5, n_trees=1, row_sampling=1.0, feature_sampling=1.0,
                                     l2_leaf_penalty=1.0)


def _fit(df, settings, rows_per_shard=1000):
    indexer = RareCategoryIndexer(inputCols=["kind"], outputCols=["kind_index"], minCount=2)
    trees = BoostedTrees(inputCols=["kind_index"], numericCols=["x"], settings=settings, rowsPerShard=rows_per_shard)
    return Pipeline(stages=[indexer, trees]).fit(df)


def _predicted(model, df):
    return [r["prediction"] for r in model.transform(df).orderBy("id").collect()]


def _one_stump(kinds, x, label):
    """A function that scores rows with one stump fitted on these rows in one shard; kinds a, b and c have indices 0 to 2."""
    slots = Slots([4], [[k + 0.5 for k in range(7)]])
    columns = [np.array([float("abc".find(k) % 4) for k in kinds]), np.array(x, float)]
    fitted = fit_ensemble(slots.of(columns), np.array(label, float), slots, trees=1, depth=1, rate=0.5, row_sampling=1.0,
                          feature_sampling=1.0, penalty=1.0, seed=1)
    return lambda rows: ensemble_values(slots.of([np.array([float("abc".find(k) % 4) for k, _ in rows]), np.array([v for _, v in rows], float)]),
                                        slots, *fitted).tolist()


def test_one_stump_on_a_number_has_penalised_leaves():
    stump = _one_stump("a" * 8, range(8), [0.0] * 4 + [8.0] * 4)
    # Mean 4, residuals -4 and +4, four rows a leaf: 4 -+ 0.5 * 16 / (4 + 1).
    assert stump([("a", k) for k in range(8)]) == pytest.approx([2.4] * 4 + [5.6] * 4)


def test_one_stump_takes_a_single_category_apart():
    stump = _one_stump("abc" * 4, [1.0] * 12, [0.0, 9.0, 0.0] * 4)
    own, other = 3 + 0.5 * 24 / 5, 3 - 0.5 * 24 / 9
    assert stump([("a", 1), ("b", 1), ("c", 1), ("z", float("nan"))]) == pytest.approx([other, own, other, other])


def test_small_tables_are_fitted_on_several_shards_too(spark):
    df = spark.createDataFrame([(i, "a", float(i), 5.0) for i in range(40)], "id int, kind string, x double, label double")
    model = _fit(df, ONE_STUMP)
    sizes = [r["rows"] for r in model.stages[-1].parts().collect()]
    assert len(sizes) == 4 and sum(sizes) == 40 and max(sizes) < 15
    assert _predicted(model, df) == pytest.approx([5.0] * 40)


def test_every_row_trains_exactly_one_shard(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "ab"[i % 2], float(x), float(3 * x + i % 2)) for i, x in enumerate(rng.uniform(0, 10, 900))]
    df = spark.createDataFrame(rows, "id int, kind string, x double, label double").repartition(3)
    settings = GradientBoostingSettings(max_depth=3, learning_rate=0.2, n_trees=40)
    model = _fit(df, settings, rows_per_shard=200)
    sizes = [r["rows"] for r in model.stages[-1].parts().collect()]
    assert len(sizes) == 5 and sum(sizes) == 900 and max(sizes) < 250
    error = np.abs(np.array(_predicted(model, df)) - [r[3] for r in rows]).mean()
    assert error < 0.6


def test_no_training_rows_predict_nothing(spark):
    df = spark.createDataFrame([(1, "a", 1.0, 1.0)], "id int, kind string, x double, label double")
    assert [p is None or np.isnan(p) for p in _predicted(_fit(df.where("id > 1"), ONE_STUMP), df)] == [True]


def test_differences_give_the_same_histograms_as_counting(monkeypatch):
    rng = np.random.default_rng(4)
    rows, residual, node = np.stack([rng.integers(0, 5, 3000), rng.integers(5, 12, 3000)]), rng.normal(size=3000), rng.integers(0, 4, 3000)
    starts = np.array([0, 5, 12])
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 700)
    parents = boosting._histograms(rows, residual, node // 2, 2, starts)
    got = boosting._child_histograms(parents, rows, residual, node, starts)
    assert got == pytest.approx(boosting._histograms(rows, residual, node, 4, starts))


@pytest.fixture
def made_up_shard():
    rng = np.random.default_rng(6)
    slots = Slots([30, 4], [list(np.linspace(0, 1, 20)), list(np.linspace(0, 1, 40))])
    columns = [rng.integers(0, 30, 6000).astype(float), rng.integers(0, 4, 6000).astype(float), *rng.random((2, 6000))]
    label = columns[0] * columns[2] + 5 * columns[1] + 9 * (columns[3] > 0.3) + rng.normal(size=6000)

    def fit(depth: int = 6):
        return fit_ensemble(slots.of(columns), label, slots, trees=5, depth=depth, rate=0.3, row_sampling=0.8, feature_sampling=0.8,
                            penalty=1.0, seed=3)

    return fit


@pytest.mark.parametrize("depth", [1, 4, 6, 9])
def test_large_shards_get_the_trees_that_small_ones_get(made_up_shard, monkeypatch, depth):
    base, splits, leaves = made_up_shard(depth)
    monkeypatch.setattr(boosting, "FEWEST_JOINT_ROWS", 1000)
    monkeypatch.setattr(boosting, "ROWS_PER_COUNT", 1700)
    joint = made_up_shard(depth)
    assert joint[0] == base and joint[1][:, :31].tolist() == splits[:, :31].tolist()
    assert joint[2].sum(1) == pytest.approx(leaves.sum(1), rel=0.05, abs=0.5)


def test_large_shards_count_each_row_a_few_times_only(made_up_shard, monkeypatch):
    counted, count = [], np.bincount
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 1000)
    monkeypatch.setattr(boosting, "FEWEST_JOINT_ROWS", 1000, raising=False)
    monkeypatch.setattr(np, "bincount", lambda cells, *more, **named: counted.append(len(cells)) or count(cells, *more, **named))
    made_up_shard()
    assert sum(counted) / 6000 / 5 < 10


def test_many_rows_get_the_values_that_few_rows_get():
    rng = np.random.default_rng(8)
    slots = Slots([6], [list(np.linspace(0, 1, 20))])
    rows = slots.of([rng.integers(0, 6, 70_000).astype(float), rng.random(70_000)])
    usable = np.flatnonzero(slots.tables()[2])
    ensemble = 2.0, rng.choice(usable, (4, 127)).astype(np.int32), rng.normal(size=(4, 128))
    parts = [ensemble_values(rows[:, lo:lo + 10_000], slots, *ensemble) for lo in range(0, 70_000, 10_000)]
    assert ensemble_values(rows, slots, *ensemble).tolist() == np.concatenate(parts).tolist()


@pytest.mark.parametrize("depth", [1, 3, 6, 8])
def test_leaf_search_finds_the_leaves_that_a_walk_finds(depth):
    rng = np.random.default_rng(depth)
    slots = Slots([90, 4], [[0.2, 0.5], list(np.linspace(0, 1, 64)), []])
    rows = slots.of([rng.integers(0, 90, 3000).astype(float), rng.integers(0, 4, 3000).astype(float), *rng.random((3, 3000))])
    column, last, usable = slots.tables()
    splits = rng.choice(np.append(np.flatnonzero(usable), len(usable)), (5, 2**depth - 1)).astype(np.int32)  # "no split" too
    search = boosting.LeafSearch(slots.starts(), depth)
    for tree in splits:
        found = search.leaves(rows, search.codes(rows), tree, boosting._reachable_leaves(tree, column, last), column, last)
        assert found.tolist() == boosting._leaf_numbers(rows, tree, column, last).tolist()


def test_more_rows_give_larger_shards_once_there_are_six_ensembles(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], float(i), float(i)) for i in range(900)], "id int, kind string, x double, label double")
    sizes = [r["rows"] for r in _fit(df, ONE_STUMP, rows_per_shard=50).stages[-1].parts().collect()]
    assert len(sizes) == 6 and sum(sizes) == 900


def test_first_trees_of_a_long_fit_are_those_of_a_short_one(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], float(i % 17), float(i % 17 + i % 2)) for i in range(200)],
                               "id int, kind string, x double, label double").repartition(2)
    long, short = [_fit(df, GradientBoostingSettings(max_depth=3, n_trees=n)) for n in (9, 4)]
    assert _predicted(long.stages[-1].with_trees(4), short.stages[0].transform(df)) == pytest.approx(_predicted(short, df))
    assert _predicted(long, df) != pytest.approx(_predicted(short, df))
