"""The forest against brute force and known functions, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from quintal.models.features import RareCategoryIndexer
from quintal.models.forest import DeepForest, grow_tree, tree_values


def _squared_error(*sides):
    return sum(((s - s.mean()) ** 2).sum() for s in sides)


def test_first_split_is_the_best_of_all_splits():
    rng = np.random.default_rng(3)
    for _ in range(20):
        kind, x = rng.integers(0, 4, 60).astype(float), rng.integers(0, 15, 60).astype(float)
        y = rng.normal(size=60) + 2 * (kind == 1) + (x > 9)
        sides = [kind == k for k in range(3)] + [x >= v for v in np.unique(x)]
        errors = [_squared_error(y[s], y[~s]) for s in sides if min(s.sum(), (~s).sum()) >= 2]
        column, value, _ = grow_tree(np.stack([kind, x]), y, [3.0], 2)
        right = kind == value[0] if column[0] == 0 else x >= value[0]
        assert _squared_error(y[right], y[~right]) == pytest.approx(min(errors))


def test_trees_grow_until_leaves_are_pure_or_too_small():
    x = np.arange(4096.0)
    y = 1.5 ** (x // 64)  # growing steps are split off one by one, so the tree is deep
    tree = grow_tree(x[None], y, [], 2)
    assert tree_values(x[None], 0, *tree) == pytest.approx(y)
    few = grow_tree(np.array([[1.0, 2.0, 3.0]]), np.array([1.0, 2.0, 9.0]), [], 2)
    assert few[0].tolist() == [-1] and few[1].tolist() == pytest.approx([4.0])


def _pipeline(**settings):
    indexer = RareCategoryIndexer(inputCols=["kind"], outputCols=["kind_index"], minCount=2)
    return Pipeline(stages=[indexer, DeepForest(inputCols=["kind_index"], numericCols=["x"], **settings)])


def _predicted(model, df):
    return [r["prediction"] for r in model.transform(df).orderBy("id").collect()]


def test_shards_share_the_trees_and_a_stored_forest_predicts_the_same(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, "ab"[i % 2], float(x), float(3 * x + i % 2)) for i, x in enumerate(rng.uniform(0, 10, 2000))]
    df = spark.createDataFrame(rows, "id int, kind string, x double, label double").repartition(3)
    model = _pipeline(trees=60, rowsPerShard=500).fit(df)
    sizes = [r["rows"] for r in model.stages[-1].parts().collect()]
    assert len(sizes) == 60 and all(abs(n - 500) < 6 for n in sizes)
    got = _predicted(model, df)
    assert np.abs(np.array(got) - [r[3] for r in rows]).mean() < 0.2
    model.write().save(str(tmp_path / "forest"))
    assert _predicted(PipelineModel.load(str(tmp_path / "forest")), df) == pytest.approx(got)
    assert _predicted(_pipeline(trees=60, rowsPerShard=500).fit(df), df) == pytest.approx(got)


def test_missing_and_unseen_values(spark):
    rows = [(i, "ab"[i % 2], None if i % 4 == 0 else float(i), float(i % 4 == 0)) for i in range(80)]
    df = spark.createDataFrame(rows, "id int, kind string, x double, label double")
    model = _pipeline(trees=20).fit(df)
    odd = spark.createDataFrame([(0, "a", None), (1, "a", float("nan")), (2, "z", 7.0), (3, None, 7.0)],
                                "id int, kind string, x double")
    missing, nan, unseen, null = _predicted(model, odd)
    assert missing == nan > 0.8 and unseen == null < 0.3
    empty = _pipeline(trees=20).fit(df.where("id < 0"))
    assert [p is None or np.isnan(p) for p in _predicted(empty, odd)] == [True] * 4


def test_a_tree_sorts_each_column_once_however_deep_it_grows(monkeypatch):
    rng = np.random.default_rng(3)
    columns, sorts, sort = np.stack([rng.integers(0, 5, 500).astype(float), rng.random(500)]), [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *given, **named: sorts.append(1) or sort(*given, **named))
    column, _, _ = grow_tree(columns, rng.random(500), [4.0], 2)
    assert (column >= 0).sum() > 50 and len(sorts) == 2
