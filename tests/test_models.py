"""Feature stages, baselines, metrics and fitted models on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quintal.config import GradientBoostingSettings
from quintal.models import estimators as E
from quintal.models import selection
from quintal.models.features import PopulationScaler, feature_pipeline
from quintal.models.metrics import regression_metrics


def test_rare_categories_pool_and_unseen_values(spark):
    rows = [("A", 1.0)] * 9 + [("B", 1.0)] * 10 + [("C", 1.0)] * 12
    train = spark.createDataFrame(rows, "cat string, x double")
    model = feature_pipeline(["cat"], ["x"], min_count=10).fit(train)
    test = spark.createDataFrame([("A", 2.0), ("B", 2.0), ("C", 2.0), ("Z", 2.0)], "cat string, x double")
    got = [r[0] for r in model.transform(test).select(vector_to_array("features")).collect()]
    # Own categories B, C in text order, then the shared slot, then x.
    assert got == [[0.0, 0.0, 1.0, 2.0], [1.0, 0.0, 0.0, 2.0], [0.0, 1.0, 0.0, 2.0], [0.0, 0.0, 1.0, 2.0]]


def test_unseen_value_without_rare_slot_is_all_zeros(spark):
    train = spark.createDataFrame([("B", 1.0)] * 10 + [("C", 1.0)] * 10, "cat string, x double")
    model = feature_pipeline(["cat"], ["x"], min_count=10).fit(train)
    test = spark.createDataFrame([("Z", 3.0)], "cat string, x double")
    assert model.transform(test).select(vector_to_array("features")).first()[0] == [0.0, 0.0, 3.0]


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = PopulationScaler(inputCols=["a", "b"], outputCols=["sa", "sb"]).fit(df)
    assert [tuple(r) for r in m.transform(df).select("sa", "sb").collect()] == [(-1.0, 0.0), (1.0, 0.0)]


def test_r2_guard_for_constant_target(spark):
    perfect = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "declared_value double, prediction double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "declared_value double, prediction double")
    assert regression_metrics(perfect).first()["r2"] == 1.0
    assert regression_metrics(off).first()["r2"] == 0.0


def test_median_baseline_predicts_training_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,)], "declared_value double")
    model = E.median_pipeline().fit(df)
    assert model.transform(df).select("prediction").distinct().first()[0] == 6.0


def _toy(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    area = rng.uniform(30, 200, n)
    prefix = rng.choice(["0100", "0200", "0300"], n)
    pattern = rng.choice([21, 22, 23], n)
    age = rng.integers(0, 50, n)
    frac = rng.uniform(0.001, 0.05, n)
    month = rng.integers(1, 11, n)
    y = 5000 * area + np.select([prefix == "0100", prefix == "0200"], [100000, 250000], 0) + 30000 * (pattern - 21) - 1000 * age
    rows = [(float(a), str(p), int(c), int(g), float(f), int(m), float(v)) for a, p, c, g, f, m, v in zip(area, prefix, pattern, age, frac, month, y)]
    schema = "built_area double, postal_prefix string, pattern_code long, property_age long, ideal_fraction double, transaction_month int, declared_value double"
    return spark.createDataFrame(rows, schema), rows


def test_linear_model_recovers_noiseless_target(spark):
    df, rows = _toy(spark)
    pred = E.linear_pipeline().fit(df).transform(df).select("declared_value", "prediction").collect()
    err = max(abs(r[0] - r[1]) for r in pred)
    assert err < 1e-3 * max(abs(r[0]) for r in pred)


def test_linear_predictions_match_least_squares(spark):
    df, rows = _toy(spark)
    rng = np.random.default_rng(1)
    noisy = spark.createDataFrame([r[:-1] + (r[-1] + float(rng.normal(0, 50000)),) for r in rows], df.schema)
    pred = np.array([r[0] for r in E.linear_pipeline().fit(noisy).transform(noisy).select("prediction").collect()])
    data = noisy.collect()
    X = np.column_stack([
        np.ones(len(data)),
        *[[1.0 if r["postal_prefix"] == p else 0.0 for r in data] for p in ("0100", "0200", "0300")],
        *[[1.0 if r["pattern_code"] == c else 0.0 for r in data] for c in (21, 22, 23)],
        [r["built_area"] for r in data], [r["property_age"] for r in data], [r["ideal_fraction"] for r in data],
        [r["transaction_month"] for r in data],
    ])
    y = np.array([r["declared_value"] for r in data])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.max(np.abs(X @ beta - pred)) < 1e-4 * np.max(np.abs(y))


def test_boosting_beats_median_and_survives_save_and_load(spark, tmp_path):
    from pyspark.ml import PipelineModel

    df, _ = _toy(spark)
    model = E.boosting_pipeline(GradientBoostingSettings(max_depth=3, n_trees=15)).fit(df)
    median = E.median_pipeline().fit(df)
    mae = regression_metrics(model.transform(df)).first()["mae"]
    base = regression_metrics(median.transform(df)).first()["mae"]
    assert mae < base
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = [r[0] for r in model.transform(df).select("prediction").collect()]
    b = [r[0] for r in again.transform(df).select("prediction").collect()]
    assert a == b


def test_ranking_ties_and_no_winner(spark):
    rows = [("a", 1, 100.0, 1.0, 0.5), ("b", 1, 100.005, 1.0, 0.5), ("a", 2, 200.0, 1.0, 0.5), ("b", 2, 200.005, 1.0, 0.5)]
    res = spark.createDataFrame(rows, "candidate string, fold int, mae double, rmse double, r2 double")
    got = {r["candidate"]: r for r in selection.backtest_ranking(res).collect()}
    assert got["a"]["wins"] == 2 and got["b"]["wins"] == 2
    assert got["a"]["rank"] == 1 and not got["a"]["winner"] and not got["b"]["winner"]
    rows2 = [("a", 1, 100.0, 1.0, 0.5), ("b", 1, 150.0, 1.0, 0.5)]
    got2 = {r["candidate"]: r for r in selection.backtest_ranking(spark.createDataFrame(rows2, res.schema)).collect()}
    assert got2["a"]["winner"] and got2["a"]["mae_std"] == 0.0


def test_grid_tie_selects_first_point(spark):
    df, _ = _toy(spark, n=200)
    rows = df.withColumn("split", F.when(F.col("transaction_month") <= 8, "train").otherwise("validation"))
    same = GradientBoostingSettings(max_depth=2, n_trees=3)
    out = selection.grid_search(rows, points=[same, same]).collect()
    assert out[0]["mae"] == out[1]["mae"]
    assert [r["selected"] for r in out] == [True, False]
