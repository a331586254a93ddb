"""Classifiers from sums over folds: equal to direct fits, without leaks, better than chance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from visitlens import runs
from visitlens.plans.linear import feature_set_scores, fold_sums, least_squares, stacked_scores


def training(spark, x, y, label="is_male", folds=10):
    rows = [(k, int(c), k % folds, v) for k, (v, c) in enumerate(zip(x.tolist(), y))]
    table = spark.createDataFrame(rows, f"user_id long, {label} int, fold int, features array<double>").repartition(6)
    return table.withColumn("features", array_to_vector("features"))


def test_sums_give_the_direct_fit_of_any_folds_and_features(spark):
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(500, 6)), rng.integers(0, 3, 500)
    rows = spark.createDataFrame([(k % 5, float(c), v) for k, (v, c) in enumerate(zip(x.tolist(), y))],
                                 "fold int, label double, features array<double>").repartition(4)
    sums = fold_sums(rows, 5, 3)
    kept = ~np.isin(np.arange(500) % 5, [1, 3])
    used = [0, 2, 5]
    design = np.hstack([x[kept][:, used], np.ones((kept.sum(), 1))])
    penalty = np.diag([0.1 * kept.sum()] * 3 + [1e-9])
    want = np.linalg.solve(design.T @ design + penalty, design.T @ np.eye(3)[y[kept]])
    found = least_squares(sums.without({1, 3}), used, ridge=0.1)
    assert np.allclose(found[[*used, 6]], want) and not found[[1, 3, 4]].any()


def test_stack_learns_a_signal_and_leaks_no_label(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 30))
    noise = {r["model"]: r for r in stacked_scores(training(spark, x, rng.integers(0, 2, 3000)), "is_male", "gender", 10).collect()}
    assert set(noise) == {"least_squares", "naive_bayes", "stack"}
    assert all(abs(r["score"]) < 0.08 and r["users"] == 3000 for r in noise.values())
    signal = (x[:, 0] + 0.5 * rng.normal(size=3000) > 0).astype(int)
    assert all(r["score"] > 0.6 for r in stacked_scores(training(spark, x, signal), "is_male", "gender", 10).collect())


def test_feature_sets_differ_by_what_they_hold(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(1200, 5))
    y = np.digitize(x[:, 3], [-0.5, 0.5]) + 1
    found = {r["feature_set"]: r["score"] for r in feature_set_scores(
        training(spark, x, y, "age"), "age", "age", {"all": range(5), "with": [3], "without": [0, 1, 2, 4]}, 10).collect()}
    assert found["with"] > 0.55 and found["all"] > 0.55 and found["without"] < 0.45


def test_comparisons_keep_their_laws(spark, sf_mid):
    blocks = runs.feature_block_scores(spark, sf_mid).collect()
    assert len(blocks) == len({(r["target"], r["feature_set"]) for r in blocks}) == 24
    base = {r["target"]: r for r in blocks if r["feature_set"] == "default"}
    for r in blocks:
        assert r["users"] == base[r["target"]]["users"]
        assert r["change"] == pytest.approx(r["score"] - base[r["target"]]["score"], abs=1e-12)
    stack = {r["model"]: r for r in runs.stacking_comparison(spark, sf_mid).collect()}["stack"]
    ages = [r["age"] for r in runs.age_training_rows_full(spark, sf_mid).collect()]
    share = max(ages.count(a) for a in set(ages)) / len(ages)
    assert stack["gini"] > 0 and stack["weighted_f1"] > share * 2 * share / (1 + share)
    assert stack["score"] == pytest.approx(2 * stack["weighted_f1"] + stack["gini"])


def test_fold_models_beat_chance_and_the_commonest_bucket(spark, sf_mid):
    means = {(r["target"], r["variant"]): r["score"] for r in runs.cv_fold_scores(spark, sf_mid).where("fold = -1").collect()}
    ages = [r["age"] for r in runs.age_training_rows_full(spark, sf_mid).collect()]
    share = max(ages.count(a) for a in set(ages)) / len(ages)
    for variant in ("full", "short"):
        assert means["gender", variant] > 0
        assert means["age", variant] > share * 2 * share / (1 + share)
