"""The whole chain on the smallest folder: shapes, laws and exact rescoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from visitlens import runs


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_factors_cover_rated_users(spark, small):
    factors = runs.user_factors(spark, small)
    ratings = runs.user_host_ratings(spark, small)
    assert factors.count() == ratings.select("user_id").distinct().count()
    lengths = {r[0] for r in factors.select(F.size("factors")).distinct().collect()}
    assert lengths == {300}
    bad = factors.where(F.exists("factors", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))))
    assert bad.count() == 0


def test_gender_chain_laws_and_rescore(spark, small):
    oof = runs.gender_oof_scores(spark, small)
    rows = oof.collect()
    assert len(rows) == len({r["user_id"] for r in rows})
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    preds = {r["user_id"]: r["is_male"] for r in runs.gender_predictions_full(spark, small).collect()}
    again = {r["user_id"]: r["is_male"]
             for r in runs.rescore_from_saved_models(spark, small).collect()}
    assert set(preds) == set(again)
    for u, p in preds.items():
        assert abs(p - again[u]) <= 1e-9
    assert all(0.0 <= p <= 1.0 for p in preds.values())


def test_fold_scores_and_submission(spark, small):
    scores = runs.cv_fold_scores(spark, small).collect()
    for target in ("gender", "age"):
        for variant in ("full", "short"):
            group = [r for r in scores if r["target"] == target and r["variant"] == variant]
            folds = {r["fold"]: r["score"] for r in group}
            assert set(folds) == set(range(-1, 10))
            real = [s for f, s in folds.items() if f >= 0 and s is not None]
            assert folds[-1] == pytest.approx(sum(real) / len(real))
    age = runs.age_oof_predictions(spark, small).collect()
    for r in age:
        assert abs(sum(r["probs"]) - 1.0) <= 1e-6
        assert r["predicted"] in range(1, 7)
    sub = runs.end_to_end_predictions(spark, small).collect()
    scoring = {r["user_id"] for r in runs.scoring_rows_full(spark, small).collect()}
    assert {r["user_id"] for r in sub} == scoring
    assert all(0 <= r["is_male"] <= 1 and 1 <= r["age"] <= 6 for r in sub)


def test_factors_keep_history_similarity(spark):
    from visitlens.operators.interactions import host_weights, projection_factors

    # made-up ratings: users 1 and 2 share a history, 3 overlaps it, 4 has other hosts
    hist = [(10, 5), (11, 1), (12, 30), (13, 2)]
    rows = [(1, i, r) for i, r in hist] + [(2, i, r) for i, r in hist]
    rows += [(3, 10, 5), (3, 11, 1), (3, 12, 30), (3, 99, 4)]
    rows += [(4, i, 3) for i in range(50, 60)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id int, rating bigint")
    hosts = spark.range(100).selectExpr("cast(id as int) as item_id", "concat('h', id, '.ru') as url_host")
    vec = {r["user_id"]: r["factors"]
           for r in projection_factors(ratings, host_weights(ratings, hosts)).collect()}

    def cos(a, b):
        return sum(x * y for x, y in zip(a, b))

    assert all(len(v) == 300 for v in vec.values())
    assert vec[1] == vec[2]
    assert cos(vec[1], vec[3]) > cos(vec[1], vec[4])
    again = {r["user_id"]: r["factors"]
             for r in projection_factors(ratings, host_weights(ratings, hosts)).collect()}
    assert again == vec
    # new hosts that sort first shift every item id, but not the vectors
    later = ratings.withColumn("item_id", F.col("item_id") + 7)
    moved = hosts.withColumn("item_id", F.col("item_id") + 7)
    for r in projection_factors(later, host_weights(later, moved)).collect():
        assert cos(r["factors"], vec[r["user_id"]]) > 0.999999


def test_staged_chain_resumes_without_refitting(spark, small):
    import tempfile

    from visitlens.plans.jobs import run_all
    from visitlens.sources import load_inputs

    out = tempfile.mkdtemp(prefix="chain-")
    tables = load_inputs(spark, small)
    first = run_all(spark, tables, out)
    stamp = os.path.getmtime(os.path.join(out, "gender_full", "predictions"))
    features = os.path.getmtime(os.path.join(out, "features", "cells"))
    second = run_all(spark, tables, out)
    assert os.path.getmtime(os.path.join(out, "features", "cells")) == features
    assert os.path.getmtime(os.path.join(out, "gender_full", "predictions")) == stamp
    got = {r["user_id"]: (r["is_male"], r["age"]) for r in second["submission"].collect()}
    want = {r["user_id"]: (r["is_male"], r["age"]) for r in first["submission"].collect()}
    assert got == want
    assert any(name.endswith(".csv") for name in os.listdir(os.path.join(out, "submission_csv")))


def test_training_rows_are_written_with_features(spark, small, tmp_path):
    out = str(tmp_path / "run")
    rows = runs.gender_training_rows_full(spark, small, out)
    assert rows.columns == ["user_id", "is_male"]
    table = spark.read.parquet(f"{out}/gender_training_rows_full")
    n = spark.read.parquet(f"{out}/catalog_full").count()
    assert table.count() == rows.count() > 0
    assert table.where(F.size("features") != n).isEmpty()
    hosts = spark.read.parquet(f"{out}/features/host_dictionary")
    assert hosts.agg(F.max("item_id") + 1).first()[0] == hosts.count()
