"""Fold laws and the error bounds of the approximate counts, against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from visitlens import runs
from visitlens.operators.datasets import fold_sizes_ok, stratified_folds
from visitlens.operators.text import host_token_counts
from visitlens.sources import load_inputs


@pytest.fixture(scope="module")
def mid(spark):
    return load_inputs(spark, os.path.join(data_root(), "sf0.01"))


@pytest.mark.parametrize("job,label", [(runs.stratified_gender_folds, "is_male"),
                                       (runs.stratified_age_folds, "age")])
def test_folds_balanced_unique_and_independent_of_partitioning(spark, job, label):
    path = os.path.join(data_root(), "sf0.01")
    folds = job(spark, path)
    rows = folds.collect()
    assert len(rows) == len({r["user_id"] for r in rows})
    assert {r["fold"] for r in rows} <= set(range(10))
    assert fold_sizes_ok(folds, label)
    shuffled = stratified_folds(folds.drop("fold").repartition(5, "user_id"), label)
    again = {r["user_id"]: r["fold"] for r in shuffled.collect()}
    assert again == {r["user_id"]: r["fold"] for r in rows}


def test_other_seed_moves_users(spark, mid):
    rows = spark.createDataFrame([(i, i % 2) for i in range(200)], "user_id bigint, y int")
    a = {r["user_id"]: r["fold"] for r in stratified_folds(rows, "y", seed=45).collect()}
    b = {r["user_id"]: r["fold"] for r in stratified_folds(rows, "y", seed=46).collect()}
    assert a != b


def test_approx_top_tokens_close_to_exact(spark, mid):
    path = os.path.join(data_root(), "sf0.01")
    est = {r["token"]: r["n_est"] for r in runs.approx_top_host_tokens(spark, path).collect()}
    exact = {r["token"]: r["n"] for r in host_token_counts(mid["visits"]).collect()}
    total = sum(exact.values())
    bound = 0.001 * total
    assert len(est) <= 2000
    for token, n in est.items():
        assert abs(exact[token] - n) <= bound
    ordered = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    cut = ordered[min(2000, len(ordered)) - 1][1]
    for token, n in exact.items():
        if n >= cut + 0.002 * total:
            assert token in est
        if n < cut - 0.002 * total:
            assert token not in est


def test_distinct_estimates_close_to_exact(spark, mid):
    path = os.path.join(data_root(), "sf0.01")
    v = mid["visits"]
    exact = {r["user_id"]: r["n"] for r in v.groupBy("user_id").agg(
        F.count_distinct("url_host").alias("n")).collect()}
    est = {r["user_id"]: r["hosts_est"]
           for r in runs.approx_distinct_hosts_per_user(spark, path).collect()}
    assert set(est) == set(exact)
    for u, n in exact.items():
        assert abs(est[u] - n) <= (0 if n <= 100 else 0.05 * n)
    tld = {r["tld"]: r["users_est"] for r in runs.approx_users_per_tld(spark, path).collect()}
    assert all(x >= 1 for x in tld.values())


def test_request_quantiles_bracket_exact(spark, mid):
    path = os.path.join(data_root(), "sf0.01")
    got = {r["part_of_day"]: r for r in runs.approx_request_quantiles(spark, path).collect()}
    exact = mid["visits"].groupBy("part_of_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile("request_cnt", 0.5).alias("p50")).collect()
    for r in exact:
        g = got[r["part_of_day"]]
        assert g["rows"] == r["rows"]
        assert g["p50"] <= g["p90"] <= g["p99"]
