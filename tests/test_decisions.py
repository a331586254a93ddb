"""Regression tests for data-affecting decisions: domain cleaning, class order, ensembles."""

from __future__ import annotations

import pytest

from visitlens.operators.profiles import known_tlds
from visitlens.plans.models import ensemble_binary, ensemble_multiclass, with_class_index


def test_domain_lines_lose_quotes_commas_blanks_and_marks(spark):
    # made-up raw lines in the quoted, comma-ended form of the original list
    lines = ["'.ru',", " '.com', ", "\u200e'.org'\u200f,", "'.ru',", "', '", "'.рф',"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(r["tld"] for r in known_tlds(df).collect()) == [".com", ".org", ".ru", ".рф"]


def test_gender_probability_is_of_class_one(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1)], "user_id bigint, is_male int")
    idx = {r["user_id"]: r["label"] for r in with_class_index(rows, "is_male", [0, 1]).collect()}
    assert idx == {1: 0.0, 2: 1.0}
    scores = spark.createDataFrame([(7, [0.2, 0.8], 0), (7, [0.4, 0.6], 1)],
                                   "user_id bigint, probs array<double>, fold int")
    assert ensemble_binary(scores).first()["p1"] == pytest.approx(0.7)


def test_age_averages_whole_vectors_then_takes_first_maximum(spark):
    classes = [1, 2, 3]
    scores = spark.createDataFrame([
        (5, [0.5, 0.1, 0.4], 0), (5, [0.0, 0.6, 0.4], 1),
        (6, [0.3, 0.3, 0.4], 0), (6, [0.5, 0.5, 0.0], 1),
    ], "user_id bigint, probs array<double>, fold int")
    got = {r["user_id"]: r for r in ensemble_multiclass(scores, classes).collect()}
    assert got[5]["probs"] == pytest.approx([0.25, 0.35, 0.4])
    assert got[5]["predicted"] == 3
    assert got[6]["probs"] == pytest.approx([0.4, 0.4, 0.2])
    assert got[6]["predicted"] == 1
