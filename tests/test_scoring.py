"""Scoring another load with a saved run: nothing is fitted and users are independent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from visitlens import runs
from visitlens.operators.metrics import gini_by_group
from visitlens.session import work_dir
from visitlens.sources import load_inputs


@pytest.fixture(scope="module")
def run_dir(spark, sf_mid):
    out = work_dir(spark, "saved-run")
    runs.end_to_end_predictions(spark, sf_mid, out)
    return out


def test_predictions_separate_the_genders(spark, sf_mid, run_dir):
    found = runs.score_next_load(spark, sf_mid, run_dir)
    labels = load_inputs(spark, sf_mid)["targets"].where("is_male IN ('0', '1')").select(
        "user_id", F.col("is_male").cast("int").alias("label"))
    assert gini_by_group(found.join(labels, "user_id"), "label", "is_male").first()["gini"] > 0
