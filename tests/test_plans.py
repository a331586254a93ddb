"""Physical plans: pruned scans, broadcast lookups and no Python in the profile operators."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from visitlens import runs
from visitlens.operators import interactions, profiles, text
from visitlens.sources import read_visits


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(shown: str) -> None:
    assert "ArrowEvalPython" not in shown and "BatchEvalPython" not in shown
    assert "MapInPandas" not in shown


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


# the computation itself, not the read of the table that some jobs write
@pytest.mark.parametrize("compute", [
    profiles.request_count_stats, profiles.part_of_day_shares, profiles.os_flags,
    interactions.user_host_ratings,
    lambda visits: text.url_tfidf_features(text.vocabulary_token_counts(
        visits, text.top_host_tokens(text.host_token_counts(visits))))])
def test_profile_operators_stay_in_the_jvm(spark, folder, compute):
    assert_no_python(plan(compute(read_visits(spark, f"{folder}/visits.parquet"))))


@pytest.mark.parametrize("job", [runs.tld_profile, runs.user_demography])
def test_lookup_profiles_stay_in_the_jvm(spark, folder, job):
    assert_no_python(plan(job(spark, folder)))


def test_visit_scan_reads_only_needed_columns(spark, folder):
    visits = read_visits(spark, f"{folder}/visits.parquet")
    shown = plan(profiles.request_count_stats(visits))
    assert "ReadSchema: struct<user_id:bigint,request_cnt:bigint>" in shown


def test_lookups_are_broadcast(spark, folder):
    shown = plan(runs.user_demography(spark, folder))
    assert "BroadcastHashJoin" in shown
    assert "SortMergeJoin" not in shown


def test_a_sketch_sends_its_cells_once(spark):
    cells = spark.range(100).selectExpr("id % 7 AS id", "id AS hash", "1.0D AS weight")
    shown = plan(interactions.sketch(cells)).split("Initial Plan")[-1]
    assert shown.count("Exchange ") == 1


def test_rows_are_compared_whole_only_where_their_number_repeats(spark, folder):
    shown = plan(runs.duplicate_visit_rows(spark, folder))
    assert "LeftSemi" in shown and "ReadSchema: struct<visit_seq:bigint>" in shown


def test_wide_training_rows_are_not_sent(spark, folder):
    from visitlens.plans import jobs

    chain = runs._chain(spark, folder)
    made = []
    table, chain.stages.table = chain.stages.table, lambda name, build: made.append((name, build)) or table(name, build)
    try:
        runs.gender_training_rows_full(spark, folder)
    finally:
        chain.stages.table = table
    build = dict(made)["gender_training_rows_full"]
    assert "BroadcastHashJoin" in plan(build())
    data = jobs.variant_data(chain.features, chain.tables["targets"], chain.tables["submit_ids"], "gender", "full")
    assert "Exchange" not in plan(data.train) and "Exchange" not in plan(data.scoring)
