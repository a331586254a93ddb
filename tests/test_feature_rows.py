"""Dense feature rows: their values, and how many are held at a time."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from visitlens import runs
from visitlens.operators import interactions, text
from visitlens.plans import features, jobs


def test_wide_rows_are_written_a_few_users_at_a_time():
    users, n = 3_000, 2_800
    cells = pa.RecordBatch.from_arrays(
        [pa.array(range(users)), pa.array([[u % n] for u in range(users)]), pa.array([[1.0 + u] for u in range(users)])],
        ["user_id", "_pos", "_val"])
    parts = list(features._dense_rows(np.ones(n, bool), None, None, iter([cells])))
    assert max(len(p["features"].flatten()) for p in parts) <= features.DENSE_CELLS
    assert [u for p in parts for u in p["user_id"].to_pylist()] == list(range(users))
    last = parts[-1]["features"][-1].as_py()
    assert last[(users - 1) % n] == users and sum(last) == users


def test_missing_cells(spark):
    cells = spark.createDataFrame([(1, 0, 5.0), (1, 1, None), (2, 1, 3.0)], "user_id long, position int, value double")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    catalog = spark.createDataFrame([(0, "zero", 1.0, 2.0), (1, "null", 1.0, 2.0), (2, "zero", 0.0, 0.0)],
                                    "position int, fill string, mean double, std double")
    raw = {r["user_id"]: r["features"] for r in features.raw_vectors(cells, users, catalog).collect()}
    assert raw == {1: [5.0, None, 0.0], 2: [0.0, 3.0, 0.0], 3: [0.0, None, 0.0]}
    scaled = {r["user_id"]: list(r["features"]) for r in features.scaled_vectors(cells, users, catalog).collect()}
    assert scaled == {1: [2.0, 0.0, 0.0], 2: [-0.5, 1.0, 0.0], 3: [-0.5, 0.0, 0.0]}


def test_factors_take_one_row_per_user(spark):
    factors = spark.createDataFrame([(1, [0.5, -1.0, 2.0]), (2, [1.5, 0.0, 4.0])], "user_id long, factors array<float>")
    other = spark.createDataFrame([(1, "tld", "com", 1.0), (3, "price", "price_mean", 7.0)],
                                  "user_id long, block string, key string, value double")
    block = features.factor_block(factors)
    assert block.count() == 2
    long = other.unionByName(block, allowMissingColumns=True)
    catalog = features.build_catalog(long)
    names = [(r["block"], r["key"]) for r in catalog.orderBy("position").collect()]
    assert names == [("factors", "0000"), ("factors", "0001"), ("factors", "0002"), ("tld", "com"), ("price", "price_mean")]
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    cells = features.positioned(long, catalog)
    raw = {r["user_id"]: r["features"] for r in features.raw_vectors(cells, users, catalog).collect()}
    assert raw == {1: [0.5, -1.0, 2.0, 1.0, None], 2: [1.5, 0.0, 4.0, 0.0, None], 3: [0.0, 0.0, 0.0, 0.0, 7.0]}
    stats = {r["position"]: (round(r["mean"], 9), round(r["std"], 9)) for r in features.scaling_stats(cells, catalog, users).collect()}
    for at in range(3):
        column = [raw[u][at] for u in raw]
        assert stats[at] == (round(float(np.mean(column)), 9), round(float(np.std(column)), 9))


def test_readers_of_wide_rows_hold_few_of_them(spark, tmp_path):
    """A task that reads the table holds a whole row group, so these stay small."""
    made = SimpleNamespace(
        catalog=lambda variant: spark.range(1),
        matrix=lambda variant, catalog: spark.range(0, 3000, 1, 1).selectExpr("id AS user_id", "array(1.0D, 2.0D) AS features"))
    chain = SimpleNamespace(stages=jobs.Stages(spark, str(tmp_path)), features=made)
    assert runs._Chain.matrix(chain, "short").count() == 3000
    for path in (tmp_path / "matrix_short").glob("*.parquet"):
        found = pq.ParquetFile(path).metadata
        assert max(found.row_group(i).num_rows for i in range(found.num_row_groups)) <= 500


def test_vectors_of_ids_that_go_on_in_the_next_rows():
    ids, places, weights = [1, 1, 2, 2, 2, 3], [[0, 3], [1, 5], [2, 0], [2, 1], [4, 1], [0, 1]], [1.0, 2.0, 1.0, 3.0, 0.5, 2.0]
    rows = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places), pa.array(weights)], ["id", "places", "weight"])
    whole = pa.Table.from_batches(interactions._summed(3, iter([rows])))
    parts = pa.Table.from_batches(interactions._summed(3, iter([rows.slice(i, 1) for i in range(len(ids))])))
    assert parts["id"].to_pylist() == whole["id"].to_pylist() == [1, 2, 3]
    expected = np.array([[0.0, 2.0, -2.0], [1.0, 3.0, 4.0], [2.0, 2.0, 0.0]])
    expected /= np.sqrt((expected * expected).sum(axis=1, keepdims=True))
    assert np.allclose(whole["vector"].to_pylist(), expected) and np.allclose(parts["vector"].to_pylist(), expected)


def test_sums_by_user_and_host_stand_for_the_log(spark):
    visits = spark.createDataFrame(
        [(1, "a.b.ru", 2), (1, "a.b.ru", 3), (2, "a.b.ru", 0), (2, "c.ru", 4), (3, None, 9)], "user_id long, url_host string, request_cnt int")
    pairs = text.user_host_rows(visits)
    tokens = text.host_token_counts(visits)
    hosts = interactions.host_dictionary(visits)
    for with_log, with_pairs in (
            (tokens, text.host_token_counts(visits, pairs)),
            (hosts, interactions.host_dictionary(visits, pairs)),
            (text.vocabulary_token_counts(visits, tokens), text.vocabulary_token_counts(visits, tokens, pairs)),
            (interactions.user_host_ratings(visits, hosts), interactions.user_host_ratings(visits, hosts, pairs))):
        assert with_log.dtypes == with_pairs.dtypes
        assert sorted(map(tuple, with_log.collect())) == sorted(map(tuple, with_pairs.collect())) != []
