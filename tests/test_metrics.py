"""Metrics and ordering helpers against brute force on small hand-made rows."""

from __future__ import annotations

import itertools
import random

import pytest

from visitlens.operators.metrics import auc_by_group, log_loss_by_group, weighted_f1_by_group
from visitlens.operators.ordering import dense_index, exclusive_running_sum, sequence_number


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_weighted_f1(pairs):
    classes = sorted({t for t, _ in pairs})
    total = 0.0
    for c in classes:
        tp = sum(1 for t, p in pairs if t == c and p == c)
        support = sum(1 for t, _ in pairs if t == c)
        predicted = sum(1 for _, p in pairs if p == c)
        f1 = 2 * tp / (support + predicted) if support + predicted else 0.0
        total += support * f1
    return total / len(pairs)


def test_auc_with_ties_and_one_class_group(spark):
    rng = random.Random(7)
    rows = [("a", rng.randint(0, 1), float(rng.randint(0, 5))) for _ in range(300)]
    rows += [("b", 1, 0.3), ("b", 1, 0.4)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r["g"]: r["auc"] for r in auc_by_group(df, "y", "s", ["g"]).collect()}
    want = brute_auc([(y, s) for g, y, s in rows if g == "a"])
    assert got["a"] == pytest.approx(want, abs=1e-12)
    assert got["b"] is None


def test_weighted_f1_counts_unpredicted_class_as_zero(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(1, 6), rng.randint(1, 4)) for _ in range(500)]
    df = spark.createDataFrame(pairs, "t int, p int")
    got = weighted_f1_by_group(df, "t", "p").first()["weighted_f1"]
    assert got == pytest.approx(brute_weighted_f1(pairs), abs=1e-12)


def test_log_loss_clips_zero_probability(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (1.0,)], "p double")
    got = log_loss_by_group(df, "p").first()["log_loss"]
    import math
    assert got == pytest.approx((math.log(2) + -math.log(1e-15)) / 3)


def test_running_sum_and_numbering_match_python(spark):
    rng = random.Random(11)
    rows = [(rng.choice("xyz"), i, rng.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = {(r["g"], r["k"]): r["before"]
           for r in exclusive_running_sum(df, ["k"], "v", "before", ["g"], buckets=5).collect()}
    for g in "xyz":
        acc = 0
        for _, k, v in sorted(r for r in rows if r[0] == g):
            assert got[(g, k)] == acc
            acc += v
    seq = sequence_number(df, ["k"], "pos", buckets=7).collect()
    assert sorted((r["k"], r["pos"]) for r in seq) == [(i, i) for i in range(400)]


def test_dense_index_is_binary_order_of_distinct_values(spark):
    values = ["b", "a", "B", None, "a", "ю", "z"]
    df = spark.createDataFrame([(v,) for v in values], "h string")
    got = {r["h"]: r["i"] for r in dense_index(df, "h", "i", buckets=3).collect()}
    distinct = sorted({v for v in values if v is not None}, key=lambda s: s.encode())
    assert got == {v: i for i, v in enumerate(distinct)}
