"""A six-row hand-worked fixture: every expected value below is computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from visitlens.functions import age_bucket
from visitlens.operators import enrich, profiles, text
from visitlens.operators.joins import prefer
from visitlens.operators.metrics import auc_by_group, combined_score, weighted_f1_by_group
from visitlens.operators.scaling import z_scores
from visitlens.sources.tables import VISITS_SCHEMA

# made-up log rows: (visit_seq, user, host, requests, day, part, os, type, maker, price,
# region, city)
ROWS = [
    (1, 10, "mail.news.ru", 2, 1, "morning", "Apple iOS", "smartphone", "Apple", 100.0,
     "Тверская область", "Тверь"),
    (2, 10, "news.ru", 4, 1, "morning", "iOS", "smartphone", "Apple", 100.0,
     "Тверская область", "Тверь"),
    (3, 10, "m.my-shop.com", 3, 7, "night", "Android", "tablet", "Huawei", 40.0,
     "Республика Коми", "Ухта"),
    (4, 20, "news.ru", 1, 2, "day", "Android", "smartphone", "Huawei Device Company Limited",
     None, "Республика Коми", "Ухта"),
    (5, 20, "m.my-shop.com", 5, 3, "evening", "Android", "smartphone", "Huawei", None,
     "Республика Коми", "Ухта"),
    (6, 30, "localhost", 5, 6, "day", "Android", "smartphone", "Samsung", 60.0, "Нигде",
     "Нигде"),
]


@pytest.fixture(scope="module")
def visits(spark):
    rows = []
    for seq, user, host, req, day, part, os_, typ, maker, price, region, city in ROWS:
        date = dt.date(2024, 1, day)
        rows.append((user, seq, host, req, date, part, maker, None, typ, os_, price, region,
                     city, dt.datetime(2024, 1, day, 12, 0)))
    return spark.createDataFrame(rows, VISITS_SCHEMA)


def by_user(df, key=None, value=None):
    out = {}
    for r in df.collect():
        if key is None:
            out[r["user_id"]] = r
        else:
            out.setdefault(r["user_id"], {})[r[key]] = r[value] if value else True
    return out


def test_request_stats_and_share(visits):
    got = by_user(profiles.request_count_stats(visits))
    want = {10: (9, 3, 2, 4, 0.45), 20: (6, 3, 1, 5, 0.30), 30: (5, 5, 5, 5, 0.25)}
    for user, (s, mean, mn, mx, share) in want.items():
        r = got[user]
        assert (r["request_sum"], r["request_min"], r["request_max"]) == (s, mn, mx)
        assert r["request_mean"] == pytest.approx(mean)
        assert r["request_share"] == pytest.approx(share)


def test_tld_profile_with_one_row_threshold(spark, visits):
    tlds = spark.createDataFrame([(".ru",), (".com",)], "line string")
    got = profiles.tld_profile(visits, tlds, min_rows=1).collect()
    presence = {(r["user_id"], r["tld"]): r["presence"] for r in got}
    share = {(r["user_id"], r["tld"]): r["share"] for r in got}
    assert presence == pytest.approx({(10, ".ru"): 1 / 3, (10, ".com"): 1 / 3,
                                      (20, ".ru"): 1 / 2, (20, ".com"): 1 / 2, (30, "rare"): 1})
    assert share == pytest.approx({(10, ".ru"): 2 / 3, (10, ".com"): 1 / 3,
                                   (20, ".ru"): 1 / 2, (20, ".com"): 1 / 2, (30, "rare"): 1})


def test_shares_and_flags(visits):
    parts = {(r[0], r[1]): r[2] for r in profiles.part_of_day_shares(visits).collect()}
    assert parts == pytest.approx({(10, "morning"): 2 / 3, (10, "night"): 1 / 3,
                                   (20, "day"): 0.5, (20, "evening"): 0.5, (30, "day"): 1.0})
    days = {(r[0], r[1]): r[2] for r in profiles.weekday_shares(visits).collect()}
    assert days == pytest.approx({(10, 0): 2 / 3, (10, 6): 1 / 3, (20, 1): 0.5, (20, 2): 0.5,
                                  (30, 5): 1.0})
    assert {u: set(v) for u, v in by_user(profiles.os_flags(visits), "os").items()} == \
        {10: {"Android", "iOS"}, 20: {"Android"}, 30: {"Android"}}
    assert {u: set(v) for u, v in by_user(profiles.device_type_flags(visits),
                                          "cpe_type_cd").items()} == \
        {10: {"smartphone", "tablet"}, 20: {"smartphone"}, 30: {"smartphone"}}
    assert {u: set(v) for u, v in by_user(profiles.manufacturer_flags(visits), "maker").items()} == \
        {10: {"Apple", "Huawei"}, 20: {"Huawei"}, 30: {"Samsung"}}
    assert {u: set(v) for u, v in by_user(profiles.region_flags(visits),
                                          "region_name").items()} == \
        {10: {"Республика Коми", "Тверская область"}, 20: {"Республика Коми"}, 30: {"Нигде"}}
    prices = {u: r["price_mean"] for u, r in by_user(profiles.mean_device_price(visits)).items()}
    assert prices == pytest.approx({10: 80.0, 20: 0.0, 30: 60.0})


def test_demography_lookups(spark, visits):
    pop = spark.createDataFrame([("Тверь", 400.0)], "city string, population double")
    inc = spark.createDataFrame([("1", "Тверь", "x", "41,5")],
                                "place string, city_name string, subject string, zp string")
    reg = spark.createDataFrame([("Тверская обл.", "38,0"), ("Коми", "55,25")],
                                "reg string, zp_reg string")
    age = spark.createDataFrame([("Коми", 40.0, 39.0)],
                                "region string, mean_age double, median_age double")
    got = by_user(enrich.user_demography(visits, pop, inc, reg, age))
    assert (got[10]["population"], got[10]["income"]) == (400.0, 41.5)
    assert (got[20]["population"], got[20]["income"]) == (50.0, 55.25)
    assert (got[30]["population"], got[30]["income"]) == (50.0, None)


def test_tokens_vocabulary_and_tfidf(visits):
    counts = {r["token"]: r["n"] for r in text.host_token_counts(visits).collect()}
    assert counts == {"news": 3, "m": 2, "my-shop": 2, "mail": 1}
    top = [r["token"] for r in text.top_host_tokens(text.host_token_counts(visits), 2)
           .orderBy("rank").collect()]
    assert top == ["news", "m"]
    vocab = text.top_host_tokens(text.host_token_counts(visits))
    kept = text.vocabulary_token_counts(visits, vocab)
    weights = by_user(text.url_tfidf_features(kept), "term", "weight")
    assert weights[10] == pytest.approx({"mail": 0.497675, "my": 0.354100, "news": 0.708199,
                                         "shop": 0.354100}, abs=1e-6)
    assert weights[20] == pytest.approx({"my": 0.577350, "news": 0.577350, "shop": 0.577350},
                                        abs=1e-6)
    assert 30 not in weights


def test_small_formulas(spark):
    ages = [18.0, 19.0, 25.0, 25.5, 26.0, 65.0, 66.0, None]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    assert [r[0] for r in df.select(age_bucket("age")).collect()] == \
        [None, 1, 1, None, 2, 5, 6, None]
    scores = spark.createDataFrame(list(zip([0, 0, 1, 1, 1], [0.1, 0.4, 0.4, 0.8, 0.3])),
                                   "y int, p double")
    auc = auc_by_group(scores, "y", "p").first()["auc"]
    assert auc == pytest.approx(0.75)
    preds = spark.createDataFrame(list(zip([1, 1, 2, 2, 3], [1, 2, 2, 2, 1])), "t int, p int")
    f1 = weighted_f1_by_group(preds, "t", "p").first()["weighted_f1"]
    assert f1 == pytest.approx(0.52)
    assert combined_score(f1, 2 * auc - 1) == pytest.approx(1.54)
    z = {r["user_id"]: r["x_z"] for r in z_scores(
        spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "user_id int, x double"),
        ["x"]).collect()}
    assert z == pytest.approx({1: -1.224745, 2: 0.0, 3: 1.224745}, abs=1e-6)
    primary = spark.createDataFrame([(10, 0.9)], "user_id int, v double")
    fallback = spark.createDataFrame([(10, 0.2), (30, 0.4)], "user_id int, v double")
    assert {r[0]: r[1] for r in prefer(primary, fallback).collect()} == {10: 0.9, 30: 0.4}


def test_results_ignore_row_order_and_partitioning(visits):
    base = sorted(profiles.request_count_stats(visits).collect())
    shuffled = visits.orderBy(F.rand(3)).repartition(5)
    assert sorted(profiles.request_count_stats(shuffled).collect()) == base
    parts = profiles.part_of_day_shares(shuffled).groupBy("user_id").agg(F.sum("share"))
    assert all(abs(r[1] - 1.0) < 1e-12 for r in parts.collect())
