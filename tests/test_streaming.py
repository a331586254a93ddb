"""Ingest, streaming and upsert laws: exact results, resume and replay without double counts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from visitlens.sources import read_visits
from visitlens.streaming import activity, ingest, jobs, state

FOLDER = "odd"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), FOLDER)


@pytest.fixture(scope="module")
def deliveries(spark, folder):
    """The odd visit table cut into four files by load order, in two delivery rounds."""
    visits = read_visits(spark, os.path.join(folder, "visits.parquet"))
    root = tempfile.mkdtemp(prefix="deliveries-")
    ranked = visits.withColumn("_q", F.ntile(4).over(Window.orderBy("loaded_at", "visit_seq")))
    rounds = []
    for part in range(1, 5):
        out = os.path.join(root, f"round{part}")
        ranked.where(F.col("_q") == part).drop("_q").coalesce(1).write.parquet(out)
        rounds.append(out)
    return rounds


def _deliver(rounds, upto, target):
    """Copy the first ``upto`` delivery files into ``target`` in load order."""
    os.makedirs(target, exist_ok=True)
    for i, src in enumerate(rounds[:upto]):
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"delivery-{i:03d}.parquet")
                if not os.path.exists(dst):
                    with open(os.path.join(src, name), "rb") as a, open(dst, "wb") as b:
                        b.write(a.read())
                    os.utime(dst, (1_000_000 + i, 1_000_000 + i))


def test_ingest_splits_and_resumes(spark, folder, deliveries):
    work = tempfile.mkdtemp(prefix="ingest-")
    drop = os.path.join(work, "in")
    _deliver(deliveries, 2, drop)
    args = (f"{work}/table", f"{work}/quarantine", f"{work}/ckpt")
    ingest.run_ingest(spark, drop, *args, files_per_batch=1)
    _deliver(deliveries, 4, drop)
    ingest.run_ingest(spark, drop, *args, files_per_batch=1)
    ingest.run_ingest(spark, drop, *args, files_per_batch=1)
    table = ingest.read_ingested(spark, f"{work}/table")
    assert_same_rows(table, ingest.VISITS_INGEST_SQL, folder)
    bad = spark.read.parquet(f"{work}/quarantine")
    total = read_visits(spark, os.path.join(folder, "visits.parquet")).count()
    assert table.count() + bad.count() == total
    assert bad.where(F.col("reject_reason").isNull()).count() == 0


@pytest.mark.parametrize("job,sql", [
    (jobs.streaming_request_stats, state.STREAMING_REQUEST_STATS_SQL),
    (jobs.streaming_token_counts, state.STREAMING_TOKEN_COUNTS_SQL),
    (jobs.streaming_part_of_day_shares, state.STREAMING_PART_OF_DAY_SHARES_SQL),
    (jobs.streaming_daily_host_counts, state.STREAMING_DAILY_HOST_COUNTS_SQL),
])
def test_stream_restart_equals_batch(spark, folder, deliveries, job, sql):
    work = tempfile.mkdtemp(prefix="stream-")
    drop = os.path.join(work, "in")
    _deliver(deliveries, 1, drop)
    job(spark, drop, f"{work}/out")
    _deliver(deliveries, 3, drop)
    job(spark, drop, f"{work}/out")
    _deliver(deliveries, 4, drop)
    result = job(spark, drop, f"{work}/out")
    assert_same_rows(result, sql, folder)


def test_upsert_merges_each_day_once(spark, folder):
    visits = read_visits(spark, os.path.join(folder, "visits.parquet"))
    work = tempfile.mkdtemp(prefix="activity-")
    days = activity.pending_days(visits, {})
    first, rest = days[: len(days) // 2], days[len(days) // 2:]
    activity.merge_days(visits, work, first)
    activity.merge_days(visits, work, first[:3])
    assert activity.merge_days(visits, work) == rest
    assert activity.merge_days(visits, work) == []
    assert_same_rows(activity.activity_table(spark, work), activity.USER_ACTIVITY_UPSERT_SQL,
                     folder)


def test_ingest_quarantines_each_reason(spark):
    import datetime as dt

    from visitlens.sources.tables import VISITS_SCHEMA

    day = dt.date(2024, 1, 2)
    at = dt.datetime(2024, 1, 2, 10, 0, 0)
    good = (1, 1, "a.ru", 3, day, "day", "Apple", "m", "smartphone", "iOS", float("nan"),
            "r", "c", at)
    # made-up deliveries: one valid row (NaN price) and one row per failure reason
    bad = [
        ((None,) + good[1:], "null user_id"),
        (good[:1] + (None,) + good[2:], "null visit_seq"),
        (good[:4] + (None,) + good[5:], "null date"),
        (good[:13] + (None,), "null loaded_at"),
        (good[:3] + (None,) + good[4:], "null request_cnt"),
        (good[:3] + (-1,) + good[4:], "negative request_cnt"),
    ]
    work = tempfile.mkdtemp(prefix="ingest-bad-")
    rows = [good, good] + [r for r, _ in bad]
    spark.createDataFrame(rows, VISITS_SCHEMA).coalesce(1).write.parquet(f"{work}/in")
    ingest.run_ingest(spark, f"{work}/in", f"{work}/table", f"{work}/q", f"{work}/ckpt")
    table = ingest.read_ingested(spark, f"{work}/table").collect()
    assert len(table) == 2 and all(r["price"] is None for r in table)
    reasons = sorted(r["reject_reason"] for r in spark.read.parquet(f"{work}/q").collect())
    assert reasons == sorted(reason for _, reason in bad)


def test_a_load_day_that_is_still_filling_is_merged_again(spark, sf_small, tmp_path):
    visits = spark.read.parquet(f"{sf_small}/visits.parquet")
    first = visits.where("visit_seq % 2 = 0")
    table = str(tmp_path / "activity")
    assert activity.merge_days(first, table)
    assert activity.merge_days(visits, table)
    assert spark.read.parquet(f"{table}/days").agg({"rows": "sum"}).first()[0] == visits.count()


def test_deliveries_out_of_load_order_lose_no_acceptable_row(spark, tmp_path):
    import datetime as dt

    from visitlens.sources.tables import VISITS_SCHEMA

    day = dt.date(2024, 1, 2)
    last = dt.datetime(2024, 1, 6)

    def row(seq, loaded_at):
        return (1, seq, "a.ru", 3, day, "day", "Apple", "m", "smartphone", "iOS", 1.0, "r", "c", loaded_at)

    # made-up deliveries: the second and the fourth hold rows loaded days before the one ahead
    loads = [[dt.datetime(2024, 1, 5), last], [dt.datetime(2024, 1, 2, 9)],
             [last + dt.timedelta(seconds=1), dt.datetime(2024, 1, 9)], [dt.datetime(2024, 1, 3)]]
    out, drop = str(tmp_path / "out"), tmp_path / "in"
    drop.mkdir()
    accepted = [2, 3, 3, 4]
    for k, times in enumerate(loads):
        part = str(tmp_path / f"part{k}")
        spark.createDataFrame([row(10 * k + i, t) for i, t in enumerate(times)], VISITS_SCHEMA).coalesce(1).write.parquet(part)
        _deliver([part], 1, str(tmp_path / f"one{k}"))
        target = drop / f"delivery-{k}.parquet"
        target.write_bytes((tmp_path / f"one{k}" / "delivery-000.parquet").read_bytes())
        os.utime(target, (1_000_000 + k, 1_000_000 + k))
        got = jobs.streaming_daily_host_counts(spark, str(drop), out).collect()
        assert [(r["date"], r["url_host"], r["rows"], r["requests"]) for r in got] == [
            (day, "a.ru", accepted[k], 3 * accepted[k])]
        # the day closes with the third delivery; the fourth corrects it
        assert os.path.exists(f"{out}/closed") == (k >= 2)
        if k >= 2:
            assert spark.read.parquet(f"{out}/closed").first()["rows"] == accepted[k]
    assert state.too_late_rows(spark, f"{out}/updates").first()["too_late_rows"] == 2


def test_ingest_writes_dates_side_by_side(spark, monkeypatch):
    """Otherwise each task sorts its rows by date, in memory that grows with the rows."""
    setting, during = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    monkeypatch.setattr(ingest, "start_ingest", lambda *a, **k: during.append(int(spark.conf.get(setting))) or [])
    ingest.run_ingest(spark, "in", "table", "quarantine", "checkpoint")
    assert during == [ingest.OPEN_DATES]
    assert spark.conf.get(setting) == before
