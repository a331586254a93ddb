"""Streaming jobs over a location of delivered visit files, run until caught up.

Each job starts its query with an available-now trigger (process what is delivered,
then stop), so the same call serves a scheduled catch-up run and a restart after a
stop: progress and state are read back from ``<out_dir>/checkpoint``. The returned
DataFrame is the job's current result read from its output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.streaming import ingest, state


def _run(updates: DataFrame, out_dir: str, per_batch=None) -> str:
    root = out_dir.rstrip("/")
    q = state.start_updates(updates, f"{root}/updates", f"{root}/checkpoint",
                            per_batch=per_batch)
    q.awaitTermination()
    return f"{root}/updates"


def visits_stream_ingest(spark: SparkSession, location: str, out_dir: str,
                         files_per_batch: int | None = 1) -> DataFrame:
    """Validated visits, appended exactly once; invalid rows land in ``<out_dir>/quarantine``."""
    root = out_dir.rstrip("/")
    ingest.run_ingest(spark, location, f"{root}/table", f"{root}/quarantine",
                      f"{root}/checkpoint", files_per_batch)
    return ingest.read_ingested(spark, f"{root}/table")


def streaming_request_stats(spark: SparkSession, location: str, out_dir: str,
                            files_per_batch: int | None = 1) -> DataFrame:
    stream = ingest.read_visit_stream(spark, location, files_per_batch)
    return state.request_stats(spark, _run(state.request_stats_updates(stream), out_dir))


def streaming_token_counts(spark: SparkSession, location: str, out_dir: str,
                           files_per_batch: int | None = 1) -> DataFrame:
    stream = ingest.read_visit_stream(spark, location, files_per_batch)
    return state.token_counts(spark, _run(state.token_count_updates(stream), out_dir))


def streaming_part_of_day_shares(spark: SparkSession, location: str, out_dir: str,
                                 files_per_batch: int | None = 1) -> DataFrame:
    stream = ingest.read_visit_stream(spark, location, files_per_batch)
    return state.part_of_day_shares(spark, _run(state.part_of_day_count_updates(stream),
                                                out_dir))


def streaming_daily_host_counts(spark: SparkSession, location: str, out_dir: str,
                                files_per_batch: int | None = 1) -> DataFrame:
    """Rows and requests per day and host; closed days are emitted to ``<out_dir>/closed``.

    :func:`visitlens.streaming.state.too_late_rows` reads the number of rows that came too
    late from ``<out_dir>/updates``.
    """
    root = out_dir.rstrip("/")
    stream = ingest.read_visit_stream(spark, location, files_per_batch)
    path = _run(stream, root, state.daily_host_partials)
    state.emit_closed_days(spark, path, f"{root}/closed")
    return state.daily_host_counts(spark, path)
