"""Running per-key figures over the visit stream.

Most jobs are stateful streaming queries whose state and progress live in their
checkpoint. Updated keys of every micro-batch are written to ``<out>/batch_id=<n>``
with overwrite, so a batch replayed after a failure rewrites the same folder and
never double counts. :func:`latest` reads the current value of every key (the row of
its newest batch) with one partial aggregation, no window and no driver work.

* request statistics per user: rows, sum, min and max of ``request_cnt``;
* host token counts;
* rows per ``(user, part of day)``, turned into shares when read;
* rows and requests per ``(date, host)`` for rows loaded at most three days after the
  end of their date. These add up over batches, so every batch writes its own sums and
  no state is kept: deliveries may arrive in any order without losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions import host_tokens
from visitlens.plans.jobs import path_exists
from visitlens.session import cut_lineage

#: days after the end of a row's date during which the row is still accepted
ACCEPT_DAYS = 3


def request_stats_updates(stream: DataFrame) -> DataFrame:
    return stream.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("request_cnt").alias("request_sum"),
        F.min("request_cnt").alias("request_min"),
        F.max("request_cnt").alias("request_max"))


def token_count_updates(stream: DataFrame) -> DataFrame:
    tokens = (stream.where(F.col("url_host").isNotNull())
              .select(F.explode(host_tokens("url_host")).alias("token")))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def part_of_day_count_updates(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("part_of_day").isNotNull())
            .groupBy("user_id", "part_of_day").agg(F.count(F.lit(1)).alias("n")))


def accept_limit(date_col: str = "date", days: int = ACCEPT_DAYS):
    """Latest accepted ``loaded_at`` of a row: the end of its date plus ``days`` days."""
    return F.timestamp_seconds(
        (F.unix_date(F.col(date_col)) + (days + 1)).cast("long") * 86400)


def daily_host_partials(batch: DataFrame) -> DataFrame:
    """Rows and requests per date, host and verdict, and the latest load time among them.

    Acceptance is decided per row from its own ``loaded_at``, so it depends neither on
    batch boundaries nor on the order of deliveries.
    """
    return (batch.groupBy("date", "url_host", (F.col("loaded_at") > accept_limit()).alias("too_late"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("request_cnt").alias("requests"),
                 F.max("loaded_at").alias("last_loaded")))


def _batch_writer(out_path: str, per_batch=None):
    out_path = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = per_batch(batch) if per_batch else batch
        out.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def start_updates(updates: DataFrame, out_path: str, checkpoint_path: str,
                  available_now: bool = True, per_batch=None) -> StreamingQuery:
    """Write each micro-batch's updated keys to ``out_path/batch_id=<n>``.

    ``per_batch`` is applied to every micro-batch first, for figures that add up over
    batches and so need no state.
    """
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_batch_writer(out_path, per_batch)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest(spark: SparkSession, out_path: str, keys, schema: str | None = None) -> DataFrame:
    """The newest row of every key across the written batches."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(out_path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def request_stats(spark: SparkSession, out_path: str) -> DataFrame:
    cur = latest(spark, out_path, ["user_id"])
    return cur.select("user_id", F.col("rows").cast("long"), F.col("request_sum").cast("long"),
                      F.col("request_min").cast("long"), F.col("request_max").cast("long"),
                      (F.col("request_sum") / F.col("rows")).alias("request_mean"))


def token_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return latest(spark, out_path, ["token"]).select("token", F.col("n").cast("long"))


def part_of_day_shares(spark: SparkSession, out_path: str) -> DataFrame:
    cur = latest(spark, out_path, ["user_id", "part_of_day"])
    per_user = Window.partitionBy("user_id")
    return cur.select("user_id", "part_of_day",
                      (F.col("n") / F.sum("n").over(per_user)).alias("share"))


def daily_host_counts(spark: SparkSession, out_path: str, closed_only: bool = False) -> DataFrame:
    """Counts per ``(date, url_host)`` over all batches; ``closed_only`` keeps the closed days.

    A day is closed once some row was loaded after the day's acceptance limit.
    """
    partials = spark.read.parquet(out_path)
    if closed_only:
        clock = partials.agg(F.max("last_loaded").alias("clock"))
        partials = partials.join(F.broadcast(clock), accept_limit() < F.col("clock"))
    return (partials.where(~F.col("too_late") & F.col("url_host").isNotNull())
            .groupBy("date", "url_host")
            .agg(F.sum("rows").alias("rows"), F.sum("requests").alias("requests")))


def emit_closed_days(spark: SparkSession, out_path: str, closed_path: str) -> None:
    """Write each closed day's counts to ``closed_path/date=<day>``.

    A day is written when it has closed, and again only if acceptable rows of it were
    delivered out of order since. A repeated call changes nothing.
    """
    counts = daily_host_counts(spark, out_path, closed_only=True)
    totals = lambda df: df.groupBy("date").agg(F.sum("rows").alias("n"))
    due = totals(counts)
    if path_exists(spark, closed_path):
        due = due.join(totals(spark.read.parquet(closed_path)), ["date", "n"], "left_anti")
    due = cut_lineage(due.select("date"))
    if not due.isEmpty():
        (counts.join(due, "date", "left_semi").repartitionByRange("date", "url_host")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(closed_path))


def too_late_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows rejected as too late, per date."""
    return (spark.read.parquet(out_path).where("too_late").groupBy("date")
            .agg(F.sum("rows").alias("too_late_rows")))


STREAMING_REQUEST_STATS_SQL = """
SELECT user_id, count(*) AS rows, CAST(sum(request_cnt) AS BIGINT) AS request_sum,
       min(request_cnt) AS request_min, max(request_cnt) AS request_max,
       sum(request_cnt) / count(*) AS request_mean
FROM visits GROUP BY user_id
"""

STREAMING_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n
FROM (SELECT unnest(string_split(url_host, '.')[1:len(string_split(url_host, '.')) - 1])
             AS token
      FROM visits WHERE url_host IS NOT NULL)
GROUP BY token
"""

STREAMING_PART_OF_DAY_SHARES_SQL = """
WITH c AS (SELECT user_id, part_of_day, count(*) AS n FROM visits
           WHERE part_of_day IS NOT NULL GROUP BY 1, 2)
SELECT user_id, part_of_day, n / sum(n) OVER (PARTITION BY user_id) AS share FROM c
"""

STREAMING_DAILY_HOST_COUNTS_SQL = """
SELECT date, url_host, count(*) AS rows, CAST(sum(request_cnt) AS BIGINT) AS requests
FROM visits
WHERE url_host IS NOT NULL
  AND loaded_at <= CAST(date + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY date, url_host
"""
