"""A per-user activity table maintained by merging each load day's rows.

A load day is the UTC date of ``loaded_at``. Merging a day writes that day's per-user
figures to its own partition ``load_date=<day>`` with dynamic overwrite, then records
the day in the log of merged days. The table is the fold of all merged days per user
(sums, minimums and maximums, which do not depend on merge order):

* merging a day twice rewrites the same partition, so nothing is counted twice;
* a run stopped after writing a day but before logging it merges the day again on
  restart, with the same effect;
* a day's work touches only that day's rows, and many pending days merge in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions import utc_date
from visitlens.plans.jobs import path_exists

PER_DAY_SCHEMA = ("user_id bigint, rows bigint, requests bigint, first_date date, "
                  "last_date date, last_loaded_at timestamp, load_date date")


def merged_days(spark: SparkSession, table_path: str) -> dict:
    """Merged load days with the most rows that each was merged with."""
    log = f"{table_path.rstrip('/')}/merged_days"
    if not path_exists(spark, log):
        return {}
    rows = spark.read.parquet(log).groupBy("load_date").agg(F.max("rows"))
    return {r[0]: r[1] for r in rows.collect()}


def pending_days(visits: DataFrame, done: dict) -> list:
    """Load days of ``visits`` that are not merged yet, or have got more rows since."""
    days = visits.groupBy(utc_date("loaded_at").alias("d")).count().collect()
    return sorted(r["d"] for r in days if r["d"] is not None and r["count"] > done.get(r["d"], 0))


def merge_days(visits: DataFrame, table_path: str, days=None) -> list:
    """Merge the given load days (default: every pending day) and log them as merged."""
    spark = visits.sparkSession
    root = table_path.rstrip("/")
    todo = sorted(days) if days is not None else pending_days(visits, merged_days(spark, root))
    if not todo:
        return []
    day = utc_date("loaded_at")
    per_day = (visits.where(day.isin(todo))
               .groupBy(day.alias("load_date"), "user_id")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum("request_cnt").cast("long").alias("requests"),
                    F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                    F.max("loaded_at").alias("last_loaded_at")))
    (per_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(f"{root}/days"))
    log = (spark.read.parquet(f"{root}/days").where(F.col("load_date").isin(todo))
           .groupBy("load_date").agg(F.sum("rows").alias("rows")).coalesce(1))
    log.write.mode("append").parquet(f"{root}/merged_days")
    return todo


def activity_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per user over all merged days."""
    days = spark.read.schema(PER_DAY_SCHEMA).parquet(f"{table_path.rstrip('/')}/days")
    return days.groupBy("user_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("requests").cast("long").alias("requests"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.max("last_loaded_at").alias("last_loaded_at"))


USER_ACTIVITY_UPSERT_SQL = """
SELECT user_id, count(*) AS rows, CAST(sum(request_cnt) AS BIGINT) AS requests,
       min(date) AS first_date, max(date) AS last_date,
       CAST(max(loaded_at) AS TIMESTAMP) AS last_loaded_at
FROM visits GROUP BY user_id
"""
