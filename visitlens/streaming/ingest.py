"""Validated, exactly-once ingestion of delivered visit files.

Delivered files are read as a file stream with the declared schema, oldest file first,
so new deliveries are picked up incrementally and a stopped run resumes from its
checkpoint. Valid rows go to a Parquet table partitioned by ``date``; failing rows go
to a quarantine table with the reason. Both outputs use Spark's file sink, whose
commit log makes every micro-batch land exactly once, even when a batch is retried
after a failure: readers of the table path see only committed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitlens.sources.tables import VISIT_COLUMNS, VISITS_SCHEMA

#: columns that must be present, in the order their absence is reported
REQUIRED = ("user_id", "visit_seq", "date", "loaded_at", "request_cnt")
#: dates that a task writes side by side; it sorts the rows of further ones
OPEN_DATES = 100
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def stream_location(spark: SparkSession, path: str) -> str:
    """A path the file stream can watch: a folder or glob as is; a single file becomes a
    glob that matches only that file (the stream source needs a folder or a pattern)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_visit_stream(spark: SparkSession, location: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Delivered visit files as a stream with the declared schema, oldest file first."""
    reader = spark.readStream.schema(VISITS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_location(spark, location))


def reject_reason() -> Column:
    """Why a row fails validation, or null when it passes."""
    out = F.when(F.col("request_cnt") < 0, F.lit("negative request_cnt"))
    for name in reversed(REQUIRED):
        out = F.when(F.col(name).isNull(), F.lit(f"null {name}")).otherwise(out)
    return out


def reject_reasons() -> Column:
    """All reasons why a row fails validation, as an array that is empty when it passes."""
    found = [F.when(F.col(name).isNull(), F.lit(f"null_{name}")) for name in REQUIRED]
    found.append(F.when(F.col("request_cnt") < 0, F.lit("negative_request_cnt")))
    return F.array_compact(F.array(*found))


def cleaned(df: DataFrame) -> DataFrame:
    """The visit columns unchanged, except that a NaN price becomes null."""
    return df.select(*[
        F.when(F.isnan("price"), F.lit(None).cast("double")).otherwise(F.col("price"))
        .alias("price") if c == "price" else F.col(c)
        for c in VISIT_COLUMNS])


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, quarantined rows)`` of a batch or stream; the latter with their first
    ``reject_reason`` and all ``reject_reasons``."""
    checked = df.withColumn("reject_reason", reject_reason()).withColumn("reject_reasons", reject_reasons())
    valid = cleaned(checked.where(F.col("reject_reason").isNull()))
    bad = checked.where(F.col("reject_reason").isNotNull())
    return valid, bad


def start_ingest(spark: SparkSession, location: str, table_path: str, quarantine_path: str,
                 checkpoint_path: str, files_per_batch: int | None = None,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start the two sink queries (table and quarantine) over the delivered files.

    With ``available_now`` the queries process what is delivered and stop; otherwise
    they keep watching ``location``. Restarting with the same ``checkpoint_path``
    resumes where the previous run stopped.
    """
    valid, bad = split_valid(read_visit_stream(spark, location, files_per_batch))
    queries = []
    for name, df, path, parts in (("table", valid, table_path, ["date"]),
                                  ("quarantine", bad, quarantine_path, [])):
        writer = (df.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/{name}")
                  .outputMode("append"))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries


def run_ingest(spark: SparkSession, location: str, table_path: str, quarantine_path: str,
               checkpoint_path: str, files_per_batch: int | None = None) -> None:
    """Ingest everything delivered so far and wait for both queries to finish.

    Meanwhile a task may write up to :data:`OPEN_DATES` dates side by side. Otherwise it would sort
    all its rows by date first, which takes memory, and then disk, for the rows uncompressed.
    """
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, max(OPEN_DATES, int(before)))
    try:
        for q in start_ingest(spark, location, table_path, quarantine_path, checkpoint_path,
                              files_per_batch, available_now=True):
            q.awaitTermination()
    finally:
        spark.conf.set(_WRITERS, before)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of an ingested table, in the declared column order."""
    return spark.read.schema(VISITS_SCHEMA).parquet(table_path).select(*VISIT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    schema = T.StructType([*VISITS_SCHEMA.fields, T.StructField("reject_reason", T.StringType()),
                           T.StructField("reject_reasons", T.ArrayType(T.StringType()))])
    return spark.read.schema(schema).parquet(quarantine_path)


def quarantine_report(visits: DataFrame, quarantine: DataFrame) -> DataFrame:
    """``load_day, reason, rows, delivered, share``: rows set aside per day and reason.

    Both arguments are tables that ingestion wrote. A row counts under each of its reasons;
    ``delivered`` counts all rows of the day, valid ones included, and rows without ``loaded_at``
    form a group of their own.
    """
    day = F.to_date("loaded_at").alias("load_day")
    reasons = (quarantine.select(day, F.explode("reject_reasons").alias("reason"))
               .groupBy("load_day", "reason").agg(F.count(F.lit(1)).alias("rows")))
    delivered = (visits.select(day).unionAll(quarantine.select(day))
                 .groupBy(F.col("load_day").alias("_day")).agg(F.count(F.lit(1)).alias("delivered")))
    return reasons.join(delivered, reasons["load_day"].eqNullSafe(delivered["_day"])).select(
        "load_day", "reason", "rows", "delivered", (F.col("rows") / F.col("delivered")).alias("share"))


QUARANTINE_REPORT_SQL = """
WITH d AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, list_filter([
           CASE WHEN user_id IS NULL THEN 'null_user_id' END, CASE WHEN visit_seq IS NULL THEN 'null_visit_seq' END,
           CASE WHEN date IS NULL THEN 'null_date' END, CASE WHEN loaded_at IS NULL THEN 'null_loaded_at' END,
           CASE WHEN request_cnt IS NULL THEN 'null_request_cnt' END,
           CASE WHEN request_cnt < 0 THEN 'negative_request_cnt' END], lambda x: x IS NOT NULL) AS reasons
  FROM visit_deliveries),
n AS (SELECT load_day, count(*) AS delivered FROM d GROUP BY load_day),
r AS (SELECT load_day, unnest(reasons) AS reason FROM d)
SELECT r.load_day, reason, count(*) AS rows, delivered, count(*) / delivered AS share
FROM r JOIN n ON r.load_day IS NOT DISTINCT FROM n.load_day GROUP BY r.load_day, reason, delivered
"""


VISITS_INGEST_SQL = """
SELECT user_id, visit_seq, url_host, request_cnt, date, part_of_day, cpe_manufacturer_name,
       cpe_model_name, cpe_type_cd, cpe_model_os_type,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       region_name, city_name, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM visits
WHERE user_id IS NOT NULL AND visit_seq IS NOT NULL AND date IS NOT NULL
  AND loaded_at IS NOT NULL AND request_cnt IS NOT NULL AND request_cnt >= 0
"""
