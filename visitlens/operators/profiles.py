"""Per-user profile blocks computed from the visit log.

Each block is one aggregation keyed by ``user_id`` (or ``user_id`` and a category).
Aggregations are partial before the shuffle, so a user holding a large share of the
log costs one partial row per task, never one task holding all of that user's rows.
Shares divide by a per-user total taken from the already aggregated counts with a
window per user, which holds at most one row per category.

Blocks are returned in long form ``(user_id, category, value)``; the feature matrix
turns them into vectors with a fixed, sorted category list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions import (
    MAKER_ALIASES,
    OS_ALIASES,
    canonical,
    nan_to_null,
    tld_line_clean,
    tld_of,
    weekday,
)
from visitlens.operators.joins import bounded_broadcast

#: pooling threshold of the TLD profile: a value needs more than this many rows to stay
RARE_MIN_ROWS = 10_000


def request_total(visits: DataFrame) -> DataFrame:
    """One row with ``total``: all requests of the log."""
    return visits.agg(F.sum("request_cnt").cast("long").alias("total"))


def request_count_stats(visits: DataFrame, total: DataFrame | None = None) -> DataFrame:
    """Sum, mean, min and max of ``request_cnt`` per user, and the user's share of all requests.

    Every delivered row counts, copies included. The share is null when the log holds
    no requests at all. ``total`` takes the place of the log's own :func:`request_total`,
    so that users of another load are measured against the log a model was fitted on.
    """
    per_user = visits.groupBy("user_id").agg(
        F.sum("request_cnt").alias("request_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("request_cnt").alias("request_min"),
        F.max("request_cnt").alias("request_max"),
    )
    # the total comes straight from the log: one column, partial sums, a one-row exchange
    total = request_total(visits) if total is None else total
    return (per_user.crossJoin(F.broadcast(total.select(F.col("total").alias("_total"))))
            .select(
                "user_id",
                F.col("request_sum").cast("long").alias("request_sum"),
                (F.col("request_sum") / F.col("_rows")).alias("request_mean"),
                F.col("request_min").cast("long").alias("request_min"),
                F.col("request_max").cast("long").alias("request_max"),
                F.try_divide(F.col("request_sum").cast("double"),
                             F.nullif(F.col("_total"), F.lit(0))).alias("request_share"),
            ))


REQUEST_COUNT_STATS_SQL = """
WITH u AS (
  SELECT user_id, sum(request_cnt) AS s, count(*) AS n,
         min(request_cnt) AS mn, max(request_cnt) AS mx
  FROM visits GROUP BY user_id),
t AS (SELECT sum(request_cnt) AS tot FROM visits)
SELECT user_id, CAST(s AS BIGINT) AS request_sum, s / n AS request_mean,
       mn AS request_min, mx AS request_max,
       CASE WHEN tot = 0 THEN NULL ELSE s / tot END AS request_share
FROM u, t
"""


def category_shares(visits: DataFrame, value: Column, name: str) -> DataFrame:
    """Share of each user's rows per non-null value of ``value``.

    Rows whose value is null count in neither numerator nor denominator; a user with
    only null values gets no row. Each row weighs once, whatever its request count.
    """
    counts = (visits.select("user_id", value.alias(name))
              .where(F.col(name).isNotNull())
              .groupBy("user_id", name).agg(F.count(F.lit(1)).alias("_n")))
    per_user = Window.partitionBy("user_id")
    return counts.select("user_id", name,
                         (F.col("_n") / F.sum("_n").over(per_user)).alias("share"))


def category_flags(visits: DataFrame, value: Column, name: str) -> DataFrame:
    """Distinct ``(user_id, value)`` pairs with a non-null value: a multi-hot flag block."""
    return (visits.select("user_id", value.alias(name))
            .where(F.col(name).isNotNull())
            .distinct())


def part_of_day_shares(visits: DataFrame) -> DataFrame:
    """Share of each user's rows in each part of the day (null parts ignored)."""
    return category_shares(visits, F.col("part_of_day"), "part_of_day")


PART_OF_DAY_SHARES_SQL = """
WITH c AS (SELECT user_id, part_of_day, count(*) AS n FROM visits
           WHERE part_of_day IS NOT NULL GROUP BY 1, 2)
SELECT user_id, part_of_day, n / sum(n) OVER (PARTITION BY user_id) AS share FROM c
"""


def weekday_shares(visits: DataFrame) -> DataFrame:
    """Share of each user's rows per weekday, Monday 0 to Sunday 6."""
    return category_shares(visits, weekday("date"), "weekday")


WEEKDAY_SHARES_SQL = """
WITH c AS (SELECT user_id, CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*) AS n
           FROM visits WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT user_id, weekday, n / sum(n) OVER (PARTITION BY user_id) AS share FROM c
"""


def os_flags(visits: DataFrame) -> DataFrame:
    """Operating systems each user was seen with, ``Apple iOS`` merged into ``iOS``."""
    return category_flags(visits, canonical("cpe_model_os_type", OS_ALIASES), "os")


OS_FLAGS_SQL = """
SELECT DISTINCT user_id,
       CASE WHEN cpe_model_os_type = 'Apple iOS' THEN 'iOS' ELSE cpe_model_os_type END AS os
FROM visits WHERE cpe_model_os_type IS NOT NULL
"""


def device_type_flags(visits: DataFrame) -> DataFrame:
    """Device types each user was seen with, values kept exactly."""
    return category_flags(visits, F.col("cpe_type_cd"), "cpe_type_cd")


DEVICE_TYPE_FLAGS_SQL = """
SELECT DISTINCT user_id, cpe_type_cd FROM visits WHERE cpe_type_cd IS NOT NULL
"""


def manufacturer_flags(visits: DataFrame) -> DataFrame:
    """Device makers each user was seen with, maker aliases merged."""
    return category_flags(visits, canonical("cpe_manufacturer_name", MAKER_ALIASES), "maker")


MANUFACTURER_FLAGS_SQL = """
SELECT DISTINCT user_id,
       CASE WHEN cpe_manufacturer_name = 'Huawei Device Company Limited' THEN 'Huawei'
            ELSE cpe_manufacturer_name END AS maker
FROM visits WHERE cpe_manufacturer_name IS NOT NULL
"""


def region_flags(visits: DataFrame) -> DataFrame:
    """Regions each user connected from, raw names."""
    return category_flags(visits, F.col("region_name"), "region_name")


REGION_FLAGS_SQL = """
SELECT DISTINCT user_id, region_name FROM visits WHERE region_name IS NOT NULL
"""


def mean_device_price(visits: DataFrame) -> DataFrame:
    """Mean price over each user's rows with a known price (not null, not NaN); 0 if none."""
    return visits.groupBy("user_id").agg(
        F.coalesce(F.avg(nan_to_null("price")), F.lit(0.0)).alias("price_mean"))


MEAN_DEVICE_PRICE_SQL = """
SELECT user_id, coalesce(avg(CASE WHEN NOT isnan(price) THEN price END), 0.0) AS price_mean
FROM visits GROUP BY user_id
"""


def known_tlds(tld_list: DataFrame) -> DataFrame:
    """Distinct cleaned domain names from the raw list; lines that clean to nothing dropped."""
    return (tld_list.select(tld_line_clean("line").alias("tld"))
            .where(F.col("tld") != "")
            .distinct())


TLD_LIST_CLEAN_SQL = r"""
SELECT DISTINCT regexp_replace(line, '[ \t'',\x{200E}\x{200F}]', '', 'g') AS tld
FROM tld_list
WHERE regexp_replace(line, '[ \t'',\x{200E}\x{200F}]', '', 'g') <> ''
"""

#: most distinct known domains broadcast to the scan; a longer list is joined by shuffle
MAX_BROADCAST_TLDS = 100_000


def masked_tld_counts(visits: DataFrame, tld_list: DataFrame) -> DataFrame:
    """Rows per ``(user_id, tld)``: a host's TLD, or ``'unk'`` for null or unknown ones."""
    known = known_tlds(tld_list).withColumn("_known", F.lit(True))
    rows = visits.select("user_id", tld_of("url_host").alias("_raw"))
    known = bounded_broadcast(known, MAX_BROADCAST_TLDS)
    masked = (rows.join(known, rows["_raw"] == known["tld"], "left")
              .select("user_id",
                      F.when(F.col("_known"), F.col("_raw")).otherwise(F.lit("unk"))
                      .alias("tld")))
    return masked.groupBy("user_id", "tld").agg(F.count(F.lit(1)).alias("n"))


def tld_row_counts(visits: DataFrame, tld_list: DataFrame,
                   min_rows: int = RARE_MIN_ROWS) -> DataFrame:
    """Rows and users per masked TLD value, and the value it pools to (itself or ``'rare'``)."""
    per_value = (masked_tld_counts(visits, tld_list)
                 .groupBy("tld")
                 .agg(F.sum("n").cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("users")))
    return per_value.withColumn(
        "pooled", F.when(F.col("rows") > min_rows, F.col("tld")).otherwise(F.lit("rare")))


_MASKED_TLD_SQL = r"""
k AS (SELECT DISTINCT regexp_replace(line, '[ \t'',\x{200E}\x{200F}]', '', 'g') AS tld
      FROM tld_list),
m AS (SELECT v.user_id,
             CASE WHEN k.tld IS NOT NULL THEN '.' || string_split(v.url_host, '.')[-1]
                  ELSE 'unk' END AS tld
      FROM visits v LEFT JOIN k ON k.tld = '.' || string_split(v.url_host, '.')[-1]
                                AND k.tld <> '')
"""

TLD_ROW_COUNTS_SQL = "WITH " + _MASKED_TLD_SQL + """
SELECT tld, count(*) AS rows, count(DISTINCT user_id) AS users,
       CASE WHEN count(*) > 10000 THEN tld ELSE 'rare' END AS pooled
FROM m GROUP BY tld
"""


def common_tlds(tld_counts: DataFrame, min_rows: int = RARE_MIN_ROWS) -> DataFrame:
    """Masked TLD values with more than ``min_rows`` rows; all others are pooled as ``'rare'``."""
    # one row per masked value, so bounded by the known list plus 'unk'
    return (tld_counts.groupBy("tld").agg(F.sum("n").alias("_rows"))
            .where(F.col("_rows") > min_rows).select("tld"))


def tld_profile(visits: DataFrame, tld_list: DataFrame, min_rows: int = RARE_MIN_ROWS,
                common: DataFrame | None = None) -> DataFrame:
    """Per-user TLD profile: unknown TLDs masked to ``'unk'``, rare values pooled to ``'rare'``.

    ``presence`` is 1 / the user's rows for every value the user has (how the original
    feature was computed); ``share`` is the user's rows with the value / the user's rows.
    ``common`` takes the place of the log's own :func:`common_tlds`.
    """
    counts = masked_tld_counts(visits, tld_list)
    common = common_tlds(counts, min_rows) if common is None else common
    kept = common.select("tld", F.lit(True).alias("_kept"))
    pooled = (counts.join(F.broadcast(kept), "tld", "left")
              .select("user_id",
                      F.when(F.col("_kept"), F.col("tld")).otherwise(F.lit("rare")).alias("tld"),
                      "n")
              .groupBy("user_id", "tld").agg(F.sum("n").alias("n")))
    user_rows = F.sum("n").over(Window.partitionBy("user_id"))
    return pooled.select("user_id", "tld",
                         (F.lit(1.0) / user_rows).alias("presence"),
                         (F.col("n") / user_rows).alias("share"))


TLD_PROFILE_SQL = "WITH " + _MASKED_TLD_SQL + """,
r AS (SELECT tld, count(*) AS n FROM m GROUP BY tld),
p AS (SELECT m.user_id, CASE WHEN r.n > 10000 THEN m.tld ELSE 'rare' END AS tld
      FROM m JOIN r USING (tld)),
c AS (SELECT user_id, tld, count(*) AS n FROM p GROUP BY 1, 2)
SELECT user_id, tld, 1.0 / sum(n) OVER (PARTITION BY user_id) AS presence,
       n / sum(n) OVER (PARTITION BY user_id) AS share
FROM c
"""
