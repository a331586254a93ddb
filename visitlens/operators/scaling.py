"""Standard scores of per-user statistics over a chosen user set.

The mean and population deviation of each column come from one global aggregate (a
single row, broadcast back), so scaling costs one extra pass and no shuffle of the
users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.profiles import request_count_stats

#: request statistics that the classifiers read, in output order
REQUEST_FEATURES = ("request_sum", "request_mean", "request_min", "request_max",
                    "request_share")


def z_scores(df: DataFrame, columns, key: str = "user_id", suffix: str = "_z") -> DataFrame:
    """``(x - mean) / std_pop`` per column; a constant column gives 0, nulls stay null
    and are left out of the mean and deviation."""
    columns = list(columns)
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    out = [F.col(key)]
    for c in columns:
        s = F.col(f"_s_{c}")
        z = F.when(s == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / s)
        out.append(F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                   .otherwise(z).cast("double").alias(f"{c}{suffix}"))
    return df.crossJoin(F.broadcast(stats)).select(*out)


def standardized_request_features(visits: DataFrame, targets: DataFrame,
                                  submit_ids: DataFrame) -> DataFrame:
    """Request statistics z-scored over the labelled and scoring users found in the log.

    Totals for the share come from the whole log; the scaling set is the distinct ids
    of ``targets`` and ``submit_ids`` (labels are not read).
    """
    users = targets.select("user_id").unionByName(submit_ids.select("user_id")).distinct()
    stats = request_count_stats(visits).join(users, "user_id", "left_semi")
    return z_scores(stats, REQUEST_FEATURES)


STANDARDIZED_REQUEST_FEATURES_SQL = """
WITH u AS (
  SELECT user_id, sum(request_cnt) AS request_sum, sum(request_cnt) / count(*) AS request_mean,
         min(request_cnt) AS request_min, max(request_cnt) AS request_max
  FROM visits GROUP BY user_id),
t AS (SELECT sum(request_cnt) AS tot FROM visits),
s AS (
  SELECT u.*, CASE WHEN tot = 0 THEN NULL ELSE request_sum / tot END AS request_share
  FROM u, t
  WHERE user_id IN (SELECT user_id FROM targets UNION SELECT user_id FROM submit_ids)),
m AS (
  SELECT avg(request_sum) a1, stddev_pop(request_sum) s1, avg(request_mean) a2,
         stddev_pop(request_mean) s2, avg(request_min) a3, stddev_pop(request_min) s3,
         avg(request_max) a4, stddev_pop(request_max) s4, avg(request_share) a5,
         stddev_pop(request_share) s5
  FROM s)
SELECT user_id,
  CASE WHEN s1 = 0 THEN 0.0 ELSE (request_sum - a1) / s1 END AS request_sum_z,
  CASE WHEN s2 = 0 THEN 0.0 ELSE (request_mean - a2) / s2 END AS request_mean_z,
  CASE WHEN s3 = 0 THEN 0.0 ELSE (request_min - a3) / s3 END AS request_min_z,
  CASE WHEN s4 = 0 THEN 0.0 ELSE (request_max - a4) / s4 END AS request_max_z,
  CASE WHEN request_share IS NULL THEN NULL WHEN s5 = 0 THEN 0.0
       ELSE (request_share - a5) / s5 END AS request_share_z
FROM s, m
"""
