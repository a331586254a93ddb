"""Approximate counts with bounded memory per task and per group.

* Heavy hitters: a frequent-items sketch (``approx_top_k``) that tracks a fixed number of tokens.
* Distinct counts: mergeable HyperLogLog sketches per domain, and theta sketches per user,
  which are exact for users with few hosts.
* Quantiles: ``percentile_approx`` (a Greenwald-Khanna style summary per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import host_tokens, tld_of

#: tokens that a sketch tracks; rarer ones may be missed or miscounted
TRACKED_TOKENS = 100_000
#: log2 of the HyperLogLog register count (2**14 registers: about 0.8% relative error)
HLL_LG_K = 14


def approx_top_host_tokens(visits: DataFrame, n: int = 2000,
                           tracked: int = TRACKED_TOKENS) -> DataFrame:
    """About the ``n`` most frequent host tokens, with estimated counts, in bounded memory."""
    tokens = (visits.where(F.col("url_host").isNotNull())
              .select(F.explode(host_tokens("url_host")).alias("token")))
    top = tokens.agg(F.expr(f"approx_top_k(token, {int(n)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("token"), F.col("t.count").alias("n_est"))


def approx_users_per_tld(visits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per TLD of non-null hosts, from mergeable HLL sketches."""
    return (visits.where(F.col("url_host").isNotNull())
            .select(tld_of("url_host").alias("tld"), "user_id")
            .groupBy("tld")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
                 .cast("double").alias("users_est")))


def approx_distinct_hosts_per_user(visits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null hosts per user (0 when all are null)."""
    return (visits.groupBy("user_id")
            .agg(F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("url_host", lg_k)),
                            F.lit(0)).cast("double").alias("hosts_est")))


def approx_request_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``request_cnt`` per part of day (null a group)."""
    q = F.percentile_approx("request_cnt", [0.5, 0.9, 0.99], accuracy)
    return (visits.groupBy("part_of_day")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("part_of_day", "rows",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))

