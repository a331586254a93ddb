"""Simple baselines and feature screens: yardsticks that learned models must beat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.datasets import age_labels, gender_labels
from visitlens.operators.enrich import first_location
from visitlens.operators.metrics import EPS, auc_by_group, weighted_f1_by_group

#: features screened by :func:`feature_gender_gini`, in output order
SCREENED_FEATURES = ("request_sum", "request_mean", "request_max", "night_share")


def simple_user_features(visits: DataFrame) -> DataFrame:
    """Request sum, mean and max per user, and the share of night rows among rows with a part of day."""
    return visits.groupBy("user_id").agg(
        F.sum("request_cnt").cast("double").alias("request_sum"),
        (F.sum("request_cnt") / F.count(F.lit(1))).alias("request_mean"),
        F.max("request_cnt").cast("double").alias("request_max"),
        F.coalesce(F.try_divide(F.count_if(F.col("part_of_day") == "night"),
                                F.count("part_of_day")).cast("double"),
                   F.lit(0.0)).alias("night_share"))


def feature_gender_gini(visits: DataFrame, targets: DataFrame) -> DataFrame:
    """AUC and Gini of each screened feature against ``is_male``, over labelled users with visits."""
    users = gender_labels(targets).join(simple_user_features(visits), "user_id")
    stack = ", ".join(f"'{f}', {f}" for f in SCREENED_FEATURES)
    long = users.selectExpr("is_male", f"stack({len(SCREENED_FEATURES)}, {stack}) AS (feature, value)")
    scored = auc_by_group(long, "is_male", "value", ["feature"])
    names = (users.sparkSession.createDataFrame([(f,) for f in SCREENED_FEATURES], "feature string"))
    return (names.join(scored, "feature", "left")
            .select("feature", "auc", (2 * F.col("auc") - 1).alias("gini"),
                    F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
                    F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg")))


_LABELLED_SQL = """
f AS (SELECT user_id, CAST(sum(request_cnt) AS DOUBLE) AS request_sum,
             sum(request_cnt) / count(*) AS request_mean,
             CAST(max(request_cnt) AS DOUBLE) AS request_max,
             coalesce(count(*) FILTER (WHERE part_of_day = 'night')
                      / nullif(count(part_of_day), 0), 0.0) AS night_share
      FROM visits GROUP BY user_id),
g AS (SELECT f.*, CAST(t.is_male AS INTEGER) AS y FROM f JOIN targets t USING (user_id)
      WHERE t.is_male IN ('0', '1'))
"""


def _auc_sql(feature: str) -> str:
    """AUC from average ranks: (sum of positive ranks - P(P+1)/2) / (P x N)."""
    return f"""
SELECT '{feature}' AS feature,
       (sum(rk) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1)
            * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
         / nullif(count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0), 0) AS auc,
       count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg
FROM (SELECT y, rank() OVER (ORDER BY {feature})
                + (count(*) OVER (PARTITION BY {feature}) - 1) / 2.0 AS rk FROM g)
"""


FEATURE_GENDER_GINI_SQL = ("WITH " + _LABELLED_SQL + ", r AS ("
                           + " UNION ALL ".join(_auc_sql(f) for f in SCREENED_FEATURES)
                           + ") SELECT feature, auc, 2 * auc - 1 AS gini, n_pos, n_neg FROM r")


def region_mode_predictions(visits: DataFrame, targets: DataFrame) -> DataFrame:
    """``(user_id, age, predicted)``: each labelled user's bucket and their first region's mode.

    The mode is the commonest true bucket among labelled users of the same first region
    (null region a group of its own), ties to the smaller bucket.
    """
    users = age_labels(targets).join(first_location(visits).select("user_id", "region_name"),
                                     "user_id")
    counts = users.groupBy("region_name", "age").agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.groupBy("region_name").agg(
        F.min_by("age", F.struct((-F.col("_n")).alias("a"), F.col("age").alias("b")))
        .alias("predicted"))
    return (users.join(modes, users["region_name"].eqNullSafe(modes["region_name"]))
            .select(users["user_id"], "age", "predicted"))


def region_mode_age_f1(visits: DataFrame, targets: DataFrame) -> DataFrame:
    """Weighted F1 of predicting each labelled user's bucket as their first region's mode."""
    preds = region_mode_predictions(visits, targets)
    one = preds.sparkSession.range(1).select(F.lit(1).alias("_k"))
    f1 = weighted_f1_by_group(preds.withColumn("_k", F.lit(1)), "age", "predicted", ["_k"])
    return (one.join(f1, "_k", "left")
            .select(F.col("weighted_f1"), F.coalesce("n", F.lit(0)).cast("long").alias("n")))


_AGE_USERS_SQL = """
a AS (SELECT t.user_id, CASE WHEN age >= 19 AND age <= 25 THEN 1 WHEN age >= 26 AND age <= 35 THEN 2
             WHEN age >= 36 AND age <= 45 THEN 3 WHEN age >= 46 AND age <= 55 THEN 4
             WHEN age >= 56 AND age <= 65 THEN 5 WHEN age >= 66 THEN 6 END AS c
      FROM targets t WHERE NOT isnan(age)),
fr AS (SELECT user_id, arg_min(struct_pack(r := region_name), visit_seq).r AS region
       FROM visits GROUP BY user_id),
u AS (SELECT a.user_id, a.c, fr.region FROM a JOIN fr USING (user_id) WHERE a.c IS NOT NULL),
m AS (SELECT region, arg_min(c, struct_pack(x := -n, y := c)) AS p
      FROM (SELECT region, c, count(*) AS n FROM u GROUP BY ALL) GROUP BY region),
pr AS (SELECT u.user_id, u.c, m.p FROM u JOIN m ON u.region IS NOT DISTINCT FROM m.region),
cls AS (SELECT c, count(*) AS support, count(*) FILTER (WHERE c = p) AS tp FROM pr GROUP BY c),
pc AS (SELECT p AS c, count(*) AS predicted FROM pr GROUP BY p),
f1 AS (SELECT sum(support * coalesce(2.0 * tp / (support + coalesce(predicted, 0)), 0))
              / sum(support) AS weighted_f1, sum(support) AS n
       FROM cls LEFT JOIN pc USING (c))
"""

REGION_MODE_AGE_F1_SQL = ("WITH " + _AGE_USERS_SQL
                          + "SELECT weighted_f1, CAST(coalesce(n, 0) AS BIGINT) AS n FROM f1")


def age_prior_log_loss(visits: DataFrame, targets: DataFrame) -> DataFrame:
    """Cross-entropy of predicting each labelled user's bucket with the overall class shares."""
    users = age_labels(targets).join(visits.select("user_id").distinct(), "user_id", "left_semi")
    per_class = users.groupBy("age").agg(F.count(F.lit(1)).alias("_n"))
    one = users.sparkSession.range(1).select(F.lit(1).alias("_k"))
    totals = per_class.withColumn("_k", F.lit(1)).groupBy("_k").agg(
        F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("_classes"),
        F.collect_list(F.col("_n")).alias("_sizes"))
    loss = F.aggregate(
        "_sizes", F.lit(0.0),
        lambda acc, n: acc + n * -F.log(F.greatest(n / F.col("_total"), F.lit(EPS))))
    return (one.join(totals, "_k", "left")
            .select(F.when(F.col("_total") > 0, loss / F.col("_total")).alias("log_loss"),
                    F.coalesce("_total", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("_classes", F.lit(0)).cast("int").alias("classes")))


AGE_PRIOR_LOG_LOSS_SQL = """
WITH a AS (SELECT user_id, CASE WHEN age >= 19 AND age <= 25 THEN 1 WHEN age >= 26 AND age <= 35 THEN 2
             WHEN age >= 36 AND age <= 45 THEN 3 WHEN age >= 46 AND age <= 55 THEN 4
             WHEN age >= 56 AND age <= 65 THEN 5 WHEN age >= 66 THEN 6 END AS c
           FROM targets WHERE NOT isnan(age) AND user_id IN (SELECT user_id FROM visits)),
k AS (SELECT c, count(*) AS n FROM a WHERE c IS NOT NULL GROUP BY c),
t AS (SELECT sum(n) AS total, count(*) AS classes FROM k)
SELECT CASE WHEN t.total > 0 THEN
            (SELECT sum(-n * ln(greatest(n / t.total, 1e-15))) FROM k) / t.total END AS log_loss,
       CAST(coalesce(t.total, 0) AS BIGINT) AS n, CAST(t.classes AS INTEGER) AS classes
FROM t
"""


def baseline_competition_score(visits: DataFrame, targets: DataFrame) -> DataFrame:
    """2 x weighted F1 of the region-mode age baseline + Gini of night share for gender."""
    f1 = region_mode_age_f1(visits, targets).select("weighted_f1")
    users = gender_labels(targets).join(simple_user_features(visits), "user_id")
    gini = (auc_by_group(users.withColumn("_k", F.lit(1)), "is_male", "night_share", ["_k"])
            .select((2 * F.col("auc") - 1).alias("gini")))
    one = visits.sparkSession.range(1).select(F.lit(1).alias("_k"))
    return (one.crossJoin(f1).join(gini.withColumn("_k", F.lit(1)), "_k", "left")
            .select("weighted_f1", "gini",
                    (2 * F.col("weighted_f1") + F.col("gini")).alias("score")))


BASELINE_COMPETITION_SCORE_SQL = ("WITH " + _LABELLED_SQL + "," + _AGE_USERS_SQL + """,
gi AS (SELECT 2 * auc - 1 AS gini FROM (""" + _auc_sql("night_share") + """))
SELECT weighted_f1, gini, 2 * weighted_f1 + gini AS score FROM f1, gi
""")
