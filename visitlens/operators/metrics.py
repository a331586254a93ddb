"""Model and baseline metrics as grouped aggregations.

* Gini = 2 x ROC AUC - 1, with tied scores counting one half. AUC is computed per
  group from counts per distinct score and a running count of negatives below each
  score (range-bucketed, so a large group is not one task).
* Weighted F1: per-class F1 weighted by the true class size; a class never predicted
  has F1 0.
* Log loss: mean of ``-ln(max(p_true, 1e-15))`` over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.ordering import exclusive_running_sum

#: smallest probability used inside a logarithm
EPS = 1e-15


def auc_by_group(scored: DataFrame, label: str, score: str, group_cols=()) -> DataFrame:
    """ROC AUC of ``score`` against a 0/1 ``label`` per group, with ``n_pos``, ``n_neg``.

    AUC is null for a group holding one class only.
    """
    group_cols = list(group_cols)
    per_score = (scored.groupBy(*group_cols, F.col(score).alias("_s"))
                 .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                      F.count_if(F.col(label) == 0).alias("_neg")))
    ranked = exclusive_running_sum(per_score, ["_s"], "_neg", "_neg_below", group_cols)
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"))
    return agg.select(
        *group_cols,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        "n_pos", "n_neg")


def gini_by_group(scored: DataFrame, label: str, score: str, group_cols=()) -> DataFrame:
    """Gini = 2 x AUC - 1 per group (null when a class is missing)."""
    auc = auc_by_group(scored, label, score, group_cols)
    return auc.withColumn("gini", 2 * F.col("auc") - 1)


def weighted_f1_by_group(df: DataFrame, truth: str, predicted: str, group_cols=()) -> DataFrame:
    """Weighted F1 per group: sum over true classes of (class share) x F1 of the class."""
    group_cols = list(group_cols)
    true_side = (df.groupBy(*group_cols, F.col(truth).alias("_c"))
                 .agg(F.count(F.lit(1)).alias("_support"),
                      F.count_if(F.col(truth) == F.col(predicted)).alias("_tp")))
    pred_side = (df.groupBy(*group_cols, F.col(predicted).alias("_c"))
                 .agg(F.count(F.lit(1)).alias("_predicted")))
    per_class = true_side.join(pred_side, [*group_cols, "_c"], "left").select(
        *group_cols, "_support",
        F.coalesce(F.try_divide(2.0 * F.col("_tp"),
                                F.col("_support") + F.coalesce(F.col("_predicted"), F.lit(0))),
                   F.lit(0.0)).alias("_f1"))
    return per_class.groupBy(*group_cols).agg(
        (F.sum(F.col("_support") * F.col("_f1")) / F.sum("_support")).alias("weighted_f1"),
        F.sum("_support").cast("long").alias("n"))


def log_loss_by_group(df: DataFrame, p_true: str, group_cols=()) -> DataFrame:
    """Mean cross-entropy ``-ln(max(p_true, eps))`` per group."""
    return df.groupBy(*group_cols).agg(
        F.avg(-F.log(F.greatest(F.col(p_true), F.lit(EPS)))).alias("log_loss"),
        F.count(F.lit(1)).alias("n"))


def combined_score(weighted_f1, gini):
    """The competition score: 2 x weighted F1 of age buckets + Gini of gender."""
    return 2 * weighted_f1 + gini
