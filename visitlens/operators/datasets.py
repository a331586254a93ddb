"""Row sets for training and scoring: variants, cleaned labels and stratified folds.

The *full* variant holds users present in every block of the full feature matrix;
the *short* variant holds those of them with at least one vocabulary token, so they
also have a TF-IDF block. Labels are cleaned to integers; ages become six buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import age_bucket, clean_label
from visitlens.operators.ordering import sequence_number
from visitlens.operators.text import vocabulary_token_counts

#: number of folds and the seed of the fold assignment
DEFAULT_FOLDS = 10
DEFAULT_FOLD_SEED = 45


def _has(c: str):
    return F.max(F.col(c).isNotNull().cast("int"))


def full_variant_users(visits: DataFrame) -> DataFrame:
    """Users with some row with a host, a part of day, a maker and a region (any rows)."""
    return (visits.groupBy("user_id")
            .agg(_has("url_host").alias("_h"), _has("part_of_day").alias("_p"),
                 _has("cpe_manufacturer_name").alias("_m"), _has("region_name").alias("_r"))
            .where((F.col("_h") + F.col("_p") + F.col("_m") + F.col("_r")) == 4)
            .select("user_id"))


FULL_USERS_CTE = """
full_users AS (SELECT user_id FROM visits GROUP BY user_id
               HAVING count(url_host) > 0 AND count(part_of_day) > 0
                  AND count(cpe_manufacturer_name) > 0 AND count(region_name) > 0)
"""

FULL_VARIANT_USERS_SQL = "WITH " + FULL_USERS_CTE + "SELECT user_id FROM full_users"


def short_variant_users(visits: DataFrame, vocabulary: DataFrame,
                        full: DataFrame | None = None, tokens: DataFrame | None = None) -> DataFrame:
    """Full-variant users with at least one occurrence of a vocabulary token.

    ``tokens`` are the users' :func:`vocabulary_token_counts`, if they are at hand."""
    full = full if full is not None else full_variant_users(visits)
    tokens = tokens if tokens is not None else vocabulary_token_counts(visits, vocabulary)
    with_tokens = tokens.select("user_id").distinct()
    return full.join(with_tokens, "user_id", "left_semi")


SHORT_USERS_CTE = FULL_USERS_CTE + """,
tok AS (SELECT unnest(string_split(url_host, '.')[1:len(string_split(url_host, '.')) - 1])
               AS token, user_id
        FROM visits WHERE url_host IS NOT NULL),
voc AS (SELECT token FROM (SELECT token, count(*) AS n FROM tok GROUP BY token)
        ORDER BY n DESC, token LIMIT 2000),
short_users AS (SELECT user_id FROM full_users
                WHERE user_id IN (SELECT user_id FROM tok SEMI JOIN voc USING (token)))
"""

SHORT_VARIANT_USERS_SQL = "WITH " + SHORT_USERS_CTE + "SELECT user_id FROM short_users"


def gender_labels(targets: DataFrame) -> DataFrame:
    """``(user_id, is_male)`` for labels that are exactly ``'0'`` or ``'1'``."""
    return (targets.select("user_id", clean_label("is_male").alias("is_male"))
            .where(F.col("is_male").isNotNull()))


def age_labels(targets: DataFrame) -> DataFrame:
    """``(user_id, age)`` with the age bucket 1..6; ages without a bucket are dropped."""
    return (targets.select("user_id", age_bucket("age").alias("age"))
            .where(F.col("age").isNotNull()))


def training_rows(labels: DataFrame, users: DataFrame) -> DataFrame:
    """Labelled rows of the users of a variant."""
    return labels.join(users, "user_id", "left_semi")


def scoring_rows(submit_ids: DataFrame, users: DataFrame) -> DataFrame:
    """Scoring ids of the users of a variant; ids without features drop out."""
    return submit_ids.select("user_id").join(users, "user_id", "left_semi")


_GENDER = """
SELECT user_id, CAST(is_male AS INTEGER) AS is_male FROM targets
WHERE is_male IN ('0', '1') AND user_id IN (SELECT user_id FROM {users})
"""
_AGE = """
SELECT user_id, CAST(CASE WHEN age >= 19 AND age <= 25 THEN 1 WHEN age >= 26 AND age <= 35 THEN 2
            WHEN age >= 36 AND age <= 45 THEN 3 WHEN age >= 46 AND age <= 55 THEN 4
            WHEN age >= 56 AND age <= 65 THEN 5 WHEN age >= 66 THEN 6 END AS INTEGER) AS age
FROM targets WHERE NOT isnan(age) AND user_id IN (SELECT user_id FROM {users})
  AND ((age >= 19 AND age <= 25) OR (age >= 26 AND age <= 35) OR (age >= 36 AND age <= 45)
       OR (age >= 46 AND age <= 55) OR (age >= 56 AND age <= 65) OR age >= 66)
"""
_SCORING = "SELECT user_id FROM submit_ids WHERE user_id IN (SELECT user_id FROM {users})"

GENDER_TRAINING_ROWS_FULL_SQL = "WITH " + FULL_USERS_CTE + _GENDER.format(users="full_users")
GENDER_TRAINING_ROWS_SHORT_SQL = "WITH " + SHORT_USERS_CTE + _GENDER.format(users="short_users")
AGE_TRAINING_ROWS_FULL_SQL = "WITH " + FULL_USERS_CTE + _AGE.format(users="full_users")
AGE_TRAINING_ROWS_SHORT_SQL = "WITH " + SHORT_USERS_CTE + _AGE.format(users="short_users")
SCORING_ROWS_FULL_SQL = "WITH " + FULL_USERS_CTE + _SCORING.format(users="full_users")
SCORING_ROWS_SHORT_SQL = "WITH " + SHORT_USERS_CTE + _SCORING.format(users="short_users")


def stratified_folds(rows: DataFrame, label: str, k: int = DEFAULT_FOLDS,
                     seed: int = DEFAULT_FOLD_SEED) -> DataFrame:
    """Add ``fold`` in ``0..k-1`` so that, within each class, fold sizes differ by at most one.

    Rows are shuffled by ``md5(seed:user_id)``, a pure function of the id, so folds do
    not depend on input order or partitioning. Positions within a class come from a
    range-bucketed numbering, so a large class never lands in a single task.
    """
    if k < 2:
        raise ValueError("need at least two folds")
    keyed = rows.withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string"))))
    numbered = sequence_number(keyed, ["_h", "user_id"], "_pos", group_cols=[label])
    return numbered.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def fold_sizes_ok(folds: DataFrame, label: str) -> bool:
    """True when, per class, fold sizes differ by at most one (a check used by tests)."""
    sizes = folds.groupBy(label, "fold").count()
    spread = sizes.groupBy(label).agg((F.max("count") - F.min("count")).alias("d"))
    return spread.where(F.col("d") > 1).limit(1).count() == 0
