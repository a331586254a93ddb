"""End-to-end jobs: profile tables, variant matrices, fold predictions and the submission.

Every job takes its inputs as DataFrames (see :func:`visitlens.sources.load_inputs`)
and an output folder on shared storage, writes each stage's table there and returns
DataFrames read back from those tables, so later stages never recompute earlier ones
and a restarted run skips the stages that already completed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import enrich, profiles
from visitlens.operators.datasets import (
    DEFAULT_FOLD_SEED,
    DEFAULT_FOLDS,
    age_labels,
    gender_labels,
    scoring_rows,
    stratified_folds,
    training_rows,
)
from visitlens.operators.joins import prefer
from visitlens.plans import models as M
from visitlens.plans.features import DENSE_TABLE, FeatureSet, positioned, scaled_vectors, scaling_stats
from visitlens.session import cut_lineage
from visitlens.sources.tables import write_predictions_csv

#: label column and class list kind of each target
TARGETS = {"gender": "is_male", "age": "age"}
VARIANTS = ("full", "short")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


class Stages:
    """Runs named stages once: a stage whose table is complete is read, not recomputed."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def table(self, name: str, build) -> DataFrame:
        if not self.done(name):
            rows = build()
            kind = DENSE_TABLE if "features" in rows.columns else {}
            rows.write.mode("overwrite").options(**kind).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))


def user_profile_tables(visits: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten per-user profile tables from one persisted projection of the log."""
    cols = ["user_id", "visit_seq", "url_host", "request_cnt", "date", "part_of_day",
            "cpe_manufacturer_name", "cpe_type_cd", "cpe_model_os_type", "price",
            "region_name", "city_name"]
    shared = visits.select(*cols).persist()
    return {
        "request_count_stats": profiles.request_count_stats(shared),
        "tld_profile": profiles.tld_profile(shared, tables["tld_list"]),
        "part_of_day_shares": profiles.part_of_day_shares(shared),
        "weekday_shares": profiles.weekday_shares(shared),
        "os_flags": profiles.os_flags(shared),
        "mean_device_price": profiles.mean_device_price(shared),
        "device_type_flags": profiles.device_type_flags(shared),
        "manufacturer_flags": profiles.manufacturer_flags(shared),
        "region_flags": profiles.region_flags(shared),
        "user_demography": enrich.user_demography(
            shared, tables["city_population"], tables["city_income"],
            tables["region_income"], tables["region_age"]),
    }


def user_profile_long(profile: dict[str, DataFrame]) -> DataFrame:
    """All ten profile tables as one long table ``(user_id, table, key, value)``."""
    specs = {
        "request_count_stats": ("request_sum", "request_mean", "request_min", "request_max",
                                "request_share"),
        "mean_device_price": ("price_mean",),
        "user_demography": ("population", "income", "region_income", "mean_age", "median_age"),
    }
    keyed = {
        "tld_profile": ("tld", "share"),
        "part_of_day_shares": ("part_of_day", "share"),
        "weekday_shares": ("weekday", "share"),
        "os_flags": ("os", None),
        "device_type_flags": ("cpe_type_cd", None),
        "manufacturer_flags": ("maker", None),
        "region_flags": ("region_name", None),
    }
    parts = []
    for name, cols in specs.items():
        pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in cols)
        parts.append(profile[name].selectExpr(
            "user_id", f"'{name}' AS table", f"stack({len(cols)}, {pairs}) AS (key, value)"))
    for name, (key, value) in keyed.items():
        val = F.col(value).cast("double") if value else F.lit(1.0)
        parts.append(profile[name].select("user_id", F.lit(name).alias("table"),
                                          F.col(key).cast("string").alias("key"),
                                          val.alias("value")))
    return reduce(DataFrame.unionByName, parts)


@dataclass
class VariantData:
    """Scaled training and scoring rows of one target and variant, and their metadata."""

    target: str
    variant: str
    label: str
    train: DataFrame
    scoring: DataFrame
    catalog: DataFrame
    stats: DataFrame


def labels_for(target: str, targets: DataFrame) -> DataFrame:
    if target == "gender":
        return gender_labels(targets)
    if target == "age":
        return age_labels(targets)
    raise ValueError(f"unknown target {target!r}")


def variant_data(fs: FeatureSet, targets: DataFrame, submit_ids: DataFrame, target: str,
                 variant: str, k: int = DEFAULT_FOLDS, seed: int = DEFAULT_FOLD_SEED,
                 fit_on: str = "all", blocks=None) -> VariantData:
    """Training rows with folds and scoring rows, both with standardised feature vectors.

    ``blocks`` lists the feature blocks to merge, by default those of the variant.

    Scaling statistics come from training and scoring users together (``fit_on='all'``)
    or from training users only (``fit_on='train'``).
    """
    label = TARGETS[target]
    users = fs.users(variant)
    train_rows = training_rows(labels_for(target, targets), users)
    folds = stratified_folds(train_rows, label, k, seed)
    score_rows = scoring_rows(submit_ids, users)
    both = train_rows.select("user_id").unionByName(score_rows.select("user_id")).distinct()
    catalog = fs.catalog(variant, blocks)
    cells = positioned(fs.cells_of(blocks), catalog)
    stat_users = both if fit_on == "all" else train_rows.select("user_id")
    stats = cut_lineage(scaling_stats(cells, catalog, stat_users))
    # labels and folds go into the wide rows as these are made, so no wide row is sent or stored twice
    rows = folds.withColumn("_scoring", F.lit(False)).unionByName(
        score_rows.withColumn("_scoring", F.lit(True)), allowMissingColumns=True)
    vectors = cut_lineage(scaled_vectors(cells, rows, stats))
    train = vectors.where(~F.col("_scoring")).select(*folds.columns, "features")
    scoring = vectors.where("_scoring").select("user_id", "features")
    return VariantData(target, variant, label, train, scoring, catalog, stats)


@dataclass
class Predictions:
    """Output of one target and variant: predictions, held-out scores and fold scores."""

    predictions: DataFrame
    oof: DataFrame
    fold_scores: DataFrame
    model_dir: str
    classes: list


def fit_predict(data: VariantData, out_dir: str, k: int = DEFAULT_FOLDS,
                estimator_factory=None, parallelism: int = 4) -> Predictions:
    """Ten fold classifiers for one target and variant; writes models, tables and CSV.

    Gender predictions are the mean over folds of P(is_male = 1); age predictions are
    the class with the highest mean probability.
    """
    spark = data.train.sparkSession
    out_dir = out_dir.rstrip("/")
    model_dir = f"{out_dir}/models"
    data.train.write.mode("overwrite").options(**DENSE_TABLE).parquet(f"{out_dir}/training")
    data.scoring.write.mode("overwrite").options(**DENSE_TABLE).parquet(f"{out_dir}/scoring")
    fit = M.cross_fit(data.train, data.scoring, data.label, k, estimator_factory,
                      model_dir=model_dir, parallelism=parallelism)
    M.save_metadata(spark, model_dir, data.catalog, data.stats, fit.classes, k, data.label)
    oof = cut_lineage(fit.oof)
    scores = cut_lineage(fit.scores)
    fit.release()
    preds = M.ensemble(scores, data.label, fit.classes)
    if data.target == "gender":
        per_fold = M.gini_per_fold(oof, data.label)
    else:
        per_fold = M.f1_per_fold(oof, data.label, fit.classes)
    fold_scores = M.with_mean_row(per_fold)
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    oof.write.mode("overwrite").parquet(f"{out_dir}/oof")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    write_predictions_csv(preds, f"{out_dir}/predictions_csv")
    # written last: a restart takes the fold scores as the sign of a complete job
    fold_scores.write.mode("overwrite").parquet(f"{out_dir}/fold_scores")
    return Predictions(preds, spark.read.parquet(f"{out_dir}/oof"),
                       spark.read.parquet(f"{out_dir}/fold_scores"), model_dir, fit.classes)


def oof_table(result: Predictions, target: str) -> DataFrame:
    """Held-out rows: gender as ``(user_id, is_male, fold, score)``; age with probs and bucket."""
    if target == "gender":
        return result.oof.select("user_id", F.col("is_male").cast("int"), "fold",
                                 F.element_at("probs", 2).alias("score"))
    return result.oof.select("user_id", F.col("age").cast("int"), "fold", "probs",
                             M.argmax_class(F.col("probs"), result.classes).cast("int")
                             .alias("predicted"))


def rescore(spark: SparkSession, model_dir: str, fs: FeatureSet, submit_ids: DataFrame,
            variant: str) -> DataFrame:
    """Score the variant's scoring users again with saved fold models and statistics.

    Nothing is refitted: the saved catalog fixes the feature positions and the saved
    statistics the scaling, so the result equals the stored predictions.
    """
    catalog, stats, meta = M.load_metadata(spark, model_dir)
    models = M.load_fold_models(model_dir, int(meta["folds"]))
    users = scoring_rows(submit_ids, fs.users(variant))
    vectors = scaled_vectors(positioned(fs.cells, catalog), users, stats)
    scores = M.score_with_models(models, vectors)
    return M.ensemble(scores, meta["label"], meta["classes"])


def final_submission(gender_short: DataFrame, gender_full: DataFrame, age_short: DataFrame,
                     age_full: DataFrame) -> DataFrame:
    """Short-variant predictions where present, full-variant ones for the rest, joined."""
    gender = prefer(gender_short.select("user_id", "is_male"),
                    gender_full.select("user_id", "is_male"))
    age = prefer(age_short.select("user_id", "age"), age_full.select("user_id", "age"))
    return gender.join(age, "user_id").select("user_id", "is_male", "age")


def write_submission_csv(df: DataFrame, path: str) -> str:
    """Write one CSV file with a header and no index column below ``path``.

    The frame is read from a written table, so the single writing task only copies
    rows; it never recomputes the chain.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def run_all(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
            k: int = DEFAULT_FOLDS, seed: int = DEFAULT_FOLD_SEED, parallelism: int = 4,
            estimator_factory=None, feature_set: FeatureSet | None = None) -> dict:
    """The whole chain: features, four fold-model jobs, fold scores and the submission.

    Returns the per-job :class:`Predictions`, the fold-score table, the submission and
    the feature set. Feature tables and jobs that ``out_dir`` holds complete are read, not
    redone, so a stopped run continues when called again with the same folder.
    """
    stages = Stages(spark, out_dir)
    fs = feature_set or FeatureSet(spark, tables, keep=Stages(spark, stages.path("features")).table)
    results = {}
    for target in TARGETS:
        for variant in VARIANTS:
            job_dir = stages.path(f"{target}_{variant}")
            if stages.done(f"{target}_{variant}/fold_scores"):
                results[(target, variant)] = reload(spark, job_dir)
                continue
            data = variant_data(fs, tables["targets"], tables["submit_ids"], target, variant,
                                k, seed)
            results[(target, variant)] = fit_predict(data, job_dir, k, estimator_factory,
                                                     parallelism)
    fold_scores = reduce(DataFrame.unionByName, [
        r.fold_scores.select(F.lit(t).alias("target"), F.lit(v).alias("variant"),
                             "fold", "score")
        for (t, v), r in results.items()])
    submission = stages.table("submission", lambda: final_submission(
        results[("gender", "short")].predictions, results[("gender", "full")].predictions,
        results[("age", "short")].predictions, results[("age", "full")].predictions))
    write_submission_csv(submission, stages.path("submission_csv"))
    return {"results": results, "fold_scores": fold_scores, "submission": submission,
            "features": fs}


def reload(spark: SparkSession, job_dir: str) -> Predictions:
    """What :func:`fit_predict` wrote to ``job_dir``."""
    meta = json.loads(spark.read.json(f"{job_dir}/models/meta").first()["meta"])
    return Predictions(spark.read.parquet(f"{job_dir}/predictions"),
                       spark.read.parquet(f"{job_dir}/oof"),
                       spark.read.parquet(f"{job_dir}/fold_scores"),
                       f"{job_dir}/models", meta["classes"])
