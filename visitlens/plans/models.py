"""Cross-validated fold classifiers, their ensembles, persistence and rescoring.

A fold model is trained on the other ``k - 1`` folds and scores its own fold (held-out
predictions) and the scoring users. By default all folds' models are fitted together, in the same
passes over the training rows; those of a given estimator are fitted one by one, from a small
thread pool. All models score a row when it is read. Class probabilities are indexed by the
sorted class list of the whole training table, so every fold model has the same
outputs. Ensembles average the fold probabilities per user; the age bucket is the
class with the highest mean probability, ties to the smaller class.

Each fold model is saved as a one-stage :class:`PipelineModel`, so it reloads without
knowing the estimator class; the scaling statistics, the feature catalog and the
class list are saved beside the models.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.metrics import auc_by_group, weighted_f1_by_group
from visitlens.plans.together import answers, minimise, row_blocks

#: penalty of the default classifier; features are z-scores, so one value suits all of them
PENALTY = 0.5
#: steps of the default classifier's optimiser, and the relative gain below which it stops
STEPS, TOLERANCE = 50, 1e-6


def default_estimator(n_classes: int, max_iter: int = 30):
    """A penalised logistic regression. On the hundreds of mostly weak features of a user it
    generalises better than a perceptron, and converges in a fraction of the passes."""
    return LogisticRegression(
        family="binomial" if n_classes == 2 else "multinomial", regParam=PENALTY, maxIter=max_iter,
        tol=1e-4, standardization=False, featuresCol="features", labelCol="label")


def class_list(train: DataFrame, label: str) -> list[int]:
    """Sorted distinct labels of the training table (a handful of values)."""
    return [r[0] for r in train.select(label).distinct().orderBy(label).collect()]


def with_class_index(df: DataFrame, label: str, classes: list[int]) -> DataFrame:
    """Add ``label``: the 0-based index of the row's class in ``classes``, as a double.

    Its metadata name all classes, so a fold that lacks one still gives its model that output."""
    arr = F.array(*[F.lit(c) for c in classes])
    index = (F.array_position(arr, F.col(label)) - 1).cast("double")
    return df.withColumn("label", index.alias("label", metadata={
        "ml_attr": {"name": "label", "type": "nominal", "vals": [str(c) for c in classes]}}))


def logistic_models(rows: DataFrame, n_classes: int, k: int) -> list[PipelineModel]:
    """The classifier of :func:`default_estimator` for each fold's training rows, all fitted together.

    ``rows`` holds ``fold``, ``label`` (class index) and the vector ``features``."""
    width = len(rows.select("features").first()[0])
    outputs = 1 if n_classes == 2 else n_classes
    blocks = row_blocks(rows).persist()
    try:
        found = minimise(lambda points: answers(blocks, [width, outputs], points, PENALTY),
                         {fold: np.zeros((width + 1) * outputs) for fold in range(k)}, STEPS, TOLERANCE)
    finally:
        blocks.unpersist()
    return [_logistic_model(found[fold][0].reshape(-1, outputs).T, n_classes, fold) for fold in range(k)]


def _logistic_model(weights: np.ndarray, n_classes: int, fold: int) -> PipelineModel:
    """An MLlib model from a row of weights for each output, the intercept last."""
    sc = SparkSession.active().sparkContext
    slopes = DenseMatrix(len(weights), weights.shape[1] - 1, weights[:, :-1].ravel(), isTransposed=True)
    return PipelineModel([LogisticRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", f"fold_{fold}", _py2java(sc, slopes),
        _py2java(sc, DenseVector(weights[:, -1])), n_classes, n_classes > 2))])


def probabilities(models, df: DataFrame, keep) -> DataFrame:
    """``keep`` columns plus ``probs``: an ``array<double>`` from each fitted classifier, from one pass."""
    names = [f"_probs_{i}" for i in range(len(models))]
    for name, model in zip(names, models):
        df = model.transform(df).withColumn(name, vector_to_array("probability")).drop(
            "rawPrediction", "probability", "prediction")
    return df.select(*keep, F.array(*names).alias("probs"))


@dataclass
class FoldFit:
    """Held-out and scoring probabilities of ``k`` fold models, and the models."""

    classes: list[int]
    oof: DataFrame
    scores: DataFrame
    models: list = field(default_factory=list)
    #: persisted training rows, to release once ``oof`` and ``scores`` are written
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()
            self.cached = None


def cross_fit(train: DataFrame, scoring: DataFrame, label: str, k: int,
              estimator_factory=None, classes: list[int] | None = None,
              model_dir: str | None = None, parallelism: int = 4) -> FoldFit:
    """Fit one model per fold; score each model's own fold and all scoring rows.

    ``train`` holds ``user_id``, ``label``, ``fold`` and ``features``; ``scoring`` holds
    ``user_id`` and ``features``. ``estimator_factory(n_classes)`` returns an unfitted
    probabilistic classifier; without one, the default classifiers are fitted together.
    Models are saved to ``model_dir/fold=<i>`` when given.
    """
    classes = classes if classes is not None else class_list(train, label)
    if len(classes) < 2:
        raise ValueError("training rows hold fewer than two classes")
    present = {r[0] for r in train.select("fold").distinct().collect()}
    missing = [f for f in range(k) if f not in present]
    if missing:
        raise ValueError(f"folds {missing} are empty; use fewer folds")
    indexed = with_class_index(train, label, classes)
    together = None if estimator_factory else logistic_models(indexed, len(classes), k)
    if estimator_factory:  # every fold fit iterates over these rows many times; keep them in executor memory
        indexed = indexed.persist()

    def fit(fold: int):
        model = together[fold] if together else Pipeline(stages=[estimator_factory(len(classes))]).fit(
            indexed.where(F.col("fold") != fold))
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/fold={fold}")
        return model

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = list(pool.map(fit, range(k)))
    oof = probabilities(models, indexed, ["user_id", label, "fold"]).withColumn(
        "probs", F.element_at("probs", F.col("fold") + 1))
    return FoldFit(classes=classes, oof=oof, scores=score_with_models(models, scoring), models=models,
                   cached=indexed if estimator_factory else None)


def mean_probabilities(scores: DataFrame, key: str = "user_id") -> DataFrame:
    """Element-wise mean of ``probs`` over the folds, per ``key``."""
    cells = scores.select(key, F.posexplode("probs").alias("_c", "_p"))
    means = cells.groupBy(key, "_c").agg(F.avg("_p").alias("_p"))
    return (means.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("_c", "_p"))).alias("_e"))
            .select(key, F.transform("_e", lambda e: e["_p"]).alias("probs")))


def argmax_class(probs, classes: list[int]):
    """Class with the largest probability, the smaller class winning a tie."""
    arr = F.array(*[F.lit(c) for c in classes])
    best = F.array_position(probs, F.array_max(probs))
    return F.element_at(arr, best.cast("int"))


def ensemble_binary(scores: DataFrame, key: str = "user_id") -> DataFrame:
    """Mean over folds of the probability of the second class (class 1)."""
    return scores.groupBy(key).agg(F.avg(F.element_at("probs", 2)).alias("p1"))


def ensemble_multiclass(scores: DataFrame, classes: list[int], key: str = "user_id") -> DataFrame:
    """Mean probability vector over folds, then the most probable class."""
    means = mean_probabilities(scores, key)
    return means.select(key, "probs", argmax_class(F.col("probs"), classes).alias("predicted"))


def ensemble(scores: DataFrame, label: str, classes: list[int]) -> DataFrame:
    """The prediction for each user: a probability ``is_male`` or an ``age`` bucket."""
    if label == "is_male":
        return ensemble_binary(scores).select("user_id", F.col("p1").alias("is_male"))
    return ensemble_multiclass(scores, classes).select(
        "user_id", F.col("predicted").cast("int").alias("age"))


def gini_per_fold(oof: DataFrame, label: str) -> DataFrame:
    """``(fold, score)``: Gini of the held-out P(class 1) per fold, null for one class."""
    scored = oof.select("fold", label, F.element_at("probs", 2).alias("_p"))
    auc = auc_by_group(scored, label, "_p", ["fold"])
    return auc.select("fold", (2 * F.col("auc") - 1).alias("score"))


def f1_per_fold(oof: DataFrame, label: str, classes: list[int]) -> DataFrame:
    """``(fold, score)``: weighted F1 of the held-out predicted classes per fold."""
    pred = oof.select("fold", label, argmax_class(F.col("probs"), classes).alias("_pred"))
    return weighted_f1_by_group(pred, label, "_pred", ["fold"]).select(
        "fold", F.col("weighted_f1").alias("score"))


def with_mean_row(per_fold: DataFrame) -> DataFrame:
    """Append fold -1 holding the plain mean of the fold scores."""
    mean = per_fold.agg(F.avg("score").alias("score")).select(
        F.lit(-1).alias("fold"), "score")
    return per_fold.select(F.col("fold").cast("int").alias("fold"), "score").unionByName(mean)


def save_metadata(spark: SparkSession, model_dir: str, catalog: DataFrame, stats: DataFrame,
                  classes: list[int], k: int, label: str) -> None:
    """Store what scoring needs besides the models: catalog, statistics and classes."""
    catalog.write.mode("overwrite").parquet(f"{model_dir}/catalog")
    stats.write.mode("overwrite").parquet(f"{model_dir}/stats")
    meta = json.dumps({"classes": classes, "folds": k, "label": label})
    spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").json(
        f"{model_dir}/meta")


def load_metadata(spark: SparkSession, model_dir: str):
    """``(catalog, stats, meta dict)`` saved by :func:`save_metadata`."""
    meta = json.loads(spark.read.json(f"{model_dir}/meta").first()["meta"])
    return (spark.read.parquet(f"{model_dir}/catalog"),
            spark.read.parquet(f"{model_dir}/stats"), meta)


def load_fold_models(model_dir: str, k: int) -> list[PipelineModel]:
    """Reload the ``k`` saved fold models; fail naming the first one that is missing."""
    models = []
    for fold in range(k):
        path = f"{model_dir}/fold={fold}"
        try:
            models.append(PipelineModel.load(path))
        except Exception as err:
            raise FileNotFoundError(f"fold model {fold} is missing at {path}") from err
    return models


def score_with_models(models, scoring: DataFrame) -> DataFrame:
    """Probabilities of every fold model for the scoring rows, with the fold number."""
    return probabilities(models, scoring, ["user_id"]).select("user_id", F.posexplode("probs").alias("fold", "probs"))
