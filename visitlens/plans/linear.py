"""Many classifiers from one pass over the training rows.

A least-squares classifier and a Gaussian naive Bayes classifier need only sums over the rows:
products of features, and features and their squares by class. Kept for each fold, these sums give
the classifier of any set of folds and any set of features without reading the rows again. So
feature sets are compared and classifiers are stacked in two passes, one to sum and one to score.

Sums hold a number for each pair of features, in every task and on the Spark driver: this suits up
to about a thousand features, however many rows there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.metrics import gini_by_group, weighted_f1_by_group
from visitlens.plans.models import argmax_class, class_list, with_class_index
from visitlens.session import cut_lineage

# The functions below ship with the job, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: penalty of squared weights, for each training row
RIDGE = 1.0


class FoldSums(NamedTuple):
    """Per fold, sums over its rows; the feature after the last is the constant 1."""

    products: np.ndarray
    by_class: np.ndarray
    squares: np.ndarray

    def without(self, folds) -> FoldSums:
        kept = np.setdiff1d(np.arange(len(self.products)), list(folds))
        return FoldSums(*[x[kept].sum(axis=0) for x in self])


def _design(batch: pa.RecordBatch, column: str = "features") -> np.ndarray:
    x = batch[column].flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.hstack([x, np.ones((len(x), 1))])


def _partial_sums(folds: int, classes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if not batch.num_rows:
            continue
        x, fold = _design(batch), batch["fold"].to_numpy()
        y = np.eye(classes)[batch["label"].to_numpy().astype(int)]
        n = x.shape[1]
        total = np.zeros((folds, n, n + 2 * classes)) if total is None else total
        for f in np.unique(fold):
            own, truth = x[fold == f], y[fold == f]
            total[f] += np.hstack([own.T @ own, own.T @ truth, (own * own).T @ truth])
    if total is not None:
        n = total.shape[1]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(folds), n)), pa.array(np.tile(np.arange(n), folds)),
            pa.array(list(total.reshape(folds * n, -1)))], ["fold", "feature", "sums"])


def _added(rows: pa.Table) -> pa.Table:
    sums = np.sum([np.asarray(x.as_py()) for x in rows["sums"]], axis=0)
    return pa.table({"fold": rows["fold"][:1], "feature": rows["feature"][:1], "sums": pa.array([sums])})


def fold_sums(rows: DataFrame, folds: int, classes: int) -> FoldSums:
    """Sums of ``rows``, which have ``fold``, ``label`` (class index) and ``features`` (array)."""
    schema = "fold long, feature long, sums array<double>"
    found = (rows.select("fold", "label", "features").mapInArrow(partial(_partial_sums, folds, classes), schema)
             .groupBy("fold", "feature").applyInArrow(_added, schema).orderBy("fold", "feature").toArrow())
    sums = np.array(found["sums"].to_pylist()).reshape(folds, -1, len(found["sums"][0]))
    n = sums.shape[1]
    return FoldSums(sums[:, :, :n], sums[:, :, n:n + classes], sums[:, :, n + classes:])


def least_squares(sums: FoldSums, features=None, ridge: float = RIDGE) -> np.ndarray:
    """Weights of each feature for each class; those outside of ``features`` are 0."""
    n = len(sums.products) - 1
    used = np.append(np.arange(n) if features is None else np.asarray(features, int), n)
    penalty = np.full(len(used), ridge * sums.products[n, n])
    penalty[-1] = 1e-9
    weights = np.zeros_like(sums.by_class)
    weights[used] = np.linalg.solve(sums.products[np.ix_(used, used)] + np.diag(penalty), sums.by_class[used])
    return weights


def naive_bayes(sums: FoldSums) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of their squares in each class's log likelihood."""
    count = np.maximum(sums.by_class[-1], 1e-9)
    mean = sums.by_class[:-1] / count
    spread = np.maximum(sums.squares[:-1] / count - mean * mean, 0) + 0.1
    constant = np.log(count / count.sum()) - 0.5 * (np.log(spread) + mean * mean / spread).sum(axis=0)
    return np.vstack([mean / spread, constant]), np.vstack([-0.5 / spread, 0 * constant])


def _mean_scores(held_out: DataFrame, label: str, target: str, group: str, classes: list[int]) -> DataFrame:
    """Mean over folds of the held-out Gini or weighted F1, per ``group``, with the users scored."""
    keys = [group, "fold"]
    if target == "gender":
        scored = held_out.select(*keys, label, F.element_at("scores", len(classes)).alias("_s"))
        per_fold = gini_by_group(scored, label, "_s", keys).select(*keys, F.col("gini").alias("score"))
    else:
        scored = held_out.select(*keys, label, argmax_class(F.col("scores"), classes).alias("_p"))
        per_fold = weighted_f1_by_group(scored, label, "_p", keys).select(*keys, F.col("weighted_f1").alias("score"))
    users = held_out.groupBy(group).agg(F.count(F.lit(1)).alias("users"))
    return per_fold.groupBy(group).agg(F.avg("score").alias("score")).join(users, group).select(group, "users", "score")


def _training(train: DataFrame, label: str) -> tuple[DataFrame, list[int]]:
    classes = class_list(train, label)
    rows = with_class_index(train, label, classes).select("user_id", label, "fold", "label", vector_to_array("features").alias("features"))
    return rows, classes


def feature_set_scores(train: DataFrame, label: str, target: str, feature_sets: dict[str, list[int]], folds: int) -> DataFrame:
    """``feature_set, users, score``: held-out scores of a classifier on each set of feature positions.

    ``train`` has ``user_id``, the label, ``fold`` and the vector ``features``.
    """
    rows, classes = _training(train, label)
    sums = fold_sums(rows, folds, len(classes))
    names = list(feature_sets)
    weights = np.array([[least_squares(sums.without([f]), feature_sets[s]) for s in names] for f in range(folds)])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fold = _design(batch), batch["fold"].to_numpy()
            scores = np.zeros((len(x), len(names), len(classes)))
            for f in np.unique(fold):
                scores[fold == f] = np.einsum("np,spc->nsc", x[fold == f], weights[f], optimize=True)
            rows = pa.array(np.repeat(np.arange(len(x)), len(names)))
            yield pa.RecordBatch.from_arrays([
                pa.array(names * len(x), pa.string()), batch["fold"].take(rows), batch[label].take(rows),
                pa.array(list(scores.reshape(-1, len(classes))), pa.list_(pa.float64()))], ["feature_set", "fold", label, "scores"])

    held_out = cut_lineage(rows.mapInArrow(scored, f"feature_set string, fold int, {label} int, scores array<double>"))
    return _mean_scores(held_out, label, target, "feature_set", classes)


def stacked_scores(train: DataFrame, label: str, target: str, folds: int) -> DataFrame:
    """``model, users, score`` of ``least_squares``, ``naive_bayes`` and their ``stack``.

    The final classifier for fold ``f`` learns from the users of each other fold ``g`` by what base
    classifiers without ``f`` and ``g`` say of them, so neither it nor they see a label of ``f``, and
    it meets only predictions for users that the base classifiers have not seen.
    """
    rows, classes = _training(train, label)
    sums, c = fold_sums(rows, folds, len(classes)), len(classes)
    plain, squared = np.zeros((2, folds, folds, sums.products.shape[1], 2 * c))
    for f, g in [*combinations(range(folds), 2), *[(f, f) for f in range(folds)]]:
        others = sums.without({f, g})
        linear, square = naive_bayes(others)
        plain[f, g] = plain[g, f] = np.hstack([least_squares(others), linear])
        squared[f, g] = squared[g, f] = np.hstack([0 * linear, square])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each user and fold ``target_fold``, the base classifiers' scores without both folds."""
        for batch in batches:
            x, fold = _design(batch), batch["fold"].to_numpy()
            found = np.zeros((len(x), folds, 2 * c))
            for g in np.unique(fold):
                own = x[fold == g]
                found[fold == g] = (np.einsum("np,fpc->nfc", own, plain[g], optimize=True)
                                    + np.einsum("np,fpc->nfc", own * own, squared[g], optimize=True))
            likely = found[:, :, c:]
            likely -= likely.mean(axis=2, keepdims=True)
            likely /= np.sqrt(x.shape[1])
            rows = pa.array(np.repeat(np.arange(len(x)), folds))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.tile(np.arange(folds, dtype=np.int32), len(x))), batch["fold"].take(rows), batch[label].take(rows),
                batch["label"].take(rows), pa.array(list(found.reshape(-1, 2 * c)), pa.list_(pa.float64()))],
                ["target_fold", "fold", label, "label", "features"])

    base = cut_lineage(rows.mapInArrow(predicted, f"target_fold int, fold int, {label} int, label double, features array<double>"))
    final_sums = fold_sums(base.where("fold != target_fold").select(F.col("target_fold").alias("fold"), "label", "features"), folds, c)
    final = [least_squares(FoldSums(*[x[f] for x in final_sums]), ridge=1e-3) for f in range(folds)]

    def stacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fold = _design(batch), batch["fold"].to_numpy()
            scores = {"least_squares": x[:, :c], "naive_bayes": x[:, c:2 * c],
                      "stack": np.einsum("np,npc->nc", x, np.array(final)[fold], optimize=True)}
            for model, found in scores.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([model] * len(x), pa.string()), batch["fold"], batch[label],
                    pa.array(list(found), pa.list_(pa.float64()))], ["model", "fold", label, "scores"])

    held_out = cut_lineage(base.where("fold = target_fold").mapInArrow(stacked, f"model string, fold int, {label} int, scores array<double>"))
    return _mean_scores(held_out, label, target, "model", classes)
