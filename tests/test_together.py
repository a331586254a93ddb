"""Models of all folds from shared passes: the same as fits one by one, in far fewer Spark jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from visitlens.plans import models, together


def table(spark, classes, rows=600, width=5, folds=5):
    rng = np.random.default_rng(classes)
    x = rng.normal(size=(rows, width))
    y = np.digitize(x[:, 0] + 0.7 * rng.normal(size=rows), np.linspace(-1, 1, classes + 1)[1:-1])
    cells = [(k, int(c), k % folds, v) for k, (v, c) in enumerate(zip(x.tolist(), y))]
    return (spark.createDataFrame(cells, "user_id long, age int, fold int, features array<double>").repartition(4)
            .withColumn("features", array_to_vector("features")))


@pytest.mark.parametrize("classes", [2, 4])
def test_folds_fitted_together_equal_single_fits(spark, classes, tmp_path):
    train = table(spark, classes)
    scoring = train.select("user_id", "features").limit(50)
    alone = models.cross_fit(train, scoring, "age", 5, lambda n: models.default_estimator(n, 200).setTol(1e-10))
    both = models.cross_fit(train, scoring, "age", 5, model_dir=str(tmp_path / "m"))
    for one, other in ((alone.oof, both.oof), (alone.scores, both.scores)):
        want = {(r["user_id"], r["fold"]): r["probs"] for r in one.collect()}
        got = {(r["user_id"], r["fold"]): r["probs"] for r in other.collect()}
        assert want.keys() == got.keys()
        assert all(np.allclose(want[key], got[key], atol=2e-3) for key in want)
    again = models.score_with_models(models.load_fold_models(str(tmp_path / "m"), 5), scoring)
    assert {(r["user_id"], r["fold"], *r["probs"]) for r in again.collect()} == {
        (r["user_id"], r["fold"], *r["probs"]) for r in both.scores.collect()}


def test_a_pass_serves_every_fold(spark, monkeypatch):
    asked = []
    plain = models.answers
    monkeypatch.setattr(models, "answers", lambda blocks, sizes, points, penalty: asked.append(len(points)) or plain(
        blocks, sizes, points, penalty))
    models.logistic_models(models.with_class_index(table(spark, 3), "age", [0, 1, 2]), 3, 5)
    assert asked[0] == 5 and len(asked) <= models.STEPS


@pytest.mark.parametrize("sizes", [[5, 1], [5, 3], [5, 4, 3]])
def test_gradients_are_slopes_of_the_loss(spark, sizes):
    classes = max(2, sizes[-1])
    rows = table(spark, classes, rows=90).select("fold", F.col("age").alias("label"), "features")
    blocks = together.row_blocks(rows).persist()
    n = sum((a + 1) * b for a, b in zip(sizes, sizes[1:]))
    at, way = np.random.default_rng(1).normal(size=(2, n))
    ask = lambda x: together.answers(blocks, sizes, {2: x}, 0.1)[2]
    slope = (ask(at + 0.01 * way).loss - ask(at - 0.01 * way).loss) / 0.02
    assert slope == pytest.approx(ask(at).gradient @ way, rel=1e-2, abs=1e-3)
    blocks.unpersist()
