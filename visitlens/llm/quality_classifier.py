"""Classify documents by co-training two views: the words of a text, and its page.

The word view sees how the words of a text begin. The page view sees metadata and
layout: source, language, length, lines, and shares of symbols, capitals, digits and repetition.
Each view labels documents that it is sure about for the other one, over a few rounds. Both are
then calibrated and combined on labelled documents that neither has seen, and score all documents.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.words import PUNCTUATION, WHITE_SPACE, scan_words, slices, window_hashes
from visitlens.session import cut_lineage

#: labelled and unlabelled documents that the classifiers are fitted on, at most
MAX_LABELLED = 10_000
MAX_UNLABELLED = 8_000
#: letters of the word beginnings that the word view looks for
BEGINNINGS = (4, 5, 7, 9)
#: such beginnings that the model keeps at most, and how clearly one must tell the classes apart:
#: by chance, about one in a million does
MAX_FEATURES = 1_000
MIN_STRENGTH = 12.0
#: weights for languages and sources; where there are more of them, several share one
GROUP_WEIGHTS = 1_000
#: rounds of exchange, and how sure a view must be to label a document for the other
ROUNDS = 4
SURE = 0.97
#: least score of a document that is kept
MIN_SCORE = 0.5

_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if PUNCTUATION[c] else c for c in range(256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = (b"#*$%&", b"|<>", b"!?", b".,")


class Model(NamedTuple):
    """Weights of both views and of their combination; the last of each is the constant."""

    features: dict[str, int]
    groups: dict[str, int]
    center: np.ndarray
    scale: np.ndarray
    words: np.ndarray
    page: np.ndarray
    word_scale: np.ndarray
    page_scale: np.ndarray
    both: np.ndarray


def _words(data: bytes) -> set[str]:
    return set(data.translate(_FOLD).decode().split())


def _beginnings(data: bytes) -> set[str]:
    """The word view's features: how words begin, which inflected forms share."""
    return {w[:k] for w in _words(data) for k in BEGINNINGS if len(w) >= k}


def _hits(data: bytes, features: dict[str, int], stems: set[str]) -> set[int]:
    """Numbers of the text's word beginnings that are among ``features``."""
    return {features[w[:k]] for w in _words(data) if w[:BEGINNINGS[0]] in stems
            for k in BEGINNINGS if len(w) >= k and w[:k] in features}


def _stems(features: dict[str, int]) -> set[str]:
    return {f[:BEGINNINGS[0]] for f in features}


def _layout(data: bytes) -> list[float]:
    n = max(len(data), 1)
    words = data.split()
    left = lambda chars: (n - len(data.translate(None, chars))) / n if data else 0.0
    return [np.log1p(len(data)), np.log1p(data.count(b"\n")), len(set(words)) / max(len(words), 1) ** 0.8,
            len(data) / max(len(words), 1), left(_UPPER), left(_DIGITS), *map(left, _SYMBOLS)]


def _groups(batch) -> list[tuple[str, str]]:
    return [(f"lang={a}", f"source={b}") for a, b in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())]


def _signatures(batches):
    """One hash per text that near copies mostly share."""
    for batch in slices(batches):
        words = scan_words(batch["text"], WHITE_SPACE)
        full = window_hashes(words.hash, 3)
        marks = [int((full[a:b - 2] if b - a > 2 else words.hash[a:b]).min(initial=2**64 - 1) >> np.uint64(1))
                 for a, b in zip(words.offset, words.offset[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.int64())], ["doc_id", "mark"])


def _feature_rows(batches):
    for batch in slices(batches):
        found = [_beginnings((t or "").encode()) for t in batch["text"].to_pylist()]
        sizes = [len(x) for x in found]
        yield pa.RecordBatch.from_arrays([
            pa.array([w for x in found for w in x], pa.string()),
            pa.array(np.repeat(batch["bad"].to_numpy(zero_copy_only=False), sizes), pa.int32())], ["feature", "bad"])


def _view_rows(features: dict[str, int], batches):
    stems = _stems(features)
    for batch in slices(batches):
        texts = [(t or "").encode() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch["bad"], pa.array([list(_hits(t, features, stems)) for t in texts], pa.list_(pa.int32())),
            pa.array([_layout(t) for t in texts], pa.list_(pa.float64())), pa.array([list(g) for g in _groups(batch)], pa.list_(pa.string()))],
            ["bad", "hits", "layout", "groups"])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the constant last."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], ridge)
    keep[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None].astype(x.dtype)).T @ x
        step = np.linalg.solve(curve + np.diag(keep), x.T @ (weight * (y - p)) - keep * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def _margin(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -12, 12)


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def co_train(words: np.ndarray, page: np.ndarray, bad: np.ndarray, rounds: int = ROUNDS, sure: float = SURE):
    """Fit both views; ``bad`` is 1, 0 or -1 where unknown.

    Returns the weights of the word view, the page view, the calibration of each and the
    combination. Every fourth labelled row is kept for the last three.
    """
    labelled = np.flatnonzero(bad >= 0)
    held, own = labelled[3::4], np.delete(labelled, np.s_[3::4])
    views, targets = (words, page), [bad.astype(float), bad.astype(float)]
    weights = [np.where(np.isin(np.arange(len(bad)), own), 1.0, 0.0) for _ in views]
    for k in range(rounds + 1):
        fits = [_logistic(x[w > 0], y[w > 0], w[w > 0]) for x, y, w in zip(views, targets, weights)]
        scales = [_logistic(_margin(x[held], f)[:, None], bad[held], np.ones(len(held))) for x, f in zip(views, fits)]
        if k == rounds:
            break
        chances = [_chance(_margin(_margin(x, f)[:, None], s)) for x, f, s in zip(views, fits, scales)]
        certain = [np.maximum(p, 1 - p) >= sure for p in chances]
        # where both are sure and disagree, neither teaches the other
        clash = certain[0] & certain[1] & ((chances[0] > 0.5) != (chances[1] > 0.5))
        for teacher, pupil in ((0, 1), (1, 0)):
            told = (bad < 0) & certain[teacher] & ~clash
            targets[pupil] = np.where(told, chances[teacher] > 0.5, targets[pupil])
            weights[pupil] = np.where(bad < 0, 0.5 * told, weights[pupil])
    margins = np.stack([_margin(_margin(x[held], f)[:, None], s) for x, f, s in zip(views, fits, scales)], axis=1)
    return *fits, *scales, _logistic(margins, bad[held], np.ones(len(held)))


def _matrix(hits, n: int) -> np.ndarray:
    out = np.zeros((len(hits), n), np.float32)
    for row, found in zip(out, hits):
        row[found] = 1
    return out


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_unlabelled: int = MAX_UNLABELLED) -> Model | None:
    """Fit the model on bounded samples, chosen by a hash of ``doc_id``; None without both classes.

    ``labels`` has ``doc_id, quality, toxic``. A document is bad if its quality is 0 or it is
    toxic; labels that are both null say nothing, and of repeated labels the worst counts.
    """
    known = (labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id")
             .agg(F.max(((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("bad")))
    told = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rest = (docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * max_unlabelled)
            .join(known, "doc_id", "left_anti").distinct().limit(max_unlabelled).select("doc_id", F.lit(-1).alias("bad")))
    sample = cut_lineage(docs.join(F.broadcast(told.union(rest)), "doc_id"))
    marks = sample.select("doc_id", "text").mapInArrow(_signatures, "doc_id long, mark long")
    sample = sample.join(marks.groupBy("mark").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "doc_id", "left_semi")
    sizes = {r["bad"]: r["count"] for r in sample.groupBy("bad").count().collect()}
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 4:
        return None
    # the likelihood-ratio statistic also values rare words that only one class has
    share = sizes[1] / (sizes[0] + sizes[1])
    n = F.col("b") + F.col("g")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    strength = part(F.col("b"), n * share) + part(F.col("g"), n * (1 - share))
    counts = (sample.where("bad >= 0").select("text", "bad").mapInArrow(_feature_rows, "feature string, bad int")
              .groupBy("feature").agg(F.sum("bad").alias("b"), F.sum(1 - F.col("bad")).alias("g")).where("b + g >= 4"))
    chosen = counts.where(strength >= MIN_STRENGTH).orderBy(strength.desc(), "feature").limit(MAX_FEATURES).collect()
    features = {r["feature"]: k for k, r in enumerate(chosen)}
    rows = sample.orderBy(F.xxhash64("doc_id")).mapInArrow(
        partial(_view_rows, features), "bad int, hits array<int>, layout array<double>, groups array<string>").toArrow()
    names, n = np.unique([g for x in rows["groups"].to_pylist() for g in x], return_counts=True)
    groups = {g: k % GROUP_WEIGHTS for k, g in enumerate(names[np.argsort(-n, kind="stable")].tolist())}
    layout = np.array(rows["layout"].to_pylist())
    center, scale = layout.mean(0), layout.std(0) + 1e-6
    page = np.hstack([(layout - center) / scale, _matrix([[groups[g] for g in x if g in groups] for x in rows["groups"].to_pylist()], min(len(groups), GROUP_WEIGHTS))])
    return Model(features, groups, center, scale, *co_train(_matrix(rows["hits"].to_pylist(), len(features)), page, rows["bad"].to_numpy()))


def _scores(model: Model, batch: pa.RecordBatch, stems: set[str]) -> list[np.ndarray]:
    """The chance of a good document from the words, the page and both."""
    texts = [(t or "").encode() for t in batch["text"].to_pylist()]
    words = np.array([model.words[list(_hits(t, model.features, stems))].sum() for t in texts]) + model.words[-1]
    n = len(model.center)
    page = ((np.array([_layout(t) for t in texts]) - model.center) / model.scale) @ model.page[:n] + model.page[-1]
    page += [sum(model.page[n + k] for k in {model.groups[g] for g in x if g in model.groups}) for x in _groups(batch)]
    views = np.stack([_margin(np.clip(m, -12, 12)[:, None], s) for m, s in ((words, model.word_scale), (page, model.page_scale))], axis=1)
    return [1 - _chance(m) for m in (views[:, 0], views[:, 1], _margin(views, model.both))]


def _score(model: Model, batches):
    stems = _stems(model.features)
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, _scores(model, batch, stems))],
                                         ["doc_id", "word_score", "page_score", "score"])


def _text_score(model: Model, text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
    stems = _stems(model.features)
    batch = pa.RecordBatch.from_arrays([text, lang, source], ["text", "lang", "source"])
    return pa.array(np.concatenate([_scores(model, part, stems)[2] for part in slices(iter([batch]))] or [np.zeros(0)]))


def _columns(docs: DataFrame) -> list[Column]:
    given = lambda c: F.col(c) if c in docs.columns else F.lit(None)
    return [F.col("doc_id").cast("long"), *[given(c).cast("string").alias(c) for c in ("text", "lang", "source")]]


def classify(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Score every document: ``doc_id, word_score, page_score, score, kept``.

    Scores are chances that a document is good, from each view and from both. One row per input
    row. A null text counts as empty; missing or null languages and sources are a group of their
    own; other columns are ignored. Without labelled documents of both classes, nothing can be
    learnt: scores are null and every document is kept.
    """
    docs = docs.select(*_columns(docs))
    model = fit(docs, labels)
    if model is None:
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("word_score"), none.alias("page_score"), none.alias("score"), F.lit(True).alias("kept"))
    scored = docs.mapInArrow(partial(_score, model), "doc_id long, word_score double, page_score double, score double")
    return scored.withColumn("kept", F.col("score") >= min_score)


def keep_good(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that :func:`classify` keeps, with all their columns."""
    model = fit(docs.select(*_columns(docs)), labels)
    if model is None:
        return docs

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        return _text_score(model, text, lang, source)

    # only what the score needs goes to Python; the rows are filtered where they are
    return docs.where(score(*_columns(docs)[1:]) >= min_score)
