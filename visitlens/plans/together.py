"""Models for all folds, fitted together in the same passes over the training rows.

Each fold's model learns from the rows of the other folds. Its optimiser (L-BFGS) asks for the loss
and the gradient at one point after another. One Spark job answers for all folds at once: a task
goes through its rows once, kept as blocks of numbers, and returns sums as long as the weights. So
the number of passes is that of a single model, and only sums reach the Spark driver.

A model is a softmax over linear scores, or over those of one hidden layer of sigmoid units. Its
weights lie in one array, layer by layer: those of the inputs, each with all outputs, then the
intercepts. With a single output, this is the score of the second of two classes against the first.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Generator, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.metrics import EPS

# The functions below ship with the job, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: numbers in a block of rows
BLOCK_CELLS = 1_000_000
#: steps that the optimiser remembers, and how often it shortens a step that leads upwards
MEMORY, SHORTER = 10, 20


class Answer(NamedTuple):
    """What one pass finds for a fold's model."""

    loss: float
    gradient: np.ndarray
    held_out_loss: float | None


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = len(batch["features"][0]) if batch.num_rows else 1
        rows = max(1, BLOCK_CELLS // max(1, width))
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
                part["fold"].to_numpy().astype(np.int32), part["label"].to_numpy().astype(np.int32),
                part["features"].flatten().to_numpy(zero_copy_only=False))], ["fold", "label", "features"])


def row_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (``fold``, class index ``label``, vector ``features``) as blocks, in a few tasks for each core."""
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return (rows.select("fold", "label", vector_to_array("features", "float32").alias("features"))
            .mapInArrow(_packed, "fold binary, label binary, features binary").coalesce(tasks))


def _layers(sizes: list[int], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights ``(model, input, output)`` and intercepts ``(model, 1, output)`` of each layer."""
    found, at = [], 0
    for n, m in zip(sizes, sizes[1:]):
        found.append((weights[:, at:at + n * m].reshape(-1, n, m), weights[:, None, at + n * m:at + n * m + m]))
        at += n * m + m
    return found


def _sums(sizes: list[int], folds: list[int], weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each fold: rows and loss, the same of held-out rows, and the gradient, all as sums."""
    (first, shift), *rest = _layers(sizes, weights.astype(np.float32))
    k, width = first.shape[0], first.shape[2]
    across = np.ascontiguousarray(first.transpose(1, 0, 2)).reshape(sizes[0], -1)
    total = np.zeros((k, 4 + weights.shape[1]))
    for batch in batches:
        for i in range(batch.num_rows):
            fold, label, cells = (np.frombuffer(batch[c][i].as_buffer(), t) for c, t in (
                ("fold", np.int32), ("label", np.int32), ("features", np.float32)))
            x, at = cells.reshape(len(fold), -1), np.arange(len(fold))
            units = (x @ across).reshape(len(x), k, width).transpose(1, 0, 2) + shift
            if rest:
                units = 1 / (1 + np.exp(-np.clip(units, -60, 60)))
            scores = units @ rest[0][0] + rest[0][1] if rest else units
            if sizes[-1] == 1:
                scores = np.concatenate([np.zeros_like(scores), scores], axis=2)
            scores = scores - scores.max(axis=2, keepdims=True)
            odds = np.exp(scores)
            mass = odds.sum(axis=2, keepdims=True)
            loss = np.log(mass[:, :, 0]) - scores[:, at, label]
            held = np.asarray(folds)[:, None] == fold
            wrong = odds / mass
            wrong[:, at, label] -= 1
            wrong[held] = 0
            wrong = wrong[:, :, 1:] if sizes[-1] == 1 else wrong
            parts = []
            if rest:
                parts = [(units.transpose(0, 2, 1) @ wrong).reshape(k, -1), wrong.sum(axis=1)]
                wrong = (wrong @ rest[0][0].transpose(0, 2, 1)) * units * (1 - units)
            slopes = (x.T @ wrong.transpose(1, 0, 2).reshape(len(x), -1)).reshape(-1, k, width).transpose(1, 0, 2)
            total += np.hstack([
                np.stack([(~held).sum(axis=1), np.where(held, 0, loss).sum(axis=1, dtype=float),
                          held.sum(axis=1), np.where(held, np.minimum(loss, -np.log(EPS)), 0).sum(axis=1, dtype=float)], axis=1),
                slopes.reshape(k, -1), wrong.sum(axis=1), *parts])
    yield pa.RecordBatch.from_arrays([pa.array(folds, pa.int32()), pa.array(list(total))], ["fold", "sums"])


def _added(rows: pa.Table) -> pa.Table:
    sums = rows["sums"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1).sum(axis=0)
    return pa.table({"fold": rows["fold"][:1], "sums": pa.array([sums])})


def answers(blocks: DataFrame, sizes: list[int], points: dict[int, np.ndarray], penalty: float = 0.0) -> dict[int, Answer]:
    """Mean loss and gradient of each fold's model at its point, from one pass over ``blocks``.

    ``penalty`` holds for half the squared weights, without the intercepts.
    """
    schema = "fold int, sums array<double>"
    found = (blocks.mapInArrow(partial(_sums, sizes, list(points), np.array(list(points.values()))), schema)
             .groupBy("fold").applyInArrow(_added, schema).toArrow())
    out = {}
    for fold, sums in zip(found["fold"].to_pylist(), found["sums"]):
        (rows, loss, held, held_loss), slopes = np.split(sums.values.to_numpy(), [4])
        weights = points[fold].copy()
        for _, shift in _layers(sizes, weights[None]):
            shift[:] = 0
        out[fold] = Answer(loss / rows + penalty / 2 * weights @ weights, slopes / rows + penalty * weights,
                           held_loss / held if held else None)
    return out


def search(start: np.ndarray, steps: int, tolerance: float) -> Generator[np.ndarray, Answer, tuple[np.ndarray, Answer]]:
    """L-BFGS: yields points, is sent their answers, and returns the best point with its answer."""
    at, now, past = start, (yield start), []
    for _ in range(steps):
        way, shares = now.gradient.copy(), []
        for s, y in reversed(past):
            shares.append(s @ way / (s @ y))
            way -= shares[-1] * y
        way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(way), 1e-12)
        for (s, y), share in zip(past, reversed(shares)):
            way += s * (share - y @ way / (s @ y))
        slope, size = now.gradient @ way, 1.0
        for _ in range(SHORTER):
            to = at - size * way
            found = yield to
            if found.loss <= now.loss - 1e-4 * size * slope:
                break
            size /= 2
        else:
            break
        s, y = to - at, found.gradient - now.gradient
        if s @ y > 1e-10 * (y @ y):
            past = [*past, (s, y)][-MEMORY:]
        gain = now.loss - found.loss
        at, now = to, found
        if gain <= tolerance * max(abs(now.loss), 1e-12):
            break
    return at, now


def minimise(ask: Callable[[dict[int, np.ndarray]], dict[int, Answer]], starts: dict[int, np.ndarray], steps: int,
             tolerance: float) -> dict[int, tuple[np.ndarray, Answer]]:
    """The best point of each fold's model; ``ask`` answers for all that are still searching."""
    searches = {fold: search(start, steps, tolerance) for fold, start in starts.items()}
    points, best = {fold: next(found) for fold, found in searches.items()}, {}
    while points:
        told, points = ask(points), {}
        for fold, answer in told.items():
            try:
                points[fold] = searches[fold].send(answer)
            except StopIteration as end:
                best[fold] = end.value
    return best
