"""Compress vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

Components are taken as integers ``floor(256 x)`` and vectors are cut into equal parts. Every part
position has its own codebook, which Lloyd's method improves: assign each part to its nearest entry,
then move each entry to the mean of its parts.

Assignment walks two trees at once, one over the parts of a block of vectors and one over the
entries. Bounds on the distance between a node of parts and a node of entries rule out entries for
all parts below. Where one entry is left, the whole node goes to it with its cached sum; only parts
in uncertain leaves are compared one by one. All of it is integer arithmetic, so results are exact
and the same for every partitioning. Blocks with their trees are built once and stored in the
checkpoint folder; each pass over them sends the Spark driver one sum for each codebook component.

Defined results: vectors that are null or empty or hold null or non-finite components are left out,
and so are those of another length than most; a length that the number of parts does not divide is
an error. Components beyond :data:`LIMIT` count as that. Of equal ids the vector that comes first in
order goes into the codebook first; each row keeps its own code. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: vectors in a block and, at most, parts in a leaf of its trees
BLOCK_ROWS = 8192
LEAF_ROWS = 32
#: largest integer component; squared distances stay within 64 bits for up to 4,096 components
LIMIT = 1 << 23


class Tree(NamedTuple):
    """A balanced tree over points; level ``k`` has ``2 ** k`` nodes, and nodes hold equal runs of ``order``."""

    order: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]


def split_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Indices of the points so that halves, quarters, ... are close together; the last index fills up."""
    levels = max(0, int(np.ceil(np.log2(max(1, len(points)) / leaf))))
    order = np.minimum(np.arange(leaf << levels), len(points) - 1)[None, :]
    for _ in range(levels):
        inside = points[order]
        widest = np.ptp(inside, axis=1).argmax(axis=1)
        along = np.take_along_axis(inside, widest[:, None, None], axis=2)[:, :, 0]
        half = order.shape[1] // 2
        order = np.take_along_axis(order, np.argpartition(along, half, axis=1), axis=1).reshape(-1, half)
    return order.ravel()


def tree(points: np.ndarray, order: np.ndarray, leaf: int) -> Tree:
    """Bounding boxes of all nodes, from the leaves up."""
    inside = points[order].reshape(-1, leaf, points.shape[1])
    low, high = [inside.min(axis=1)], [inside.max(axis=1)]
    while len(low[0]) > 1:
        low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
        high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
    return Tree(order, low, high)


def nearest_entries(points: np.ndarray, order: np.ndarray, entries: np.ndarray, leaf: int = LEAF_ROWS,
                    sums: np.ndarray | None = None) -> np.ndarray:
    """For each point the nearest entry by squared distance, the lower index winning a tie.

    ``sums``, if given, gains for each entry the number of its points and their components' sums.
    """
    parts, book = tree(points, order, leaf), tree(entries, split_order(entries, 1), 1)
    counted = np.zeros(len(order), np.int64)  # places that only fill up count nothing
    counted[np.unique(order, return_index=True)[1]] = 1
    if sums is not None:
        cached = [np.column_stack([counted, points[order] * counted[:, None]]).reshape(-1, leaf, points.shape[1] + 1).sum(axis=1)]
        while len(cached[0]) > 1:
            cached.insert(0, cached[0][::2] + cached[0][1::2])
    found = np.zeros(len(order), np.int64)
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    at, depth = 0, 0
    while len(node):
        low, high = parts.low[at][node], parts.high[at][node]
        entry_low, entry_high = book.low[depth][entry], book.high[depth][entry]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(entry_high - low, high - entry_low)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        bound = np.minimum.reduceat((reach * reach).sum(axis=1), starts)
        runs = np.diff(starts, append=len(node))
        kept = (gap * gap).sum(axis=1) <= np.repeat(bound, runs)
        node, entry = node[kept], entry[kept]
        single = depth == len(book.low) - 1
        if single:
            starts = np.flatnonzero(np.diff(node, prepend=-1))
            runs = np.diff(starts, append=len(node))
            sure = runs == 1
            nodes, chosen = node[starts[sure]], book.order[entry[starts[sure]]]
            found.reshape(len(parts.low[at]), -1)[nodes] = chosen[:, None]
            if sums is not None:
                np.add.at(sums, chosen, cached[at][nodes])
            unsure = np.repeat(~sure, runs)
            node, entry = node[unsure], entry[unsure]
        if at == len(parts.low) - 1 and single:
            if len(node):
                starts = np.flatnonzero(np.diff(node, prepend=-1))
                rows = order.reshape(-1, leaf)[node]
                chosen = book.order[entry]
                away = points[rows] - entries[chosen][:, None, :]
                keys = (away * away).sum(axis=2) * len(entries) + chosen[:, None]
                best = np.minimum.reduceat(keys, starts, axis=0) % len(entries)
                found.reshape(-1, leaf)[node[starts]] = best
                if sums is not None:
                    places = (node[starts][:, None] * leaf + np.arange(leaf)).ravel()
                    rows = order[places]
                    np.add.at(sums, best.ravel(), np.column_stack([counted[places], points[rows] * counted[places][:, None]]))
            break
        # both trees go down a level, unless they are at their leaves
        if at < len(parts.low) - 1:
            node, entry, at = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2), at + 1
        if not single:
            node, entry, depth = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1]), depth + 1
        sorting = np.argsort(node, kind="stable")
        node, entry = node[sorting], entry[sorting]
    out = np.zeros(len(points), np.int64)
    out[order] = found
    return out


def _integers(vectors: pa.Array, length: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    return np.floor(np.clip(values * 256, -LIMIT, LIMIT)).astype(np.int64)


_BLOCK = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("components", pa.binary()), ("orders", pa.binary())])
_BLOCK_DDL = "ids array<long>, labels array<string>, components binary, orders binary"


def _blocks(length: int, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with the order of each part position's tree."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            whole = _integers(rows.column("embedding"), length)
            orders = [split_order(p, LEAF_ROWS) for p in np.split(whole, parts, axis=1)]
            yield pa.RecordBatch.from_pylist([{
                "ids": rows.column("vec_id").to_pylist(), "labels": rows.column("label").to_pylist(),
                "components": whole.astype(np.int32).tobytes(), "orders": np.array(orders, np.int32).tobytes()}], schema=_BLOCK)


def _opened(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[tuple[dict, list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            whole = np.frombuffer(row["components"].as_py(), np.int32).reshape(-1, length).astype(np.int64)
            yield row, np.split(whole, parts, axis=1), np.frombuffer(row["orders"].as_py(), np.int32).reshape(parts, -1).astype(np.int64)


def _entry_sums(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and component sums of each entry's parts, over all blocks of the task."""
    parts, entries, width = books.shape
    sums = np.zeros((parts, entries, width + 1), np.int64)
    for _, points, orders in _opened(batches, parts * width, parts):
        for k in range(parts):
            nearest_entries(points[k], orders[k], books[k], sums=sums[k])
    cells = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])


def _encoded(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.shape
    for row, points, orders in _opened(batches, parts * width, parts):
        codes = np.column_stack([nearest_entries(points[k], orders[k], books[k]) for k in range(parts)])
        error = sum(((points[k] - books[k][codes[:, k]]) ** 2).sum(axis=1) for k in range(parts))
        yield pa.RecordBatch.from_arrays(
            [row["ids"].values, row["labels"].values, pa.array([c.tobytes() for c in codes.astype(np.uint8)]), pa.array(error)],
            ["vec_id", "label", "code", "error"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, label`` of vectors with finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label") if "label" in vectors.columns else F.lit(None)
    return (vectors.select(F.col("vec_id").cast("long"), "embedding", label.cast("string").alias("label"))
            .where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for each usable vector, and the codebooks by part, entry and component.

    ``code`` has a byte for each part; ``error`` is the squared distance of the vector to its code.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so codebooks hold at most 256 entries")
    kept = usable_vectors(vectors)
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    first = kept.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    start = _integers(first, length) if len(first) else np.zeros((1, length), np.int64)
    books = np.array(np.split(start, parts, axis=1))
    blocks = cut_lineage(kept.mapInArrow(partial(_blocks, length, parts), _BLOCK_DDL))
    for _ in range(rounds):
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for cell, total in blocks.mapInArrow(partial(_entry_sums, books), "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            sums.ravel()[cell] = total
        count = sums[:, :, :1]
        books = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)
    return blocks.mapInArrow(partial(_encoded, books), "vec_id long, label string, code binary, error long"), books


def code_report(vectors: DataFrame) -> DataFrame:
    """Codes in hexadecimal, with the error of each vector and of all vectors with its label."""
    codes, books = compress_vectors(vectors)
    codes = cut_lineage(codes)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
