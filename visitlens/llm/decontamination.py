"""Find and remove passages of benchmark items in training documents.

Every run of ten item words is a window; a shorter item is one window. The windows' hashes are
broadcast in blocks of bounded size, each document is scanned once for each block (one block
holds benchmarks of a few hundred thousand words), and each hit is compared word by word.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.words import PUNCTUATION, scan_words, slices, window_hashes
from visitlens.session import cut_lineage

#: words in a window
WINDOW_WORDS = 10
#: windows broadcast at a time, about 100 bytes each
BLOCK_WINDOWS = 500_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if PUNCTUATION[c] else c for c in range(256))


def _folded(data: np.ndarray, start: int, end: int) -> bytes:
    """The words of a stretch of text in lower case, joined by single spaces."""
    return b" ".join(data[start:end].tobytes().translate(_FOLD).split())


def _item_windows(size: int, batches):
    for batch in slices(batches):
        words = scan_words(batch["text"], PUNCTUATION, fold_case=True)
        rows = []
        for item, a, b in zip(batch["item_id"].to_pylist(), words.offset, words.offset[1:]):
            n = min(size, int(b - a))
            if n:
                hashes = window_hashes(words.hash[a:b], n)
                rows += [(n, int(h) - (1 << 63), _folded(words.data, words.start[i], words.end[i + n - 1]), item)
                         for i, h in enumerate(hashes, a)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4,
                                            (pa.int32(), pa.int64(), pa.binary(), pa.int64()))],
            ["size", "hash", "words", "item_id"])


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct word windows of each item: ``size, hash, words, item_id``."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return items.mapInArrow(partial(_item_windows, size),
                            "size int, hash long, words binary, item_id long").distinct()


def _index(rows) -> dict[int, tuple[np.ndarray, dict]]:
    """By window size: the sorted hashes, and each window's words with its items."""
    found: dict[int, dict] = {}
    for r in rows:
        found.setdefault(r["size"], {}).setdefault(bytes(r["words"]), [r["hash"] + (1 << 63), set()])[1].add(r["item_id"])
    return {n: (np.unique(np.array([h for h, _ in w.values()], np.uint64)), {k: v for k, (_, v) in w.items()})
            for n, w in found.items()}


def _scan(index, last: bool, texts: bool, batches):
    index = index.value
    for batch in slices(batches):
        words = scan_words(batch["text"], PUNCTUATION, fold_case=True)
        n = len(words.hash)
        edge = np.zeros(n + 1, np.int64)
        left = words.left()
        items: list[set] = [set(x or ()) for x in batch["_items"].to_pylist()]
        for size, (hashes, known) in index.items():
            seen = window_hashes(words.hash, size)
            at = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
            hits = np.flatnonzero((hashes[at] == seen) & (left[:len(seen)] >= size))
            for i, text in zip(hits, np.searchsorted(words.offset, hits, "right") - 1):
                if (owners := known.get(_folded(words.data, words.start[i], words.end[i + size - 1]))) is not None:
                    edge[i] += 1
                    edge[i + size] -= 1
                    items[text] |= owners
        hit = np.cumsum(edge[:n]) > 0
        out = {"n_words": [], "_hits": [], "_items": [sorted(x, key=str) for x in items]}
        out |= {"clean_text": []} if texts and last else {}
        originals = batch["text"]
        for k, (a, b) in enumerate(zip(words.offset, words.offset[1:])):
            marks = hit[a:b]
            if (before := batch["_hits"][k].as_py()) is not None:
                marks = marks | np.unpackbits(np.frombuffer(before, np.uint8), count=int(b - a)).astype(bool)
            out["n_words"].append(int(b - a))
            out["_hits"].append(np.packbits(marks).tobytes() if marks.any() else None)
            if "clean_text" in out:
                out["clean_text"].append(_without(originals[k], words, a, marks) if marks.any() else originals[k].as_py())
        if last:
            out["n_hit"] = [int(np.unpackbits(np.frombuffer(h, np.uint8)).sum()) if h else 0 for h in out["_hits"]]
            ids = [[str(i) for i in x if i is not None] for x in out["_items"]]
            out["n_items"] = [len(x) for x in ids]
            out["items_sha256"] = [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in ids]
        old = {c: batch[c] for c in batch.schema.names if c not in out and not (last and c == "text")}
        types = {"n_words": pa.int64(), "n_hit": pa.int64(), "n_items": pa.int64(), "_hits": pa.binary(),
                 "_items": pa.list_(pa.int64()), "clean_text": pa.string(), "items_sha256": pa.string()}
        yield pa.RecordBatch.from_pydict(old | {c: pa.array(v, types[c]) for c, v in out.items()})


def _without(text: pa.Scalar, words, first: int, marks: np.ndarray) -> str:
    """The text without each run of marked words, cut from its first to its last word."""
    data = text.as_buffer().to_pybytes()
    base = int(words.start[first]) - _lead(data)
    step = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    kept, at = [], 0
    for a, b in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1)):
        kept.append(data[at:int(words.start[first + a]) - base])
        at = int(words.end[first + b - 1]) - base
    return b"".join([*kept, data[at:]]).decode()


def _lead(data: bytes) -> int:
    """Bytes before the first word."""
    return len(data) - len(data.translate(_FOLD).lstrip(b" "))


def _marked(docs: DataFrame, benchmark: DataFrame, size: int, block_windows: int, texts: bool) -> DataFrame:
    """``docs`` (``doc_id, text, row``) with the marks of all blocks of windows."""
    windows = cut_lineage(benchmark_windows(benchmark, size))
    blocks = max(1, -(-windows.count() // block_windows))
    marks = f"row {docs.schema['row'].dataType.simpleString()}, n_words long, _hits binary, _items array<long>"
    between = f"doc_id long, text string, {marks}"
    final = f"doc_id long, {marks}{', clean_text string' * texts}, n_hit long, n_items long, items_sha256 string"
    out = docs.select("doc_id", "text", "row", F.lit(None).cast("binary").alias("_hits"),
                      F.lit(None).cast("array<long>").alias("_items"))
    for k in range(blocks):
        # a window's words are in one block, so that each hit finds all its items
        rows = windows.where(F.pmod("hash", F.lit(blocks)) == k).collect()
        index = docs.sparkSession.sparkContext.broadcast(_index(rows))
        last = k == blocks - 1
        out = out.select("doc_id", "text", "row", "_hits", "_items").mapInArrow(
            partial(_scan, index, last, texts), final if last else between)
        out = out if last else cut_lineage(out)
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Mark each document's words that occur inside a benchmark window.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z. Returns
    ``doc_id, n_words, n_hit`` (words inside windows), ``n_items, items_sha256`` (of the sorted,
    comma-joined ids of the items whose windows occur) and ``contaminated``. One row per input
    row, so repeated rows stay. A null text has no words; a null item id marks words but is not
    listed; with an empty benchmark nothing is marked. Other columns of either table are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(None).cast("boolean").alias("row"))
    return _marked(docs, benchmark, size, block_windows, False).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                    block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with every marked passage cut out of ``text``, from its first to its last word.

    Documents of which no word is left go; all others stay, with their other columns.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))
    clean = _marked(whole, benchmark, size, block_windows, True).where("n_hit = 0 or n_hit < n_words")
    return clean.select("row.*", F.col("clean_text").alias("text")).select(*docs.columns)
