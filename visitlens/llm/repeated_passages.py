"""Remove passages that occur earlier in the corpus, however they are aligned.

Each document is cut into non-overlapping reference blocks. Every rolling window of a block's
length probes the index of reference blocks; since a passage of twice that length holds a whole
block, no repeat is missed. Hits are then extended: only passages around them are compared as a
whole, and each keeps its earliest occurrence.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitlens.llm.exchange import by_bucket, expand, expand_sorted, in_chunks, squeeze, squeeze_sorted, table
from visitlens.llm.words import WHITE_SPACE, Words, scan_words, window_hashes

#: words in the shortest passage that is removed
PASSAGE_WORDS = 20

#: blocks are told apart by their first 48 bits; a chance hit costs time and changes nothing
_BLOCK_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_FIRST_ID = -(1 << 63)

_PROBES = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("flags", pa.binary())])
_HITS = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("hits", pa.binary())])
_PASSAGES = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()),
                       ("places", pa.binary()), ("again", pa.binary())])
_REPEATS = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("first", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _words(docs: pa.Table) -> tuple[pa.Table, Words]:
    """A chunk's documents in order, so that positions compare like places in the corpus."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    return docs, scan_words(docs["text"].combine_chunks(), WHITE_SPACE)


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start and their hashes; none crosses two texts."""
    hashes = window_hashes(words.hash, size)
    at = np.flatnonzero(words.left()[:len(hashes)] >= size)
    return at, hashes[at]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the first index of each, each key's number of them, and counts."""
    return np.unique(keys, return_index=True, return_inverse=True, return_counts=True)


def _probe(block: int, bits: int, docs: pa.Table) -> pa.Table:
    _, words = _words(docs)
    at, keys = _windows(words, block)
    keys, _, place, counts = _distinct(keys & _BLOCK_BITS)
    start = np.repeat(words.offset[:-1], words.counts())
    reference = np.zeros(len(keys), bool)
    reference[place[(at - start[at]) % block == 0]] = True
    flags = reference.astype(np.uint8) + 2 * (counts > 1).astype(np.uint8)
    return table(_PROBES, [(b, docs["chunk"][0].as_py(), squeeze_sorted(keys[s]), squeeze(flags[s])) for b, s in by_bucket(keys, bits)])


def _match(probes: pa.Table) -> pa.Table:
    keys = [expand_sorted(x.as_py()) for x in probes["keys"]]
    flags = np.concatenate([expand(x.as_py(), np.uint8) for x in probes["flags"]])
    distinct, _, place, counts = _distinct(np.concatenate(keys))
    repeated = (counts > 1) | (np.bincount(place, flags > 1, len(distinct)) > 0)
    hits = (repeated & (np.bincount(place, flags & 1, len(distinct)) > 0))[place]
    return table(_HITS, [(c, b, np.packbits(h).tobytes()) for c, b, h in zip(
        probes["chunk"].to_pylist(), probes["bucket"].to_pylist(), np.split(hits, np.cumsum([len(k) for k in keys])[:-1]))])


def _extend(block: int, passage: int, bits: int, docs: pa.Table, hits: pa.Table) -> pa.Table:
    if not hits.num_rows:
        return table(_PASSAGES, [])
    chunk = docs["chunk"][0].as_py()
    docs, words = _words(docs)
    at, keys = _windows(words, block)
    keys, _, place, _ = _distinct(keys & _BLOCK_BITS)
    bits_of = {r["bucket"]: r["hits"] for r in hits.to_pylist()}
    hit = np.concatenate([np.unpackbits(np.frombuffer(bits_of[b], np.uint8), count=s.stop - s.start) for b, s in by_bucket(keys, bits)])
    total = np.zeros(len(words.hash) + 1, np.int64)
    total[at[hit[place] > 0] + 1] = 1
    total = np.cumsum(total)
    at, keys = _windows(words, passage)
    near = total[at + passage - block + 1] > total[at]
    at = at[near]
    keys, first, _, counts = _distinct(keys[near])
    text = np.searchsorted(words.offset, at[first], "right") - 1
    ids = np.array([_FIRST_ID if d is None else d for d in docs["doc_id"].to_pylist()], np.int64)[text]
    places = (at[first] - words.offset[text]).astype(np.uint32)
    return table(_PASSAGES, [(b, chunk, squeeze_sorted(keys[s]), squeeze(ids[s]), squeeze(places[s]), np.packbits(counts[s] > 1).tobytes())
                             for b, s in by_bucket(keys, bits)])


def _earliest(passages: pa.Table) -> pa.Table:
    keys = [expand_sorted(x.as_py()) for x in passages["keys"]]
    ids, places = (np.concatenate([expand(x.as_py(), t) for x in passages[c]]) for c, t in (("docs", np.int64), ("places", np.uint32)))
    again = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(k)) for x, k in zip(passages["again"], keys)])
    merged = np.concatenate(keys)
    order = np.lexsort((places, ids, merged))
    new = np.append(True, np.diff(merged[order]) > 0)
    first = np.zeros(len(merged), bool)
    first[order[new]] = True
    group = np.cumsum(new) - 1
    repeated = np.zeros(len(merged), bool)
    repeated[order] = ((np.bincount(group) > 1) | (np.bincount(group, again[order]) > 0))[group]
    rows, at = [], 0
    for chunk, bucket, k in zip(passages["chunk"].to_pylist(), passages["bucket"].to_pylist(), keys):
        told = repeated[at:at + len(k)]
        if told.any():
            rows.append((chunk, bucket, squeeze_sorted(k[told]), np.packbits(first[at:at + len(k)][told]).tobytes()))
        at += len(k)
    return table(_REPEATS, rows)


def _keep(passage: int, docs: pa.Table, repeats: pa.Table) -> pa.Table:
    docs, words = _words(docs)
    removed = np.zeros(len(words.hash), bool)
    if repeats.num_rows:
        rows = sorted(repeats.to_pylist(), key=lambda r: r["bucket"])
        parts = [expand_sorted(r["keys"]) for r in rows]
        known = np.concatenate(parts)
        first = np.concatenate([np.unpackbits(np.frombuffer(r["first"], np.uint8), count=len(k)) for r, k in zip(rows, parts)])
        at, keys = _windows(words, passage)
        found = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        same = known[found] == keys
        at, found = at[same], found[same]
        # the earliest occurrence stays: it is the first in this chunk, and no chunk has an earlier one
        stays = np.zeros(len(at), bool)
        stays[np.unique(found, return_index=True)[1]] = True
        at = at[~(stays & (first[found] > 0))]
        edge = np.bincount(at, minlength=len(removed) + 1) - np.bincount(at + passage, minlength=len(removed) + 1)
        removed = np.cumsum(edge)[:-1] > 0
    rows = []
    for doc, text, a, b in zip(docs["doc_id"].to_pylist(), docs["text"], words.offset, words.offset[1:]):
        kept = text.as_buffer().to_pybytes().split() if b > a else []
        gone = int(removed[a:b].sum())
        rows.append((doc, int(b - a), gone, b" ".join(compress(kept, ~removed[a:b]) if gone else kept).decode()))
    return table(_KEPT, rows)


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word inside a passage of ``passage`` words that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and a smaller position; passages
    are compared as they are in the input. Words are runs of anything but spaces, tabs and line
    breaks. Returns ``doc_id, n_words, n_removed, text``, with the words kept joined by single
    spaces. One row per input row: of rows with the same id the one with the smaller text comes
    first, and null ids come before all others. Null texts have no words and give an empty
    text; other columns are ignored. Passages are told apart by 64-bit hashes.
    """
    block = (passage + 1) // 2
    chunks, bits = in_chunks(docs)
    hits = (chunks.groupBy("chunk").applyInArrow(lambda t: _probe(block, bits, t), "bucket long, chunk long, keys binary, flags binary")
            .groupBy("bucket").applyInArrow(_match, "chunk long, bucket long, hits binary"))
    repeats = (chunks.groupBy("chunk").cogroup(hits.groupBy("chunk"))
               .applyInArrow(lambda t, h: _extend(block, passage, bits, t, h),
                             "bucket long, chunk long, keys binary, docs binary, places binary, again binary")
               .groupBy("bucket").applyInArrow(_earliest, "chunk long, bucket long, keys binary, first binary"))
    return chunks.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        lambda t, r: _keep(passage, t, r), "doc_id long, n_words long, n_removed long, text string")
