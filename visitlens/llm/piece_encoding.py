"""Encode texts with a SentencePiece BPE model by vectorised merge rounds, and decode them.

All words that a worker has not met yet are merged together. Their symbols lie in one flat
array; each round finds the best-ranked pair of every word, merges its occurrences from the left
and compacts the array, until no pair remains. The ids equal the ``sentencepiece`` library's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.words import slices

SPACE = "▁"
#: distinct words whose ids a worker keeps
KEPT_WORDS = 300_000
#: new words merged at a time
MERGED_WORDS = 50_000
_NONE = np.int64(1 << 40)


class PieceModel:
    """Merge tables of a model file, and the ids of the words met so far."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        sp, n = self.library, self.library.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(n)]
        pieces = {sp.id_to_piece(i): i for i in range(n) if not special[i]}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # characters that occur in pieces but are no pieces get symbols beyond the ids
        chars = sorted({c for p in pieces for c in p})
        symbols = pieces | {c: n + k for k, c in enumerate(c for c in chars if c not in pieces)}
        self.n, self.radix = n, len(chars) + n + 1
        self.chars = np.array([ord(c) for c in chars], np.uint32)
        self.char_symbols = np.array([symbols[c] for c in chars], np.int64)
        scores = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in pieces.values()}, reverse=True))}
        rank = {p: scores[sp.get_score(i)] for p, i in pieces.items()}
        pairs = {symbols[p[:k]] * self.radix + symbols[p[k:]]: (rank[p], i) for p, i in pieces.items()
                 for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64).T
        self.neighbours = np.unique(np.array(
            [symbols[a] * self.radix + symbols[b] for p in pieces for a, b in zip(p, p[1:])], np.int64))
        # A merge may open a pair of a better rank, which then comes before further merges of
        # the first kind. Such pieces, and those that share a rank, are merged one at a time.
        best = np.full(self.radix, _NONE)
        np.minimum.at(best, self.pairs // self.radix, self.ranks)
        np.minimum.at(best, self.pairs % self.radix, self.ranks)
        shared = np.bincount(list(rank.values())) > 1
        self.single = np.zeros(self.radix, bool)
        for p, i in pieces.items():
            self.single[i] = best[i] <= rank[p] or shared[rank[p]]
        self.known: dict[str, bytes] = {}

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left * self.radix + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        symbol = np.where(self.chars[at] == points, self.char_symbols[at], self.radix - 1)
        place = np.arange(len(points))
        # no merge crosses two characters that stand side by side in no piece
        first = np.ones(len(points), bool)
        keys = symbol[:-1] * self.radix + symbol[1:]
        near = np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)
        first[1:] = self.neighbours[near] != keys
        first[offsets[:-1][offsets[:-1] < len(points)]] = True
        done, changed = [], np.arange(len(symbol))
        rank, piece = np.full(len(symbol), _NONE), np.zeros(len(symbol), np.int64)
        while len(symbol):
            starts = np.flatnonzero(first)
            after = np.minimum(changed + 1, len(symbol) - 1)
            rank[changed], piece[changed] = self._lookup(symbol[changed], symbol[after])
            rank[changed[first[after] | (after == changed)]] = _NONE
            sizes = np.diff(np.append(starts, len(symbol)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ended = best == _NONE
            done.append((place[ended], symbol[ended]))
            hit = np.flatnonzero((rank == best) & ~ended)
            if not len(hit):
                break
            # of overlapping occurrences every other one counts, from the left
            new_run = np.append(True, (np.diff(hit) > 1) | first[hit[1:]])
            order = np.arange(len(hit))
            hit_kept = (order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0
            segment = np.searchsorted(starts, hit, "right")
            first_hit = np.append(True, np.diff(segment) > 0)
            hit = hit[np.where(self.single[piece[hit]], first_hit, hit_kept)]
            symbol[hit] = piece[hit]
            kept = ~ended
            kept[hit + 1] = False
            hit = (np.cumsum(kept) - 1)[hit]
            symbol, place, first, rank, piece = (x[kept] for x in (symbol, place, first, rank, piece))
            changed = np.concatenate([hit, hit[~first[hit]] - 1])
        place, symbol = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int),) * 2
        order = np.argsort(place)
        place, symbol = place[order], symbol[order]
        bounds = np.searchsorted(place, offsets)
        ids = symbol.astype(np.int32)
        out = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        unknown = np.flatnonzero(symbol >= self.n)
        for w in np.unique(np.searchsorted(bounds, unknown, "right") - 1).tolist():
            a, b = bounds[w], bounds[w + 1]
            out[w] = np.array([i for s, p in zip(symbol[a:b].tolist(), place[a:b].tolist()) for i in (
                [s] if s < self.n else [self.bytes[x] for x in chr(points[p]).encode()])], np.int32).tobytes()
        return out

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text, with an end id and nothing else added."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        units = []
        for text in texts:
            first, *rest = self.library.normalize(text).split(SPACE)
            # spaces in a row may merge with each other, so such a text stays in one piece
            units.append([first, *[SPACE + w for w in rest]] if all(rest) else [SPACE.join([first, *rest])])
        new = [w for w in set().union(*units) if w not in self.known] if units else []
        for at in range(0, len(new), MERGED_WORDS):
            part = new[at:at + MERGED_WORDS]
            self.known.update(zip(part, self.merge(part)))
        end = np.array([self.library.eos_id()], np.int32).tobytes()
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, u), end]), np.int32) for u in units]


@cache
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _encoded(path: str, batches):
    model = _model(path)
    for batch in slices(batches):
        ids = model.encode(t or "" for t in batch["text"].to_pylist())
        yield batch, ids, model


def _with_ids(path: str, batches):
    for batch, ids, _ in _encoded(path, batches):
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], column], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids``: the ids of every whole text under a SentencePiece BPE model file.

    An end id follows each text. A null text counts as empty. One row per input row; other
    columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_with_ids, model), "doc_id long, ids array<int>")


def _decoded(path: str, batches):
    model = _model(path).library
    for batch in batches:
        texts = [None if x is None else model.decode(x) for x in batch["ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give a null text."""
    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        partial(_decoded, model), "doc_id long, text string")


def _digests(path: str, batches):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch, encoded, model in _encoded(path, batches):
        names = list(map(str, range(model.n)))
        rows = []
        for ids in encoded:
            ids = ids.tolist()
            rows.append((len(ids), sha(" ".join(map(names.__getitem__, ids))), sha(model.library.decode(ids))))
        counts, hashes, texts = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hashes), pa.array(texts)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text in one pass, keeping digests instead of ids and texts.

    Returns ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by spaces) and
    ``decoded_sha256`` (the decoded text). Rows and nulls are treated as by ``encode_texts``.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_digests, model), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
