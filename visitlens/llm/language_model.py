"""Score texts with a word bigram model by deleted interpolation.

The probability of a token mixes its relative frequency after the previous token, its relative
frequency anywhere and a uniform share. The mixture weights depend on how often the previous
token occurs; expectation-maximisation learns them on held-out counts: each training token is
judged by the counts of the corpus without that occurrence.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.exchange import by_bucket, expand, expand_sorted, in_chunks, squeeze, squeeze_sorted, table
from visitlens.llm.words import WHITE_SPACE, mix, scan_words
from visitlens.session import cut_lineage

#: every seventh document, by a checksum of its id, is held out of training
FOLDS, HELD_OUT_FOLD = 7, 2
#: rounds of expectation-maximisation
ROUNDS = 60

_END = np.uint64(0x5851F42D4C957F2D)
#: pairs are told apart by their first 48 bits, which are cheaper to send
_PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_STEPS = 4  # of held-out counts for each doubling

_QUESTION = pa.schema([("kind", pa.int64()), ("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWER = pa.schema([("chunk", pa.int64()), ("kind", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary()),
                     ("n_distinct", pa.int64()), ("n_total", pa.int64())])
_COUNTED = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()),
                      ("pairs", pa.binary()), ("n_distinct", pa.int64()), ("n_total", pa.int64())])
_QUESTION_SQL = "kind long, bucket long, chunk long, keys binary, counts binary"
_ANSWER_SQL = "chunk long, kind long, bucket long, counts binary, n_distinct long, n_total long"
_COUNTED_SQL = "doc_ids array<long>, sizes array<long>, words binary, pairs binary, n_distinct long, n_total long"


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % FOLDS == HELD_OUT_FOLD


def _tokens(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all tokens, of each with the one before, and the tokens of each document."""
    words = scan_words(docs["text"].combine_chunks(), WHITE_SPACE, fold_case=True)
    tokens = np.insert(words.hash, words.offset[1:], _END)
    before = np.roll(tokens, 1)
    before[:1] = _END  # a text's first token follows the end of another
    return tokens, mix(before * np.uint64(3) + tokens) & _PAIR_BITS, words.counts() + 1


def _ask(bits: int, docs: pa.Table) -> pa.Table:
    tokens, pairs, sizes = _tokens(docs)
    trained = np.repeat([not held_out(d) for d in docs["doc_id"].to_pylist()], sizes)
    rows = []
    for kind, keys in enumerate((tokens, pairs)):
        keys, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, trained, len(keys)).astype(np.uint32)
        rows += [(kind, b, docs["chunk"][0].as_py(), squeeze_sorted(keys[s]), squeeze(counts[s])) for b, s in by_bucket(keys, bits)]
    return table(_QUESTION, rows)


def _count(questions: pa.Table) -> pa.Table:
    keys = [expand_sorted(x.as_py()) for x in questions["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([expand(x.as_py(), np.uint32) for x in questions["counts"]])
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    kind, bucket = questions["kind"][0].as_py(), questions["bucket"][0].as_py()
    rows = [(c, kind, bucket, squeeze(a), None, None) for c, a in zip(questions["chunk"].to_pylist(), answers)]
    if kind == 0:
        rows.append((-1, kind, bucket, None, int((totals > 0).sum()), int(totals.sum())))
    return table(_ANSWER, rows)


def _attach(docs: pa.Table, answers: pa.Table) -> pa.Table:
    if not docs.num_rows:  # the buckets' totals
        return table(_COUNTED, [(None, None, None, None, r["n_distinct"], r["n_total"]) for r in answers.to_pylist()])
    tokens, pairs, sizes = _tokens(docs)
    found = sorted(answers.select(["kind", "bucket", "counts"]).to_pylist(), key=lambda r: (r["kind"], r["bucket"]))
    counts = []
    for kind, keys in enumerate((tokens, pairs)):
        place = np.unique(keys, return_inverse=True)[1]
        counts.append(np.concatenate([expand(r["counts"], np.uint64) for r in found if r["kind"] == kind])[place])
    return table(_COUNTED, [(docs["doc_id"].to_pylist(), sizes.tolist(), squeeze(counts[0]), squeeze(counts[1]), None, None)])


def token_counts(docs: DataFrame) -> DataFrame:
    """The training counts of every token and of every token with the one before it, packed
    by chunks of documents, and rows with the number of distinct and of all training tokens."""
    chunks, bits = in_chunks(docs)
    answers = (chunks.groupBy("chunk").applyInArrow(lambda t: _ask(bits, t), _QUESTION_SQL)
               .groupBy("kind", "bucket").applyInArrow(_count, _ANSWER_SQL))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_attach, _COUNTED_SQL)


def _unpacked(batches):
    """Of each chunk: ids, tokens per document, and the counts of words, pairs and contexts."""
    for batch in batches:
        for ids, sizes, words, pairs in zip(*(batch[c] for c in ("doc_ids", "sizes", "words", "pairs"))):
            sizes = np.array(sizes.as_py(), np.int64)
            words, pairs = expand(words.as_py(), np.uint64).astype(float), expand(pairs.as_py(), np.uint64).astype(float)
            before = np.roll(words, 1)
            before[:1] = words[-1]  # each text's last token is the end
            yield ids.as_py(), sizes, words, pairs, before


def _parts(words, pairs, before, total, distinct):
    """Context class and the probabilities that are mixed."""
    context = np.where(before > 0, np.floor(np.log2(np.maximum(before, 1))) + 1, 0).astype(np.int64)
    return context, pairs / np.maximum(before, 1), words / max(total, 1), 1 / (distinct + 1)


def _held_out_counts(total: int, distinct: int, batches):
    step = lambda p: np.where(p > 0, np.round(_STEPS * np.log2(np.maximum(p, 1e-300))), 1).astype(np.int64)
    for ids, sizes, words, pairs, before in _unpacked(batches):
        own = np.repeat([not held_out(d) for d in ids], sizes)
        context, pair, word, _ = _parts(*(x[own] - 1 for x in (words, pairs, before)), total - 1, distinct)
        cells, n = np.unique(np.stack([context, step(pair), step(word)]), axis=1, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*cells, n)], ["context", "pair", "word", "n"])


def mixture_weights(cells: np.ndarray, distinct: int, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of pair, word and uniform probability for each context class.

    ``cells`` holds rows of context class, the steps of both probabilities and a count.
    """
    weights = np.tile([0.4, 0.4, 0.2], (65, 1))
    weights[0] = [0, 0.7, 0.3]  # an unseen context says nothing
    for context in np.unique(cells[:, 0]):
        _, pair, word, n = cells[cells[:, 0] == context].T
        parts = np.stack([np.where(x == 1, 0, 2.0 ** (x / _STEPS)) for x in (pair, word)] + [np.full(len(n), 1 / (distinct + 1))])
        w = weights[context]
        for _ in range(rounds):
            shares = parts * w[:, None]
            w = (shares / shares.sum(0) * n).sum(1) + [0, 0, 1e-3]  # never rule out new words
            w = w / w.sum()
        weights[context] = w
    return weights


def _score(weights: np.ndarray, total: int, distinct: int, batches):
    for ids, sizes, words, pairs, before in _unpacked(batches):
        context, pair, word, uniform = _parts(words, pairs, before, total, distinct)
        w = weights[context]
        starts = np.cumsum(sizes) - sizes
        sums = lambda x: np.add.reduceat(x, starts)
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([held_out(d) for d in ids]), pa.array(sizes),
            pa.array(sums((words > 0).astype(np.int64))), pa.array(np.full(len(ids), total)),
            pa.array(sums(np.log10((words + 1) / (total + distinct + 1)))),
            pa.array(sums(np.log10(w[:, 0] * pair + w[:, 1] * word + w[:, 2] * uniform)))],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of the documents and score all of them.

    Tokens are runs of anything but spaces, tabs and line breaks, with A-Z as a-z, and one end.
    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 of add-one word frequencies) and ``score`` (log10 probability under
    the interpolated model). One row per input row. A null text is empty and has only its end;
    a null id counts as an empty one for the choice of training documents; other columns are
    ignored. Without training documents every token has the uniform probability.
    """
    counted = cut_lineage(token_counts(docs))
    distinct, total = (int(x or 0) for x in counted.agg(F.sum("n_distinct"), F.sum("n_total")).first())
    chunks = counted.where("sizes is not null").select("doc_ids", "sizes", "words", "pairs")
    # the table's size depends on the range of counts only, not on the number of documents
    cells = (chunks.mapInArrow(partial(_held_out_counts, total, distinct), "context long, pair long, word long, n long")
             .groupBy("context", "pair", "word").agg(F.sum("n").alias("n")).collect())
    weights = mixture_weights(np.array(cells, np.int64).reshape(-1, 4), distinct)
    return chunks.mapInArrow(partial(_score, weights, total, distinct),
                             "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                             "base_score double, score double")
