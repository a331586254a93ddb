"""The corpus pipeline over a small corpus with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import corpus_pipeline
from visitlens.llm import piece_encoding, quality_classifier
from visitlens.llm.queries import read, vocabulary


def test_stages_keep_columns_and_the_last_one_encodes(spark, odd_dir):
    docs = read(spark, odd_dir, "documents")
    labels = read(spark, odd_dir, "labels")
    kept = {r["doc_id"] for r in quality_classifier.classify(docs, labels).where("kept").collect()}
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, odd_dir).checkpoint()
        after = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and after <= before
        assert after == (kept if k == 0 else before if k > 1 else after)
        assert len(after) > 0.5 * len(before)
    encoded = corpus_pipeline.run(spark, odd_dir)
    want = piece_encoding.encode_texts(docs, vocabulary("piece_bpe_32k.model"))
    assert encoded.columns == want.columns
    assert sorted(map(str, encoded.collect())) == sorted(map(str, want.collect()))
