"""Sharding on a hash ring: equal counts, gapless slots and few moves."""

from __future__ import annotations

import collections

from visitlens.llm.sharding import assign_shards, write_shards
from visitlens.session import work_dir


def shards_of(df, shards):
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in assign_shards(df, "doc_id", shards).collect()}


def test_shards_are_equal_and_another_one_moves_few_rows(spark):
    docs = spark.range(20_011).withColumnRenamed("id", "doc_id")
    before, after = shards_of(docs, 24), shards_of(docs.repartition(3), 25)
    for placed, shards in ((before, 24), (after, 25)):
        slots = collections.defaultdict(list)
        for shard, slot in placed.values():
            slots[shard].append(slot)
        assert len(placed) == 20_011 and len(slots) == shards
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    moved = sum(before[k][0] != after[k][0] for k in before) / len(before)
    assert 1 / 25 - 0.001 <= moved < 0.1  # a plain remainder would move 96 %


def test_repeated_and_null_keys_and_clashing_columns(spark):
    rows = [(None, f"t{k}", 9) for k in range(50)] + [(1, "same", 9)] * 30 + [(2, None, 9), (3, "x" * 1_000_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = assign_shards(docs, "doc_id", 5)
    found = placed.collect()
    assert placed.columns == ["doc_id", "text", "shard", "slot"]
    assert collections.Counter((r["doc_id"], r["text"]) for r in found) == collections.Counter(r[:2] for r in rows)
    counts = collections.Counter(r["shard"] for r in found)
    assert sorted(counts.values()) == [16, 16, 16, 17, 17]
    assert assign_shards(docs.limit(0), "doc_id", 5).collect() == []
    path = write_shards(placed, f"{work_dir(spark, 'shards')}/docs", file_rows=7)
    assert collections.Counter(r["shard"] for r in spark.read.parquet(path).collect()) == counts
