"""Conversation repair against a plain search. All chat turns below are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import heapq
import random
import re

import pytest

from visitlens.llm import conversation_repair
from visitlens.llm.conversation_repair import repair_conversations, repair_report

LEADS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLE = ("user", "user", "assistant", "user")


def cheapest(rows):
    """Faults and the cheapest edits by Dijkstra's search over costs and letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        letters = re.findall("[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen
                      else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, kept = heapq.heappop(queue)
        if i == len(rows) and state in (0, 3):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        steps = [(5, "I", i, ROLE[state], "")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state, kept))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                steps += [(1 + extra, "R", i + 1, ROLE[state], text), (extra, "K", i + 1, role, text)]
        for more, letter, after, role, text in steps:
            if (state, role[:1]) in LEADS:
                heapq.heappush(queue, (cost + more, audit + letter, after, LEADS[state, role[:1]], (*kept, f"{role}:{text}")))
    turns = [t for t, _, _ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("part_bytes", [16 << 20, 60])
def test_repairs_are_the_cheapest_whole_or_cut(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(conversation_repair, "PART_BYTES", part_bytes)
    rng = random.Random(3)
    texts = ["Yes.", "No!", "so", "", " \n", "Why?", "Fine. \n", "é", None]
    rows = [(c, rng.choice([None, *range(6 + 40 * (c == 5))]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.3 else f"{rng.random()}.")
            for c in [None, *range(30)] for _ in range(rng.randint(1, 9) if c != 5 else 120)]
    rows += rows[:5]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(repair_conversations(table)).collect()}
    by_id = collections.defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    assert found == {c: cheapest(sorted(r, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2].encode()))) for c, r in by_id.items()}


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t} " + "long " * 5 + ".") for t in range(20_000)] + [(2, 0, "user", "x" * 2_000_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in repair_report(repair_conversations(table)).collect()}
    assert (found[1]["cost"], found[1]["audit"], found[2]["audit"]) == (0, "K" * 20_000, "D")
    assert repair_report(repair_conversations(table.limit(0))).collect() == []
