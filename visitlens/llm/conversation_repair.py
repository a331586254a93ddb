"""Repair damaged conversations with the cheapest edits.

A sound conversation has roles ``(system? (user assistant)+)?`` and complete, non-empty messages
that occur once. Edits of a message are ``K`` keep (cost 0), ``R`` give it the role user or
assistant (1), ``D`` delete (2) and ``I`` insert an empty message (5). Blank messages and repeats
must be deleted; a truncated one that stays costs 5 more. Of equally cheap repairs the one whose
letters come first in ASCII order is taken.

The search is Hirschberg's: what the edits so far have made of the roles is one of four states, so
costs up to a message are a vector of four numbers. The vector of the first half, worked out
forwards, and that of the second, worked out backwards, meet at the middle message. The cheapest
state there splits the task into two halves that are solved alike, so no table of all messages
and states is kept.

Rows are dealt by conversation and turn into parts of about :data:`PART_BYTES`, and a long
conversation spreads over several of them. The same crossing of vectors joins its parts: each sends
its costs from state to state, which is all that the others need to know. Only conversations at a
part's ends can be cut, so what the Spark driver joins is bounded by the number of parts.

Defined results: a null ``role`` or ``text`` is one space; rows with a null ``conv_id`` are one
conversation; null turns come first; rows of equal turn are ordered by role and text, and equal rows
are repeats. Texts are read whole. An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitlens.session import cut_lineage

#: text bytes in a part, which one task works on
PART_BYTES = 16 << 20
#: leading characters of a text that can decide where a part ends
_BOUND_CHARS = 32

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: states: no message yet, after a system, a user and an assistant message; where each role leads
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: the user or assistant message that may follow each state, and what a conversation still lacks there
_NEXT_ROLE = ("user", "user", "assistant", "user")
_MISSING = ("", "II", "I", "")

_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("cut", pa.bool_()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
    ("turns", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string()), *[(c, pa.int64()) for c in _COUNTS],
    ("audit", pa.string()), ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
_REPORT_SCHEMA = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *[(c, pa.int64()) for c in _COUNTS],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])


@lru_cache(maxsize=None)
def _steps(symbol: str) -> list[list[tuple[int, str] | None]]:
    """From state to state, the cheapest edits of one message and the inserts before it.

    A symbol is ``x`` for a message that must go, or else its role's initial, with ``!`` if truncated.
    """
    table = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserts in range(3):
            options = [(DELETE, "D", state)]
            if symbol != "x":
                extra = TRUNCATED if symbol.endswith("!") else 0
                options.append((REROLE + extra, "R", _AFTER[state, _NEXT_ROLE[state][0]]))
                if (state, symbol[:1]) in _AFTER:
                    options.append((extra, "K", _AFTER[state, symbol[:1]]))
            for cost, letter, end in options:
                found = (INSERT * inserts + cost, "I" * inserts + letter)
                table[start][end] = min(found, table[start][end] or found)
            state = _AFTER[state, _NEXT_ROLE[state][0]]
    return table


# Vectors hold for each state None or (cost, rank): ranks order the letters that lead to the states.
# Letters for different states differ before either ends, so ranks are all that later steps need.

@lru_cache(maxsize=1 << 16)
def _forward(vector: tuple, symbol: str) -> tuple[tuple, int]:
    """The vector after one more message, less its least cost, and that cost."""
    steps = _steps(symbol)
    best = [min(((v[0] + steps[a][b][0], v[1], steps[a][b][1]) for a, v in enumerate(vector)
                 if v and steps[a][b]), default=None) for b in range(4)]
    order = sorted(x[1:] for x in best if x)
    least = min(x[0] for x in best if x)
    return tuple((x[0] - least, order.index(x[1:])) if x else None for x in best), least


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple, symbol: str) -> tuple:
    """Costs from each state to the end, with one more message in front, less the least of them."""
    found = [min((step[0] + cost for step, cost in zip(row, costs) if step and cost is not None), default=None)
             for row in _steps(symbol)]
    least = min(x for x in found if x is not None)
    return tuple(None if x is None else x - least for x in found)


def _run(symbols: list[str], lo: int, hi: int, start: int) -> tuple[tuple, int]:
    vector, total = tuple((0, 0) if a == start else None for a in range(4)), 0
    for i in range(lo, hi):
        vector, least = _forward(vector, symbols[i])
        total += least
    return vector, total


def _best_end(vector: tuple) -> int:
    """The state to end a conversation in, what it lacks there included."""
    return min((v[0] + INSERT * len(_MISSING[b]), v[1], b) for b, v in enumerate(vector) if v)[2]


def cheapest_edits(symbols: list[str], start: int, end: int) -> list[str]:
    """Letters for each message, the inserts before it first, that lead from ``start`` to ``end``."""
    letters, tasks = [], [(0, len(symbols), start, end)]
    while tasks:
        lo, hi, a, b = tasks.pop()
        if hi - lo == 1:
            letters.append(_steps(symbols[lo])[a][b][1])
            continue
        middle = (lo + hi) // 2
        ahead, _ = _run(symbols, lo, middle, a)
        behind = tuple(0 if s == b else None for s in range(4))
        for i in range(hi - 1, middle - 1, -1):
            behind = _backward(behind, symbols[i])
        crossing = min((v[0] + behind[s], v[1], s) for s, v in enumerate(ahead) if v and behind[s] is not None)[2]
        tasks += [(middle, hi, crossing, b), (lo, middle, a, crossing)]
    return letters


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """The rows of each conversation in a part, with the conversation's id and the part's number."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, key=lambda r: (r["conv_id"], r["part"])):
        yield key, list(group)


def _symbols(rows: list[dict]) -> list[str]:
    """One symbol for each message; a row's further copies are repeats."""
    out = []
    for r in rows:
        role = r["initial"] if r["initial"] in ("s", "u", "a") else "?"
        out.append("x" if r["fault"] in ("blank", "duplicate") else role + "!" * (r["fault"] == "truncated"))
        out += ["x"] * (r["copies"] - 1)
    return out


def _placed(messages: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies and first fault, in order, dealt into parts."""
    rows = (messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                            F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                            F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("said", F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256))
            .withColumn("at", F.struct(F.col("turn").isNotNull().alias("known"), "turn")))
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said")).agg(F.min("at").alias("first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    rows = (rows.join(first, rows["conv_id"].eqNullSafe(first["_conv"]) & (rows["said"] == first["_said"]))
            .select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"), F.substring("role", 1, 1).alias("initial")))
    size = messages.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return cut_lineage(rows.repartitionByRange(1 + size // PART_BYTES, "conv_id", "turn", "role", F.substring("text", 1, _BOUND_CHARS))
                       .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("part", F.spark_partition_id()))


def _crossings(rows: DataFrame) -> dict[tuple, tuple[int, int]]:
    """For each part of a conversation that several parts share, the states it starts and ends in."""
    ends = rows.groupBy("part").agg(F.min(F.struct("conv_id")).alias("low"), F.max(F.struct("conv_id")).alias("high")).collect()
    parts = {}
    for e in ends:
        for conv_id in {e["low"][0], e["high"][0]}:
            parts.setdefault(conv_id, []).append(e["part"])
    shared = [c for c, p in parts.items() if len(p) > 1]
    if not shared:
        return {}

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id, part), found in _by_conversation(batches):
            symbols = _symbols(found)
            table = []
            for start in range(4):
                vector, total = _run(symbols, 0, len(symbols), start)
                table.append([[v[0] + total, v[1]] if v else None for v in vector])
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "part": part, "costs": table}], schema=pa.schema([
                ("conv_id", pa.int64()), ("part", pa.int32()), ("costs", pa.list_(pa.list_(pa.list_(pa.int64()))))]))

    known = [c for c in shared if c is not None]
    kept = F.col("conv_id").isin(known) | (F.col("conv_id").isNull() if None in shared else F.lit(False))
    sent = rows.where(kept).select("conv_id", "part", "initial", "fault", "copies").mapInArrow(
        costs, "conv_id long, part int, costs array<array<array<long>>>").collect()
    crossings = {}
    for conv_id in shared:
        vector, came = ((0, 0), None, None, None), []
        of = sorted((r["part"], r["costs"]) for r in sent if r["conv_id"] == conv_id)
        for _, table in of:
            best = [min(((v[0] + table[a][b][0], v[1], table[a][b][1], a) for a, v in enumerate(vector)
                         if v and table[a][b]), default=None) for b in range(4)]
            order = sorted(x[1:3] for x in best if x)
            came.append([x and x[3] for x in best])
            vector = tuple((x[0], order.index(x[1:3])) if x else None for x in best)
        end = _best_end(vector)
        for (part, _), before in zip(reversed(of), reversed(came)):
            crossings[conv_id, part] = (before[end], end)
            end = before[end]
    return crossings


def _repaired(rows: list[dict], start: int, end: int | None) -> dict:
    """Counts of faults, the edits and the messages left of a conversation or a part of it."""
    symbols = _symbols(rows)
    missing = ""
    if end is None:
        end = _best_end(_run(symbols, 0, len(symbols), start)[0])
        missing = _MISSING[end]
    letters = cheapest_edits(symbols, start, end) + [missing]
    state, cost, messages = start, 0, []
    texts = (r["text"] for r in rows for _ in range(r["copies"]))
    roles = (r["role"] for r in rows for _ in range(r["copies"]))
    for edits, symbol in zip(letters, [*symbols, ""]):
        for letter in edits:
            role, text = _NEXT_ROLE[state], ""
            if letter != "I":
                text, kept_role = next(texts), next(roles)
                role = kept_role if letter == "K" else role
                cost += DELETE if letter == "D" else REROLE * (letter == "R") + TRUNCATED * symbol.endswith("!")
            else:
                cost += INSERT
            if letter != "D":
                messages.append({"role": role, "text": text})
                state = _AFTER[state, role[:1]]
    turns = {r["turn"] for r in rows} - {None}
    count = {f: sum(r["copies"] if r["fault"] == "blank" else 1 for r in rows if r["fault"] == f) for f in ("blank", "duplicate", "truncated")}
    count["duplicate"] += sum(r["copies"] - 1 for r in rows if r["fault"] != "blank")
    return count | {
        "first_turn": min(turns, default=None), "last_turn": max(turns, default=None), "turns": len(turns),
        "first_role": rows[0]["initial"], "last_role": rows[-1]["initial"],
        "illegal": sum(r["copies"] - 1 for r in rows) + sum(not _legal(a["initial"], b["initial"]) for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": "".join(letters), "messages": messages}


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Each conversation's faults, edits and repaired messages.

    A conversation has one row, or one for each ``part`` that it was dealt to, with ``cut`` true.
    """
    rows = _placed(messages)
    crossings = _crossings(rows)
    last = {}
    for conv_id, part in crossings:
        last[conv_id] = max(part, last.get(conv_id, part))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for (conv_id, part), found in _by_conversation(batches):
            start, end = crossings.get((conv_id, part), (0, None))
            row = _repaired(found, start, end)
            if last.get(conv_id) == part:
                row = _completed(row, end)
            done.append(row | {"conv_id": conv_id, "part": part, "cut": conv_id in last})
            size += len(found)
            if size > 5_000:
                yield pa.RecordBatch.from_pylist(done, schema=_SCHEMA)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, schema=_SCHEMA)

    return rows.mapInArrow(repaired, from_arrow_schema(_SCHEMA))


def _completed(row: dict, end: int) -> dict:
    """The last part of a cut conversation, with the messages that it still lacks."""
    missing = _MISSING[end]
    roles = ("user", "assistant")[-len(missing):] if missing else ()
    return row | {"cost": row["cost"] + INSERT * len(missing), "audit": row["audit"] + missing,
                  "messages": row["messages"] + [{"role": r, "text": ""} for r in roles]}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation, with a digest of its repaired ``role:text`` lines.

    A digest reads its bytes in order, so a cut conversation's parts pass through one task one after
    the other; all others stay where they are.
    """
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0))
    whole = repaired.where("NOT cut").select("conv_id", gaps.alias("gaps"), *_COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            digest, total, audit, turns, before, started = hashlib.sha256(), dict.fromkeys(_COUNTS, 0), [], 0, None, False
            first = last = None
            for r in parts:
                for m in r["messages"]:
                    digest.update(f"{'\n' if started else ''}{m['role']}:{m['text']}".encode())
                    started = True
                for c in _COUNTS:
                    total[c] += r[c]
                total["illegal"] += before is not None and not _legal(before, r["first_role"])
                before = r["last_role"]
                audit.append(r["audit"])
                if r["turns"]:
                    turns += r["turns"] - (r["first_turn"] == last)
                    first, last = r["first_turn"] if first is None else first, r["last_turn"]
            yield pa.RecordBatch.from_pylist([total | {
                "conv_id": conv_id, "gaps": last - first + 1 - turns if turns else 0, "audit": "".join(audit),
                "repaired_sha256": digest.hexdigest()}], schema=_REPORT_SCHEMA)

    cut = repaired.where("cut").repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(joined, from_arrow_schema(_REPORT_SCHEMA))
    return whole.unionByName(cut)
