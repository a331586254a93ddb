"""Deal rows into shards of equal size on a hash ring, so that another shard moves few of them.

Each shard owns :data:`VIRTUAL_NODES` points of the ring, and a row belongs to the first point
clockwise from the hash of its key. A shard takes no more than its equal part of the rows: what
exceeds it goes on clockwise to the next shard with room. So the shards' row counts differ by one at
most, while most rows stay in place when a shard is added.

Where the surplus goes is decided for whole arcs of the ring: the Spark driver sees one count for
each virtual node, however many rows there are. Rows are numbered in ring order by range partitions
and find their shard and slot by that number.

Defined results: rows with equal or null keys are told apart by their other columns; equal rows are
interchangeable and all kept. An empty table gives an empty result. Columns named ``shard`` or
``slot`` are replaced.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from visitlens.operators.ordering import sequence_number

#: points of each shard on the ring; more of them make the natural shares more equal
VIRTUAL_NODES = 512


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard that owns each.

    A position depends on the shard's and the node's number alone, so further shards only add some.
    """
    nodes = sorted((int.from_bytes(hashlib.blake2b(f"{s}:{v}".encode(), digest_size=8).digest(), "big", signed=True), s)
                   for s in range(shards) for v in range(virtual_nodes))
    return np.array([p for p, _ in nodes]), np.array([s for _, s in nodes])


def deal_arcs(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """Runs ``(first row, rows, shard)`` that cover all rows, numbered in ring order.

    ``counts`` has the rows before each virtual node, and last those beyond all, which wrap around
    to the first node. Each node's shard takes them while it has room; the rest moves on clockwise.
    """
    total, nodes = int(counts.sum()), len(owners)
    room = np.full(shards, total // shards)
    room[:total % shards] += 1
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    runs, surplus = [], []
    for arc, (at, rows) in enumerate(zip(first.tolist(), counts.tolist())):
        shard = owners[arc % nodes]
        taken = min(rows, int(room[shard]))
        room[shard] -= taken
        if taken:
            runs.append((at, taken, int(shard)))
        if rows > taken:
            surplus.append((arc % nodes, at + taken, rows - taken))
    for node, at, rows in surplus:
        while rows:
            node = (node + 1) % nodes
            shard = owners[node]
            taken = min(rows, int(room[shard]))
            if taken:
                room[shard] -= taken
                runs.append((at, taken, int(shard)))
                at, rows = at + taken, rows - taken
    return sorted(runs)


def _looked_up(sorted_keys: np.ndarray, values: np.ndarray, side: str, column: Column) -> Column:
    """``values`` at the place of each row's number among ``sorted_keys``."""

    @pandas_udf("long")
    def look_up(numbers: pd.Series) -> pd.Series:
        return pd.Series(values[np.searchsorted(sorted_keys, numbers.to_numpy(), side)])

    return look_up(column)


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, both counted from 0 without gaps."""
    rows = rows.drop("shard", "slot")
    positions, owners = ring(shards, virtual_nodes)
    placed = rows.withColumn("_at", F.xxhash64(F.lit("ring"), key)).withColumn("_tie", F.xxhash64(*rows.columns))
    numbered = sequence_number(placed, ["_at", key, "_tie"], "_row")
    arcs = numbered.groupBy(_looked_up(positions, np.arange(len(positions) + 1), "left", F.col("_at")).alias("arc")).count()
    counts = np.zeros(len(positions) + 1, np.int64)
    for arc, n in arcs.collect():
        counts[arc] = n
    runs = deal_arcs(counts, owners, shards) or [(0, 0, 0)]
    filled, slots = [0] * shards, []
    for at, n, shard in runs:
        slots.append(filled[shard] - at)
        filled[shard] += n
    first = np.array([at for at, _, _ in runs])
    shard = _looked_up(first[1:], np.array([s for _, _, s in runs]), "right", F.col("_row"))
    slot = F.col("_row") + _looked_up(first[1:], np.array(slots), "right", F.col("_row"))
    return numbered.select(*rows.columns, shard.cast("int").alias("shard"), slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str, file_rows: int = 1_000_000) -> str:
    """Write a folder for each shard, with files of ``file_rows`` rows in order of their slots."""
    part = F.floor(F.col("slot") / file_rows)
    (assigned.withColumn("_part", part).repartition("shard", "_part").sortWithinPartitions("shard", "slot").drop("_part")
     .write.partitionBy("shard").parquet(path))
    return path
