"""Join texts whose word shingles are similar, along chosen paths.

Every distinct shingle set starts in one tree per run. At each node a set samples a few of its
shingles by a hash that all sets share, and follows each to a child node, so that similar sets
meet again and again while others part. Nodes with few sets are compared by brute force; the
rest split further, and sets that still share a large node at the last level are taken as one
candidate group. Sets that the first trees have tied need not meet each other in the others, so a
large group of near copies is searched once and not in every tree. Exact similarities within
candidate groups then decide about every link.
"""

from __future__ import annotations

from functools import cache, partial, reduce
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components
from visitlens.llm.words import WHITE_SPACE, mix, scan_words, slices, window_hashes
from visitlens.session import cut_lineage

#: words in a shingle and the least Jaccard similarity of a link
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: least chance that a pair at the least similarity becomes a candidate, wherever it meets
RECALL = 0.9999
#: trees that are searched before sets tied by them stop being compared
FIRST_TREES = 3
#: levels of a tree, and sets in a node that is compared by brute force
LEVELS = 4
LEAF_SETS = 200
#: shingles that stand for a set while paths are chosen: those with the least hashes
SKETCH = 64
#: sets, and shingles, of a group that a task compares exactly; larger groups are dealt into blocks,
#: and each pair of blocks is a task's work
BLOCK_SETS = 8192
BLOCK_SHINGLES = 1_000_000
#: sets on each side of one matrix product
TILE_SETS = 512
#: sets that a task holds at a time
TASK_SETS = 20_000


def _shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; a shorter text is one shingle."""
    words = scan_words(texts, WHITE_SPACE)
    full = window_hashes(words.hash, size)
    return [np.unique(full[a:b - size + 1]) if b - a >= size else window_hashes(words.hash[a:b], b - a)[:1] if b > a
            else np.zeros(0, np.uint64) for a, b in zip(words.offset.tolist(), words.offset[1:].tolist())]


def _describe(size: int, batches):
    for batch in slices(batches):
        rows = []
        for s in _shingles(batch["text"], size):
            mixed = mix(s)
            rows.append((int(mixed.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(s).view(np.int64)),
                         np.sort(mixed)[:SKETCH].tobytes(), len(s)) if len(s) else (None,) * 4)
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()))]],
            ["doc_id", "text_key", "sum", "xor", "sketch", "shingles"])


@cache
def search_plan(similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """The number of independent trees that reaches ``recall``, and the common sketch shingles, of
    :data:`SKETCH`, that make a candidate pair.

    Counts the worst case: one set holds the other, and every node where they meet is so large
    that they must meet again on all levels.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    # how many sketch shingles such a pair has in common
    chance = [comb(SKETCH, k) * similarity**k * (1 - similarity)**(SKETCH - k) for k in range(SKETCH + 1)]
    least = next(k for k, below in enumerate(accumulate(chance)) if below > (1 - recall) / 10)
    parted = []
    for k in range(SKETCH + 1):
        lost = 0.0
        for _ in range(LEVELS):
            lost = (1 - (1 - lost) / (similarity * SKETCH)) ** k
        parted.append(lost)
    runs = 1
    while sum(c * (x**runs if k >= least else 1) for k, (c, x) in enumerate(zip(chance, parted))) > 1 - recall:
        runs += 1
    return runs, least


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sketches as rows, and their sizes; shorter ones are filled up with values like no other."""
    sketches = np.arange(len(column) * SKETCH, dtype=np.uint64).reshape(-1, SKETCH)
    sizes = np.zeros(len(column), np.int64)
    for k, sketch in enumerate(column):
        s = np.frombuffer(sketch.as_buffer(), np.uint64)
        sizes[k] = len(s)
        sketches[k, :len(s)] = s
    return sketches, sizes


def _choose(node: np.ndarray, place: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, similarity: float):
    """The child nodes that sets at ``node`` choose, and the place of each one's set in ``sketches``."""
    nodes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    # each shingle is taken with a chance that makes 1 / similarity choices on average
    limit = (np.minimum(1.0, 1 / (similarity * np.maximum(sizes, 1))) * (2**64 - 2048)).astype(np.uint64)
    for at in range(0, len(node), 4096):
        own = place[at:at + 4096]
        choice = mix(node[at:at + 4096, None] ^ sketches[own])
        i, j = np.nonzero((choice < limit[own, None]) & (np.arange(SKETCH) < sizes[own, None]))
        nodes.append(mix(choice[i, j]))
        places.append(own[i])
    return np.concatenate(nodes), np.concatenate(places)


def _children(trees: range, similarity: float, batches):
    """Rows ``node, set, component``: the child nodes that each set chooses. Without a node column,
    sets stand at the roots of all ``trees``."""
    for batch in batches:
        place = np.arange(len(batch))
        if "node" in batch.schema.names:
            node = batch["node"].to_numpy().view(np.uint64)
        else:
            node = np.tile(mix(np.arange(trees.start + 1, trees.stop + 1, dtype=np.uint64)), len(batch))
            place = np.repeat(place, len(trees))
        node, place = _choose(node, place, *_matrix(batch["sketch"]), similarity)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node.view(np.int64)), batch["set"].take(pa.array(place)), batch["component"].take(pa.array(place))],
            ["node", "set", "component"])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each node's group, for edges ``a[i], b[i]`` among ``n`` nodes."""
    label = np.arange(n)
    while True:
        old = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == old).all():
            return label


def _tie(least: int, similarity: float, leaf_sets: int, splits: int, members: pa.Table) -> pa.Table:
    """Edges between components whose sets meet in a small node and have enough in common.

    ``members`` has a row per set, with the ``nodes`` where it stands. Crowded nodes are split up to
    ``splits`` times; the sets of those that stay crowded are tied.
    """
    members = members.combine_chunks()
    component, number = np.unique(members["component"].to_numpy(), return_inverse=True)
    sketches, sizes = _matrix(members["sketch"].combine_chunks())
    nodes = members["nodes"].combine_chunks()
    node = nodes.flatten().to_numpy().view(np.uint64)
    place = np.repeat(np.arange(len(members)), nodes.value_lengths().to_numpy())
    every = np.arange(len(component))
    root = every
    while len(node):
        order = np.lexsort((root[number[place]], node))
        node, place = node[order], place[order]
        # pair each member with those of its node's later components
        new_node = np.append(True, node[1:] != node[:-1])
        starts = np.flatnonzero(new_node | np.append(True, np.diff(root[number[place]]) != 0))
        later = np.repeat(np.append(starts[1:], len(node)), np.diff(np.append(starts, len(node))))
        after = np.searchsorted(node, node, "right") - later
        first = np.flatnonzero(new_node)
        crowded = (np.add.reduceat(after, first) > leaf_sets * (leaf_sets - 1) / 2)[np.cumsum(new_node) - 1]
        if not splits:
            heads = place[first][np.cumsum(new_node) - 1]
            root = _roots(len(every), np.append(every, number[place[crowded]]), np.append(root, number[heads[crowded]]))
        after[crowded] = 0
        total = np.cumsum(after)
        at = 0
        while at < len(node):
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + 50_000, "right")))
            left = np.repeat(np.arange(at, to), after[at:to])
            right = later[left] + np.arange(len(left)) - np.repeat(np.cumsum(after[at:to]) - after[at:to], after[at:to])
            a, b = place[left], place[right]
            apart = root[number[a]] != root[number[b]]
            a, b = a[apart], b[apart]
            both = np.sort(np.concatenate([sketches[a], sketches[b]], axis=1), axis=1)
            common = (both[:, 1:] == both[:, :-1]).sum(1)
            near = common * SKETCH >= least * np.minimum(sizes[a], sizes[b])
            if near.any():
                root = _roots(len(every), np.append(every, number[a[near]]), np.append(root, number[b[near]]))
            at = to
        if not splits:
            break
        node, place = _choose(node[crowded], place[crowded], sketches, sizes, similarity)
        splits -= 1
    tied = np.flatnonzero(root != every)
    return pa.table({"a": component[tied], "b": component[root[tied]]})


def _tie_by(*settings):
    return lambda members: _tie(*settings, members)


def _search(sets: DataFrame, trees: range, least: int, similarity: float, leaf_sets: int, task_sets: int) -> DataFrame:
    """``a, b``: edges between components of ``sets`` (``set, component, sketch``) that meet in ``trees``."""
    found = []
    at = sets.select("set", "component", "sketch")
    for level in range(LEVELS):
        members = at.mapInArrow(partial(_children, trees, similarity), "node long, set long, component long").distinct()
        # nodes whose sets are all tied already have nothing to find
        sizes = (members.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("node", "n"))
        members = cut_lineage(members.join(sizes, "node"))
        # a task splits its nodes further by itself; only those beyond its size are dealt out again
        small, large = members.where(F.col("n") <= task_sets), members.where(F.col("n") > task_sets)
        tasks = max(1, -(-members.count() // task_sets))
        found.append(small.groupBy(F.pmod(F.xxhash64("node"), F.lit(tasks)).alias("task"), "set", "component")
                     .agg(F.collect_list("node").alias("nodes")).join(sets.select("set", "sketch"), "set")
                     .groupBy("task").applyInArrow(_tie_by(least, similarity, leaf_sets, LEVELS - 1 - level), "a long, b long"))
        if large.isEmpty():
            break
        at = large.join(sets.select("set", "sketch"), "set").select("node", "set", "component", "sketch")
    else:
        first = large.groupBy("node").agg(F.min("component").alias("b"))
        found.append(large.select("node", F.col("component").alias("a")).distinct().join(first, "node").select("a", "b").where("a != b"))
    return reduce(DataFrame.union, found)


def candidate_groups(sets: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                     leaf_sets: int = LEAF_SETS, task_sets: int = TASK_SETS) -> DataFrame:
    """``node, component``: groups that hold two similar sets together with a chance of at least ``recall``.

    ``sets`` has ``set``, a number, and ``sketch``. Sets without a partner are left out.
    """
    runs, least = search_plan(similarity, recall)
    first = min(FIRST_TREES, runs)
    alone = sets.select("set", F.col("set").alias("component"), "sketch")
    groups = connected_components(_search(alone, range(first), least, similarity, leaf_sets, task_sets))
    known = cut_lineage(sets.join(groups.withColumnRenamed("node", "set"), "set", "left")
                        .select("set", F.coalesce("component", "set").alias("component"), "sketch"))
    more = _search(known, range(first, runs), least, similarity, leaf_sets, task_sets)
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Common shingles of each pair, by products of incidence matrices."""
    lengths = [len(x) for x in a + b]
    tokens, place, counts = np.unique(np.concatenate(a + b), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(lengths)), lengths)
    shared = counts[place] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[place[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, int((counts > 1).sum()), 8192):
        part = slice(*np.searchsorted(column, [low, low + 8192]))
        m = np.zeros((len(lengths), 8192), np.float32)
        m[row[part], column[part] - low] = 1
        out += m[:len(a)] @ m[len(a):].T
    return out


def _link(size: int, similarity: float, members: pa.Table) -> pa.Table:
    """Exact links within and between blocks: per set its linked documents, and edges."""
    members = members.sort_by([(c, "ascending") for c in ("component", "left", "right", "block", "set")])
    members = members.combine_chunks()
    key = np.stack([members[c].to_numpy() for c in ("component", "left", "right", "set")])
    # a row that the input repeats counts once
    members = members.filter(pa.array(np.append(True, (np.diff(key) != 0).any(0)))).combine_chunks()
    names, copies, block = (members[c].to_numpy() for c in ("set", "copies", "block"))
    key = np.stack([members[c].to_numpy() for c in ("component", "left", "right")])
    bounds = [0, *(np.flatnonzero((np.diff(key) != 0).any(0)) + 1).tolist(), len(names)]
    rows = []
    for a, b in zip(bounds, bounds[1:]):
        sets = _shingles(members["text"].slice(a, b - a).combine_chunks(), size)
        same = key[1, a] == key[2, a]
        ids, weight, size_of = names[a:b], copies[a:b], np.array([len(s) for s in sets])
        mine = np.flatnonzero(block[a:b] == key[1, a])
        other = mine if same else np.flatnonzero(block[a:b] == key[2, a])
        root, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for low in range(0, len(mine), TILE_SETS):
            for high in range(low if same else 0, len(other), TILE_SETS):
                x, y = mine[low:low + TILE_SETS], other[high:high + TILE_SETS]
                common = _overlaps([sets[k] for k in x], [sets[k] for k in y])
                linked = common >= similarity * (size_of[x][:, None] + size_of[y] - common) - 1e-3
                if same and low == high:
                    np.fill_diagonal(linked, False)
                else:
                    counts[y] += weight[x] @ linked
                counts[x] += linked @ weight[y]
                i, j = np.nonzero(linked)
                apart = root[x[i]] != root[y[j]]
                if apart.any():
                    root = _roots(len(ids), np.append(np.arange(len(ids)), x[i[apart]]), np.append(root, y[j[apart]]))
        rows += [(s, r, c) for s, r, c in zip(ids.tolist(), ids[root].tolist(), counts.tolist()) if c]
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["a", "b", "n_links"])


def similar_texts(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY, recall: float = RECALL,
                  block_sets: int = BLOCK_SETS) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

    A link between two groups that rests on one pair is found with a chance of at least ``recall``.

    Returns ``doc_id, class_id, n_links``: the least ``doc_id`` of the documents connected by
    links, and the number of other documents linked to this one. One row per input row. Exact
    copies are linked, but compared once. A text of fewer than ``size`` words is one shingle; a
    null text or one without words has no links. A row without ``doc_id`` has neither class nor
    links. Other columns are ignored. Very long texts are compared whole, like all others.

    Groups of up to ``block_sets`` different texts are compared in one task, larger ones by pairs
    of such blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    described = cut_lineage(docs.mapInArrow(partial(_describe, size), "doc_id long, text_key long, sum long, xor long, sketch binary, shingles long"))
    # copies count once from here on; their least document stands for them
    sets = cut_lineage(described.where("doc_id is not null and sum is not null").groupBy("sum", "xor").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch"),
        F.first("shingles").alias("shingles"))
        .withColumn("set", F.xxhash64("sum", "xor")))
    groups = candidate_groups(sets.select("set", "sketch"), similarity, recall).withColumnRenamed("node", "set")
    placed = groups.join(sets.select("set", "copies", "shingles", "first.*"), "set")
    blocks = placed.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block_sets), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = (placed.join(blocks, "component").drop("shingles")
              .withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks"))))
    # a block meets every block of its group once
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    tasks = max(1, -(-groups.count() // (TASK_SETS // 10)))
    links = cut_lineage(
        docs.join(placed, ["doc_id", "text_key"])
        .select("component", "set", "copies", "block", "text", F.explode(pairs).alias("pair"))
        .select("component", "set", "copies", "block", "text", "pair.*")
        .withColumn("task", F.pmod(F.xxhash64("component", "left", "right"), F.lit(tasks)))
        .groupBy("task").applyInArrow(lambda t: _link(size, similarity, t), "a long, b long, n_links long"))
    linked = (connected_components(links.select("a", "b")).withColumnRenamed("node", "set")
              .join(links.groupBy(F.col("a").alias("set")).agg(F.sum("n_links").alias("n_links")), "set")
              .join(sets.select("set", "first.doc_id"), "set"))
    classes = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    found = sets.select("sum", "xor", "set", "first", "copies").join(
        linked.join(classes, "component").select("set", "class_id", "n_links"), "set", "left")
    found = found.select("sum", "xor", F.coalesce("class_id", "first.doc_id").alias("class_id"),
                         (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = F.col("doc_id").isNotNull()
    return described.select("doc_id", "sum", "xor").join(found, ["sum", "xor"], "left").select(
        "doc_id", F.when(named, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(named, F.coalesce("n_links", F.lit(0))).alias("n_links"))
