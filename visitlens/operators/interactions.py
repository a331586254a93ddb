"""The user-host interaction graph: host dictionary, implicit ratings and user factors.

Hosts get dense integer ids in binary order through a range-bucketed numbering (no
single-task window), and ratings are request sums per ``(user, host)``.

User factors come in two methods:

* ``projection`` (default): a sparse random projection (a count sketch) of each
  user's ratings. Every host writes a seeded random sign to a few seeded random
  dimensions out of ``rank``; a user's vector sums those signs over the user's hosts,
  weighted by ``(1 + log1p(rating)) * idf(host)`` (a visit with no requests still
  counts), then L2-normalised. The sketch keeps inner products of rating histories in
  expectation, so identical histories give identical vectors and similar ones similar
  vectors. Each rating is sent once, and vectors are summed from rows sorted by user;
  no user's ratings are gathered and the rank does not multiply the shuffle.
* ``als``: implicit-feedback ALS from MLlib. Its solves cost ``rank**3`` per user and
  host per iteration, so it suits smaller ranks. ALS indexes users with 32-bit
  integers, so the 64-bit user ids are numbered densely first and mapped back.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.joins import bounded_broadcast
from visitlens.operators.ordering import sequence_number

# The function that sums vectors ships with the job, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: length of the learned user vector
FACTOR_RANK = 300
#: seed of the user vectors
FACTOR_SEED = 42
#: dimensions each host writes to in the sparse projection
PROJECTION_NONZEROS = 4
#: largest host-weight table that is broadcast (two numbers per host)
MAX_BROADCAST_HOSTS = 5_000_000
#: rows that are summed into vectors at a time
SKETCH_ROWS = 2_000


def host_dictionary(visits: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Distinct non-null hosts with 0-based ids in binary order, plus users and rows per host."""
    if pairs is None:
        hosts = (visits.where(F.col("url_host").isNotNull())
                 .groupBy("url_host")
                 .agg(F.count_distinct("user_id").alias("users"),
                      F.count(F.lit(1)).alias("rows")))
    else:
        hosts = pairs.groupBy("url_host").agg(F.count("user_id").alias("users"), F.sum("rows").alias("rows"))
    numbered = sequence_number(hosts, ["url_host"], "item_id")
    return numbered.select("url_host", F.col("item_id").cast("int").alias("item_id"),
                           "users", "rows")


HOST_DICTIONARY_SQL = """
SELECT url_host, CAST(row_number() OVER (ORDER BY url_host) - 1 AS INTEGER) AS item_id,
       users, rows
FROM (SELECT url_host, count(DISTINCT user_id) AS users, count(*) AS rows
      FROM visits WHERE url_host IS NOT NULL GROUP BY url_host)
"""


def user_host_ratings(visits: DataFrame, dictionary: DataFrame | None = None,
                      pairs: DataFrame | None = None) -> DataFrame:
    """Implicit ratings ``(user_id, item_id, rating)``: request sums per user and host."""
    dictionary = dictionary if dictionary is not None else host_dictionary(visits)
    if pairs is None:
        pairs = (visits.where(F.col("url_host").isNotNull())
                 .groupBy("user_id", "url_host").agg(F.sum("request_cnt").alias("rating")))
    return (pairs.join(dictionary.select("url_host", "item_id"), "url_host")
            .select("user_id", "item_id", F.col("rating").cast("long").alias("rating")))


USER_HOST_RATINGS_SQL = """
WITH d AS (SELECT url_host, CAST(row_number() OVER (ORDER BY url_host) - 1 AS INTEGER) AS item_id
           FROM (SELECT DISTINCT url_host FROM visits WHERE url_host IS NOT NULL))
SELECT user_id, item_id, CAST(sum(request_cnt) AS BIGINT) AS rating
FROM visits JOIN d USING (url_host) GROUP BY user_id, item_id
"""


def ratings_summary(visits: DataFrame) -> DataFrame:
    """One row: users, hosts, user-host pairs, total requests and pairs with zero requests."""
    pairs = (visits.where(F.col("url_host").isNotNull())
             .groupBy("user_id", "url_host").agg(F.sum("request_cnt").alias("_r")))
    return pairs.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("url_host").alias("n_items"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("total_requests"),
        F.count_if(F.col("_r") == 0).alias("zero_pairs"),
    )


RATINGS_SUMMARY_SQL = """
WITH p AS (SELECT user_id, url_host, sum(request_cnt) AS r FROM visits
           WHERE url_host IS NOT NULL GROUP BY ALL)
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT url_host) AS n_items,
       count(*) AS n_pairs, CAST(coalesce(sum(r), 0) AS BIGINT) AS total_requests,
       count(*) FILTER (WHERE r = 0) AS zero_pairs
FROM p
"""


def user_index(ratings: DataFrame) -> DataFrame:
    """Dense 32-bit ids ``(user_id, user_index)`` for the users of ``ratings``, in id order."""
    users = ratings.select("user_id").distinct()
    return sequence_number(users, ["user_id"], "user_index").withColumn(
        "user_index", F.col("user_index").cast("int"))


def fit_user_factors(ratings: DataFrame, rank: int = FACTOR_RANK, max_iter: int = 10,
                     reg_param: float = 0.1, alpha: float = 1.0, seed: int = FACTOR_SEED):
    """Fit implicit ALS on ``log1p(rating)`` confidences.

    Returns ``(model, index)``: the fitted :class:`ALSModel` and the user index table
    mapping its integer ids back to ``user_id``.
    """
    index = user_index(ratings)
    coded = (ratings.join(index, "user_id")
             .select("user_index", "item_id", F.log1p(F.col("rating").cast("double"))
                     .alias("confidence")))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha,
              implicitPrefs=True, userCol="user_index", itemCol="item_id",
              ratingCol="confidence", seed=seed, nonnegative=False,
              coldStartStrategy="drop", checkpointInterval=5)
    return als.fit(coded), index


def factors_table(model: ALSModel, index: DataFrame) -> DataFrame:
    """``(user_id, factors array<float>)`` keyed by the real user id."""
    return (model.userFactors.join(index, model.userFactors["id"] == index["user_index"])
            .select("user_id", F.col("features").cast("array<float>").alias("factors")))


def host_weights(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(item_id, url_host, idf)``: ``ln(users / users of the host) + 1`` for every rated host.

    With the seed and rank this is the whole fitted projection model. It names hosts by
    their text, since item ids shift when a later load brings new hosts."""
    n_users = ratings.agg(F.count_distinct("user_id").alias("_N"))
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("_users"))
    return (per_item.join(dictionary.select("item_id", "url_host"), "item_id")
            .crossJoin(F.broadcast(n_users))
            .select("item_id", "url_host",
                    (F.log(F.col("_N") / F.col("_users")) + 1).alias("idf")))


def projection_factors(ratings: DataFrame, weights: DataFrame, rank: int = FACTOR_RANK,
                       seed: int = FACTOR_SEED, nonzeros: int = PROJECTION_NONZEROS) -> DataFrame:
    """``(user_id, factors array<float>)``: a sparse random projection of the ratings.

    Each host adds ``(1 + log1p(rating)) * idf / sqrt(nonzeros)`` with a hashed sign to
    ``nonzeros`` hashed dimensions; sums per ``(user, dimension)`` are partial
    aggregates, and each user's vector (at most ``rank`` cells) is L2-normalised. The
    hash is of the host's text, so a host keeps its dimensions from load to load.
    """
    weights = weights.select("item_id", F.xxhash64("url_host").alias("_host"), "idf")
    # one small row per host: broadcast when it fits, so popular hosts never skew a shuffle
    cells = (ratings.join(bounded_broadcast(weights, MAX_BROADCAST_HOSTS), "item_id")
             .select(F.col("user_id").alias("id"), F.col("_host").alias("hash"),
                     ((1 + F.log1p(F.col("rating").cast("double"))) * F.col("idf")).alias("weight")))
    return sketch(cells, rank, seed, nonzeros).select(
        F.col("id").alias("user_id"), F.col("vector").cast("array<float>").alias("factors"))


def sketch(cells: DataFrame, rank: int = FACTOR_RANK, seed: int = FACTOR_SEED,
           nonzeros: int = PROJECTION_NONZEROS) -> DataFrame:
    """``(id, vector)`` of length 1 from the sparse rows ``(id, hash, weight)``.

    Each cell adds its weight with a hashed sign to ``nonzeros`` hashed dimensions, which keeps
    inner products of the sparse rows in expectation.
    """
    rank_of = lambda h: F.pmod(F.xxhash64(F.lit(seed), "hash", F.lit(h)), F.lit(rank)).cast("int")
    # a place in the second half stands for a negative sign
    places = [F.when(F.xxhash64(F.lit(seed + 1), "hash", F.lit(h)) % 2 == 0, rank_of(h)).otherwise(rank_of(h) + rank)
              for h in range(nonzeros)]
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0)) / float(nonzeros) ** 0.5
    # sent once by id and before they are spread over the dimensions; sums are then made in place
    spread = (cells.select("id", "hash", "weight").repartition("id").sortWithinPartitions("id")
              .select("id", F.array(*places).alias("places"), weight.alias("weight")))
    return spread.mapInArrow(partial(_summed, rank), f"id {dict(cells.dtypes)['id']}, vector array<double>")


def _summed(rank: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector of length 1 for each id of rows sorted by id, however many rows an id has."""
    def vectors(ids: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        cells = (sums / np.where(length > 0, length, 1)).ravel()
        return pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * rank, pa.int32()), pa.array(cells))], ["id", "vector"])

    open_id, open_sums = None, np.zeros((0, rank))
    for batch in batches:
        for at in range(0, batch.num_rows, SKETCH_ROWS):
            part = batch.slice(at, SKETCH_ROWS)
            found = pc.run_end_encode(part["id"])
            ids, row = found.values, np.repeat(np.arange(len(found.values)), np.diff(found.run_ends.to_numpy(), prepend=0))
            places = part["places"].flatten().to_numpy().reshape(len(row), -1)
            both = np.bincount((row[:, None] * 2 * rank + places).ravel(), np.repeat(part["weight"].to_numpy(), places.shape[1]),
                               len(ids) * 2 * rank).reshape(-1, 2, rank)
            sums = both[:, 0] - both[:, 1]
            if open_id is not None and open_id[0].as_py() == ids[0].as_py():
                sums[0] += open_sums[0]
            elif open_id is not None:
                yield vectors(open_id, open_sums)
            # the last id may go on in the next rows
            if len(ids) > 1:
                yield vectors(ids[:-1], sums[:-1])
            open_id, open_sums = ids[-1:], sums[-1:]
    if open_id is not None:
        yield vectors(open_id, open_sums)


def user_factors(ratings: DataFrame, dictionary: DataFrame, rank: int = FACTOR_RANK,
                 method: str = "projection", max_iter: int = 10, seed: int = FACTOR_SEED) -> DataFrame:
    """A ``rank``-long vector per rated user (zero ratings included), keyed by ``user_id``."""
    if method == "projection":
        return projection_factors(ratings, host_weights(ratings, dictionary), rank, seed)
    if method == "als":
        model, index = fit_user_factors(ratings, rank=rank, max_iter=max_iter, seed=seed)
        return factors_table(model, index)
    raise ValueError(f"unknown factor method {method!r}")
