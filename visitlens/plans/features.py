"""Feature blocks, the feature catalog and standardised feature vectors.

All blocks are carried in one long table ``(user_id, block, key, value, series)``. A user's
factors, by far the most numbers, are one row of it: ``series`` holds them all, and ``key`` names
the first. A catalog assigns each ``(block, key)`` a fixed position, in block order and then binary key
order, and says how a missing cell is filled: ``zero`` for multi-hot, share, factor
and TF-IDF blocks, ``null`` for measured values (request statistics, price,
demography) whose absence means unknown.

Standardisation uses, per position, the mean and population deviation over a chosen
user set (training and scoring users together by default), computed as one grouped
aggregate over the long table. Vectors are then built per user from the user's sorted
``(position, value)`` cells (at most ``n_features``), written into dense rows a few users
at a time, so no user's visit rows are ever gathered; missing values become 0
after scaling. The catalog and statistics are small (one row per feature)
and are saved with the models so that scoring reuses exactly the same columns.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.operators import enrich, profiles
from visitlens.operators.interactions import (
    FACTOR_RANK,
    FACTOR_SEED,
    host_dictionary,
    host_weights,
    projection_factors,
    user_factors,
    user_host_ratings,
)
from visitlens.operators.text import (
    VOCABULARY_SIZE,
    host_token_counts,
    tfidf_vocabulary,
    top_host_tokens,
    url_tfidf_features,
    user_host_rows,
    vocabulary_token_counts,
)

# The vector-building function ships with the job, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: block order of the feature vector and how each block fills a missing cell
BLOCKS = (
    ("factors", "zero"),
    ("tld", "zero"),
    ("request", "null"),
    ("part_of_day", "zero"),
    ("price", "null"),
    ("maker", "zero"),
    ("region", "zero"),
    ("demography", "null"),
    ("tfidf", "zero"),
)
#: blocks of the full matrix (the short matrix adds ``tfidf``)
FULL_BLOCKS = ("factors", "tld", "request", "part_of_day", "price", "maker", "region",
               "demography")
SHORT_BLOCKS = FULL_BLOCKS + ("tfidf",)
#: blocks that can be added to a matrix
FURTHER_BLOCKS = (("weekday", "zero"), ("os", "zero"), ("device_type", "zero"))

#: cells of dense rows that a task holds at a time
DENSE_CELLS = 1_000_000
#: how tables of dense rows are written: a task that reads them holds all rows of a row group, up to
#: some thousands, uncompressed and at once
DENSE_TABLE = {"parquet.block.row.count.limit": "400"}

_REQUEST_FEATURES = ("request_sum", "request_mean", "request_min", "request_max",
                     "request_share")
_DEMOGRAPHY_FEATURES = ("population", "income", "region_income", "mean_age", "median_age")


def _long(df: DataFrame, block: str, key, value) -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    return df.select("user_id", F.lit(block).alias("block"),
                     key_col.cast("string").alias("key"),
                     value_col.cast("double").alias("value"))


def _stack(df: DataFrame, block: str, names) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST({n} AS DOUBLE)" for n in names)
    return df.selectExpr("user_id", f"'{block}' AS block",
                         f"stack({len(names)}, {pairs}) AS (key, value)")


def profile_blocks(visits: DataFrame, tld_list: DataFrame, lookups: dict[str, DataFrame],
                   tld_value: str = "presence", common_tlds: DataFrame | None = None,
                   request_total: DataFrame | None = None) -> dict[str, DataFrame]:
    """The per-user profile blocks in long form, keyed by block name.

    ``tld_value`` picks ``presence`` (1 / the user's rows, as the original features
    were built) or ``share`` for the TLD block. ``common_tlds`` and ``request_total`` are
    the two things that a user's profile takes from the rest of the log; give saved ones
    to profile the users of another load as those of the log were.
    """
    return {
        "tld": _long(profiles.tld_profile(visits, tld_list, common=common_tlds), "tld", "tld",
                     tld_value),
        "request": _stack(profiles.request_count_stats(visits, request_total), "request",
                          _REQUEST_FEATURES),
        "part_of_day": _long(profiles.part_of_day_shares(visits), "part_of_day",
                             "part_of_day", "share"),
        "price": _long(profiles.mean_device_price(visits), "price", F.lit("price_mean"),
                       "price_mean"),
        "maker": _long(profiles.manufacturer_flags(visits), "maker", "maker", F.lit(1.0)),
        "region": _long(profiles.region_flags(visits), "region", "region_name", F.lit(1.0)),
        "demography": _stack(
            enrich.user_demography(visits, lookups["city_population"], lookups["city_income"],
                                   lookups["region_income"], lookups["region_age"]),
            "demography", _DEMOGRAPHY_FEATURES),
    }


def further_blocks(visits: DataFrame) -> dict[str, DataFrame]:
    """The blocks of :data:`FURTHER_BLOCKS` in long form."""
    return {
        "weekday": _long(profiles.weekday_shares(visits), "weekday", "weekday", "share"),
        "os": _long(profiles.os_flags(visits), "os", "os", F.lit(1.0)),
        "device_type": _long(profiles.device_type_flags(visits), "device_type", "cpe_type_cd",
                             F.lit(1.0)),
    }


def _dimension(number):
    """The key of a factor: its number, padded so that keys sort like numbers."""
    return F.lpad(number.cast("string"), 4, "0")


def factor_block(factors: DataFrame) -> DataFrame:
    """``factors`` arrays as one row per user, keyed by the first dimension."""
    return factors.select("user_id", F.lit("factors").alias("block"), _dimension(F.lit(0)).alias("key"),
                          F.lit(None).cast("double").alias("value"),
                          F.col("factors").cast("array<float>").alias("series"))


def tfidf_block(weights: DataFrame) -> DataFrame:
    """TF-IDF weights as long rows keyed by term."""
    return _long(weights, "tfidf", "term", "weight")


def long_cells(profile: dict[str, DataFrame], factors: DataFrame, tfidf: DataFrame) -> DataFrame:
    """All blocks of all users as one table ``(user_id, block, key, value, series)``."""
    blocks = profile | {"factors": factor_block(factors), "tfidf": tfidf_block(tfidf)}
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), [blocks[b] for b, _ in BLOCKS])


def build_catalog(long: DataFrame, blocks=None) -> DataFrame:
    """``(block, key, position, fill)`` for every distinct cell, in block then key order.

    The catalog has one row per feature, so the
    ordering window runs on a small table.
    """
    order = {name: i for i, (name, _) in enumerate(BLOCKS + FURTHER_BLOCKS)}
    fills = dict(BLOCKS + FURTHER_BLOCKS)
    blocks = [b for b, _ in BLOCKS] if blocks is None else list(blocks)
    rank = F.create_map(*[x for b in blocks for x in (F.lit(b), F.lit(order[b]))])
    fill = F.create_map(*[x for b in blocks for x in (F.lit(b), F.lit(fills[b]))])
    length = F.greatest(F.size("series"), F.lit(1)) if "series" in long.columns else F.lit(1)
    cells = long.where(F.col("block").isin(blocks)).select("block", "key", length.alias("_n")).distinct()
    cells = cells.select("block", "key", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_i")).select(
        "block", F.when(F.col("_i") > 0, _dimension(F.col("_i"))).otherwise(F.col("key")).alias("key")).distinct()
    return (cells.withColumn("_rank", rank[F.col("block")])
            .withColumn("position", (F.row_number().over(
                Window.orderBy("_rank", "key")) - 1).cast("int"))
            .select("block", "key", "position", fill[F.col("block")].alias("fill")))


def positioned(long: DataFrame, catalog: DataFrame) -> DataFrame:
    """Long cells mapped to catalog positions; a ``series`` starts at its row's position."""
    return (long.join(F.broadcast(catalog.select("block", "key", "position")),
                      ["block", "key"])
            .drop("block", "key"))


def _one_by_one(cells: DataFrame) -> DataFrame:
    """``(position, value)`` of every number in ``cells``, also of those in a series."""
    if "series" not in cells.columns:
        return cells.select("position", "value")
    return cells.select("position", "value", F.posexplode_outer("series").alias("_i", "_v")).select(
        (F.col("position") + F.coalesce("_i", F.lit(0))).alias("position"),
        F.coalesce(F.col("_v").cast("double"), "value").alias("value"))


def scaling_stats(cells: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """Per position: mean and population deviation over ``users``.

    For a ``zero`` feature every user counts (absent cells are 0); for a ``null``
    feature only users with a value count.
    """
    n_users = users.select("user_id").distinct().agg(F.count(F.lit(1)).alias("_N"))
    sums = (_one_by_one(cells.join(users.select("user_id").distinct(), "user_id", "left_semi"))
            .where(F.col("value").isNotNull())
            .groupBy("position")
            .agg(F.avg("value").alias("_m"), F.var_pop("value").alias("_v"),
                 F.count(F.lit(1)).alias("_c")))
    # share of the users with a value; the others hold 0 or do not count. Combining mean and
    # variance, not sums of squares, stays exact for values far larger than their spread.
    share = F.when(F.col("fill") == "zero", F.col("_c") / F.col("_N")).otherwise(F.lit(1.0))
    stats = (catalog.select("position", "fill").join(sums, "position", "left")
             .crossJoin(F.broadcast(n_users))
             .withColumn("_share", share)
             .withColumn("mean", F.col("_m") * F.col("_share"))
             .withColumn("_var", F.col("_share") * (F.col("_v") + (1 - F.col("_share"))
                                                    * F.col("_m") * F.col("_m"))))
    return stats.select("position", "fill",
                        F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
                        F.coalesce(F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))),
                                   F.lit(0.0)).alias("std"))


def _fill_and_stats(catalog: DataFrame | None, stats: DataFrame | None):
    """Per position, as NumPy arrays: the zero-fill mask, and the mean and deviation.

    The table has one row per feature, so it is small
    enough to ship with the job."""
    source = stats if stats is not None else catalog
    cols = ["position", "fill"] + (["mean", "std"] if stats is not None else [])
    rows = source.select(*cols).orderBy("position").collect()
    if [r["position"] for r in rows] != list(range(len(rows))):
        raise ValueError("feature positions must be 0..n-1")
    zero = np.array([r["fill"] == "zero" for r in rows], dtype=bool)
    if stats is None:
        return zero, None, None
    mean = np.array([r["mean"] for r in rows], dtype=float)
    std = np.array([r["std"] if r["std"] is not None else 0.0 for r in rows], dtype=float)
    return zero, mean, std


def _write_series(rows: np.ndarray, series: pa.StructArray) -> None:
    """Write each user's series into ``rows`` from its position on; users without one keep theirs."""
    user = np.flatnonzero(series.is_valid().to_numpy(zero_copy_only=False))
    if len(user):
        found = series.take(pa.array(user))
        values = found.field("series").flatten().to_numpy().reshape(len(user), -1)
        start = found.field("position").to_numpy()
        rows[user[:, None], start[:, None] + np.arange(values.shape[1])] = values


def _dense_rows(zero: np.ndarray, mean: np.ndarray | None, std: np.ndarray | None,
                batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each user's ``(positions, values)`` into a dense row, :data:`DENSE_CELLS` at a time.

    Missing cells are 0 for ``zero`` features and null (unknown) otherwise. With
    statistics, each cell becomes ``(x - mean) / std``, and 0 where the value is
    unknown or the deviation is 0.
    """
    base = np.where(zero, 0.0, np.nan)
    users = max(1, DENSE_CELLS // max(1, len(base)))
    for batch in batches:
        for at in range(0, batch.num_rows, users):
            part = batch.slice(at, users)
            rows = np.tile(base, (part.num_rows, 1))
            user = np.repeat(np.arange(part.num_rows), part["_pos"].value_lengths().fill_null(0).to_numpy())
            rows[user, part["_pos"].flatten().to_numpy()] = part["_val"].flatten().to_numpy(zero_copy_only=False)
            if "_series" in part.schema.names:
                _write_series(rows, part["_series"])
            if mean is not None:
                usable = std > 0
                rows = np.where(usable & ~np.isnan(rows), (rows - mean) / np.where(usable, std, 1.0), 0.0)
            offsets = pa.array(np.arange(part.num_rows + 1) * len(base), pa.int32())
            dense = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), from_pandas=mean is None))
            kept = [c for c in part.schema.names if c not in ("_pos", "_val", "_series")]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], dense], [*kept, "features"])


def raw_vectors(cells: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows of ``users`` with ``features array<double>``, unscaled; a missing ``null`` cell stays null."""
    return _vectors(cells, users, catalog, None)


def scaled_vectors(cells: DataFrame, users: DataFrame, stats: DataFrame) -> DataFrame:
    """The rows of ``users`` with ``features``, a vector: z-scores with missing values 0 after scaling."""
    return _vectors(cells, users, None, stats)


def _vectors(cells: DataFrame, users: DataFrame, catalog: DataFrame | None,
             stats: DataFrame | None) -> DataFrame:
    zero, mean, std = _fill_and_stats(catalog, stats)
    single, series = F.struct("position", "value"), []
    if "series" in cells.columns:
        single = F.when(F.col("series").isNull(), single)
        series = [F.first(F.when(F.col("series").isNotNull(), F.struct("position", "series")), ignorenulls=True)
                  .alias("_series")]
    per_user = (cells.join(users.select("user_id"), "user_id", "left_semi")
                .groupBy("user_id").agg(F.sort_array(F.collect_list(single)).alias("_e"), *series))
    base = users.join(per_user, "user_id", "left").select(
        *users.columns, F.col("_e.position").alias("_pos"), F.col("_e.value").alias("_val"), *(["_series"] if series else []))
    rows = base.mapInArrow(partial(_dense_rows, zero, mean, std),
                           ", ".join(f"{c} {kind}" for c, kind in users.dtypes) + ", features array<double>")
    return rows if stats is None else rows.select(*users.columns, array_to_vector("features").alias("features"))


class FeatureSet:
    """Everything a variant's matrix is built from, computed once per run.

    Holds the long cells of every block, the variant user sets and the vocabulary.
    Learned pieces (the factor model, the TF-IDF vocabulary) are fitted here. ``keep(name,
    build)`` stores a stage's table and returns it, or only reads it where an earlier run
    has stored it; by default tables last as long as the session's checkpoints.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 factor_rank: int = FACTOR_RANK, factor_method: str = "projection",
                 seed: int = FACTOR_SEED, vocabulary_size: int = VOCABULARY_SIZE, keep=None):
        from visitlens.operators.datasets import full_variant_users, short_variant_users
        from visitlens.session import cut_lineage

        self.spark = spark
        visits = tables["visits"]
        self.visits = visits
        keep = keep or (lambda name, build: cut_lineage(build()))
        pairs = keep("user_hosts", lambda: user_host_rows(visits))
        self.vocabulary = keep("vocabulary", lambda: top_host_tokens(
            host_token_counts(visits, pairs), vocabulary_size))
        self.full_users = keep("full_users", lambda: full_variant_users(visits))
        kept = keep("token_counts", lambda: vocabulary_token_counts(visits, self.vocabulary, pairs))
        self.short_users = keep("short_users", lambda: short_variant_users(
            visits, self.vocabulary, self.full_users, kept))
        self.tfidf_vocabulary = keep("tfidf_vocabulary", lambda: tfidf_vocabulary(kept))
        self.tfidf = keep("tfidf", lambda: url_tfidf_features(kept, self.tfidf_vocabulary))
        self.dictionary = keep("host_dictionary", lambda: host_dictionary(visits, pairs))
        self.ratings = keep("ratings", lambda: user_host_ratings(visits, self.dictionary, pairs)
                            .orderBy("user_id", "item_id"))
        if factor_method == "projection":
            self.factor_model = keep("factor_model", lambda: host_weights(
                self.ratings, self.dictionary))
            factors = lambda: projection_factors(self.ratings, self.factor_model, factor_rank, seed)
        else:
            self.factor_model = None
            factors = lambda: user_factors(self.ratings, self.dictionary, factor_rank,
                                           factor_method, seed=seed)
        self.factors = keep("user_factors", factors)

        self.common_tlds = keep("common_tlds", lambda: profiles.common_tlds(
            profiles.masked_tld_counts(visits, tables["tld_list"])))
        self.request_total = keep("request_total", lambda: profiles.request_total(visits))
        self.further_cells = lambda: keep("further_cells", lambda: reduce(
            DataFrame.unionByName, further_blocks(visits).values()))
        self.cells = keep("cells", lambda: long_cells(
            profile_blocks(visits, tables["tld_list"], tables, common_tlds=self.common_tlds,
                           request_total=self.request_total), self.factors, self.tfidf))

    def users(self, variant: str) -> DataFrame:
        if variant == "full":
            return self.full_users
        if variant == "short":
            return self.short_users
        raise ValueError(f"unknown variant {variant!r}")

    def cells_of(self, blocks=None) -> DataFrame:
        """The cells that hold ``blocks``; those of :data:`FURTHER_BLOCKS` are built on first use."""
        if set(blocks or ()) & {name for name, _ in FURTHER_BLOCKS}:
            return self.cells.unionByName(self.further_cells(), allowMissingColumns=True)
        return self.cells

    def catalog(self, variant: str, blocks=None) -> DataFrame:
        """Positions of the variant's features, or of those in any list of ``blocks``."""
        from visitlens.session import cut_lineage

        blocks = blocks or (FULL_BLOCKS if variant == "full" else SHORT_BLOCKS)
        cells = self.cells_of(blocks).join(self.users(variant), "user_id", "left_semi")
        return cut_lineage(build_catalog(cells, blocks))

    def matrix(self, variant: str, catalog: DataFrame | None = None, blocks=None) -> DataFrame:
        """Unscaled ``(user_id, features array<double>)`` of the variant's users."""
        catalog = catalog if catalog is not None else self.catalog(variant, blocks)
        return raw_vectors(positioned(self.cells_of(blocks), catalog), self.users(variant), catalog)
