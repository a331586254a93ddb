"""Join helpers: size-checked broadcasts, lookups and keyed set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check moves one number per task. A larger table is returned unhinted, and the
    join falls back to a shuffle (or adaptive execution's own runtime choice).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def unique_lookup(lookup: DataFrame, key: str, values) -> DataFrame:
    """One row per key of ``lookup``: exact repeats count once; a key with two or more
    distinct value sets is dropped, so it counts as missing. Null keys are dropped too."""
    values = list(values)
    distinct = lookup.select(key, *values).where(F.col(key).isNotNull()).distinct()
    return (distinct.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_sets"),
                 *[F.first(v).alias(v) for v in values])
            .where(F.col("_sets") == 1)
            .drop("_sets"))


def join_all(tables, on: str = "user_id", how: str = "inner") -> DataFrame:
    """Join every table on ``on``, in list order."""
    return reduce(lambda left, right: left.join(right, on, how), tables)


def prefer(primary: DataFrame, fallback: DataFrame, key: str = "user_id") -> DataFrame:
    """All primary rows, plus fallback rows whose key the primary lacks.

    A primary row wins whenever its key exists, even when its values are null.
    """
    extra = fallback.join(primary.select(key), key, "left_anti")
    return primary.unionByName(extra)
