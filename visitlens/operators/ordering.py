"""Global order without a single-task window.

``row_number()`` over a window with no partition (or one partition per class) sends
every row to one task. These helpers instead range-partition the rows on the order
columns, number or sum them inside each range bucket, and add each bucket's offset,
taken from a tiny table of per-bucket totals (one row per group and bucket) that is
broadcast. The bucketed input is checkpointed first, so the totals and the numbering
see the same bucket assignment even if an executor is lost and work is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import cut_lineage


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def exclusive_running_sum(df: DataFrame, order_cols, value: Column | str, out_col: str,
                          group_cols=(), buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows before each row in its group.

    Rows are ordered by ``order_cols`` (ascending); give a total order, or ties are
    broken arbitrarily. Work is spread over ``buckets`` range partitions.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    value_col = F.col(value) if isinstance(value, str) else value
    keyed = (df.withColumn("__v", value_col)
               .repartitionByRange(_buckets(df, buckets), *group_cols, *order_cols)
               .withColumn("__bucket", F.spark_partition_id()))
    keyed = cut_lineage(keyed)
    totals = keyed.groupBy(*group_cols, "__bucket").agg(F.sum("__v").alias("__t"))
    before = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "__bucket",
                            F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*group_cols, "__bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    return (keyed.join(F.broadcast(offsets), [*group_cols, "__bucket"])
                 .withColumn(out_col, F.coalesce(F.sum("__v").over(inside), F.lit(0))
                             + F.col("__offset"))
                 .drop("__v", "__bucket", "__offset"))


def sequence_number(df: DataFrame, order_cols, out_col: str, group_cols=(),
                    buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in its group, by ``order_cols``."""
    out = exclusive_running_sum(df, order_cols, F.lit(1).cast("long"), out_col,
                                group_cols, buckets)
    return out.withColumn(out_col, F.col(out_col).cast("long"))


def dense_index(values: DataFrame, column: str, out_col: str,
                buckets: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``column`` 0..n-1 in ascending binary order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    out = sequence_number(distinct, [column], out_col, buckets=buckets)
    return out.withColumn(out_col, F.col(out_col).cast("int"))
