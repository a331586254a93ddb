"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import cut_lineage, cut_lineage_in_loop


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component's id is its least node.

    Each round a node takes the least label among its neighbours and then that label's own
    label, so the number of rounds grows with the logarithm of a chain's length.
    """
    both = cut_lineage_in_loop(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                         .select("node", F.least("node", "label").alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        nearer = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.least("component", "near").alias("next"), F.col("component").alias("old")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = cut_lineage_in_loop(nearer.join(jump, "next").select(
            "node", F.least("next", "beyond").alias("component"), "old"))
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
