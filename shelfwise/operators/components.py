"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``edges`` (``a``, ``b``).

    Each round takes the least label among a node's neighbours and then the
    label of that label, so long chains close in a logarithmic number of rounds.
    Labels are written to the shared folder in each round; the edges never leave
    the executors. Self-loops and repeated edges do no harm; null ends are dropped.
    """
    edges = edges.select("a", "b").dropna()
    both = materialize(edges.union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        least = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = materialize(
            least.join(jump, "component").select("node", "old", F.least("component", "next").alias("component"))
        )
        labels = after.select("node", "component")
        if after.filter(F.col("old") != F.col("component")).isEmpty():
            return labels
