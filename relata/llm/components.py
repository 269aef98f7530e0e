"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, which halves the remaining distance to the
    smallest node, so the number of rounds grows with the logarithm of the
    longest path. Labels are checkpointed every round; only the number of
    changed labels reaches the driver. No links give an empty table.
    """
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")
    ).checkpoint()
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("nearest"))
        )
        moved = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "nearest").alias("target")
        )
        targets = labels.select(F.col("node").alias("target"), F.col("component").alias("beyond"))
        after = moved.join(targets, "target").select(
            "node", "before", F.least("target", "beyond").alias("component")
        ).checkpoint()
        labels = after.select("node", "component")
        if after.where(F.col("component") != F.col("before")).isEmpty():
            return labels
