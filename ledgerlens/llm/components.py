"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Every round each node takes the smallest label among itself and its neighbours, then
    that label's own label, so the rounds grow with the logarithm of the longest chain.
    They go on until nothing changes; each is checkpointed, so a lost executor costs
    one round at most.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = step.join(target, "component").select(
            "node", F.least("component", "further").alias("component"), "old").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
