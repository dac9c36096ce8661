"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.workspace import stage_table


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that it reaches) of every node.

    ``links`` has a and b, in either order. Each round takes the smallest
    label among the neighbours and then the label of that label, so the number
    of rounds grows with the logarithm of the longest path.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = stage_table(both, "both-ways")
    labels = stage_table(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
        near = near.agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("id").alias("lower"), F.col("component").alias("next"))
        moved = lower.join(jump, "lower").select("id", F.least("lower", "next").alias("new"), "component")
        moved = stage_table(moved, "labels")
        labels = moved.select("id", F.col("new").alias("component"))
        if moved.where("new < component").isEmpty():
            break
    return nodes.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
