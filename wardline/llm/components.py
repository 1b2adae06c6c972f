"""Connected components of a graph that may exceed any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.storage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node that links (``a``, ``b``) lead to.

    Nodes take over the smallest label around them and then their label's own label, which halves
    the remaining way each time; every step is checkpointed to the shared folder.
    """
    both = checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = checkpoint(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("component")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        moved = checkpoint(
            lower.join(jump, "via").select("node", "old", F.least("via", "beyond").alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
