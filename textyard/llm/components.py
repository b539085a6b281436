"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the rounds grow with the logarithm of the longest
    path. Labels are checkpointed every round: lineage stays short, both sides
    of each join are plain reads, and adaptive execution can split a node that
    has very many neighbours. An empty edge list gives an empty result.
    """
    links = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        near = (
            links.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        stepped = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        ).checkpoint()
        roots = stepped.select(F.col("node").alias("label"), F.col("label").alias("root"))
        jumped = stepped.join(roots, "label").select("node", "old", "root").checkpoint()
        labels = jumped.select("node", F.col("root").alias("label"))
        if jumped.where("root < old").isEmpty():
            return labels.withColumnRenamed("label", "component")
