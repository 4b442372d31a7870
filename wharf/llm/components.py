"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.saved import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, label`` for each node of the ``edges`` ``a, b``, with the least node of its component.

    Each turn gives every node the least label around it and then that label's own label, so long
    chains shorten quickly. It ends when no label changes.
    """
    both = saved(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "graph-edges")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "graph-labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jumped = nearer.join(labels.select(F.col("node").alias("via"), F.col("label").alias("far")), "via").select(
            "node", "old", F.least("via", "far").alias("label"))
        turn = saved(jumped, "graph-labels")
        labels = turn.select("node", "label")
        if not turn.where("old <> label").head(1):
            return labels
