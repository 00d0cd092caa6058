"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import work_root


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label each node of ``links`` (columns a, b) with the smallest node it reaches.

    Every round a node takes the smallest label among its neighbours, then its
    label's own label, which halves long chains, so rounds grow with the
    logarithm of a component's diameter.  A node with very many neighbours
    costs one row per task after the partial aggregation.  Labels go to the
    shared checkpoint folder each round, so a lost executor repeats one round.

    Returns node, component; nodes without links do not appear.
    """
    work_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")).checkpoint()
    for _ in range(max_rounds):
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(
            F.min("component").alias("low"))
        step = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "low").alias("component"))
        hop = labels.select(F.col("node").alias("_n"), F.col("component").alias("_c"))
        new = step.join(hop, F.col("component") == F.col("_n")).select(
            "node", "old", F.least("component", "_c").alias("component")).checkpoint()
        labels = new.select("node", "component")
        if new.where("component < old").limit(1).count() == 0:
            return labels
    raise RuntimeError("connected components did not converge")
