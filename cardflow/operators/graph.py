"""Connected components of the bipartite card-merchant graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import work_root


def card_merchant_components(edges: DataFrame, card_keys: list[str], merchant: str,
                             max_iterations: int = 100) -> DataFrame:
    """Label every card with the smallest merchant reachable from it.

    Labels are merchant names.  Each round (1) a merchant takes the smallest
    label among itself and its cards, (2) a card the smallest label of its
    merchants, and (3) every node also takes its label's own label (pointer
    jumping), which shortens long chains geometrically, so rounds grow with
    the logarithm of the graph's diameter rather than the diameter.  Steps
    are joins and partial aggregations: a merchant linked to millions of
    cards costs one row per task in each shuffle, and its skewed join
    partitions are split by adaptive execution.  Each round's labels are
    checkpointed to the shared checkpoint folder, so lineage stays short and
    a lost executor recomputes one round only.  Stops when no label shrinks.

    Returns card_keys, component, component_cards, component_merchants.
    """
    work_root(edges.sparkSession)
    e = edges.select(*card_keys, merchant).distinct().checkpoint()
    m_label = e.select(merchant).distinct().select(merchant, F.col(merchant).alias("label"))
    c_label = e.groupBy(*card_keys).agg(F.min(merchant).alias("label")).checkpoint()
    m_label = m_label.checkpoint()
    for _ in range(max_iterations):
        via_cards = e.join(c_label, card_keys).groupBy(merchant).agg(F.min("label").alias("via"))
        m1 = m_label.join(via_cards, merchant, "left").select(
            merchant, F.least(F.col("label"), F.coalesce(F.col("via"), F.col("label"))).alias("label"))
        hop = m1.select(F.col(merchant).alias("_m"), F.col("label").alias("_hop"))
        m2 = m1.join(hop, F.col("label") == F.col("_m"), "left").select(
            merchant, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        ).checkpoint()
        c1 = e.join(m2, merchant).groupBy(*card_keys).agg(F.min("label").alias("label"))
        hop = m2.select(F.col(merchant).alias("_m"), F.col("label").alias("_hop"))
        c2 = c1.join(hop, F.col("label") == F.col("_m"), "left").select(
            *card_keys, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        ).checkpoint()
        shrunk = c2.alias("n").join(c_label.alias("o"), card_keys).where(
            F.col("n.label") < F.col("o.label")).limit(1).count()
        shrunk += m2.alias("n").join(m_label.alias("o"), merchant).where(
            F.col("n.label") < F.col("o.label")).limit(1).count()
        c_label, m_label = c2, m2
        if shrunk == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    card_sizes = c_label.groupBy("label").agg(F.count(F.lit(1)).alias("component_cards"))
    merchant_sizes = m_label.groupBy("label").agg(F.count(F.lit(1)).alias("component_merchants"))
    out = c_label.join(card_sizes, "label").join(merchant_sizes, "label")
    return out.select(*card_keys, F.col("label").alias("component"), "component_cards",
                      "component_merchants")
