"""Hourly summaries that answer for any period without rereading transactions.

Distinct cards and amount quantiles don't add up, but their sketches merge: a
HyperLogLog sketch of cards (within about 2%) and a KLL sketch of amounts (ranks
within about 1%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.transactions import ntz_floor_hour


def hourly_summaries(routed: DataFrame) -> DataFrame:
    """Per hour of event_time: exact rows, and sketches of the cards and amounts."""
    card = F.when(F.col("User").isNotNull() & F.col("Card").isNotNull(), F.xxhash64("User", "Card"))
    return routed.where(F.col("event_time").isNotNull()).groupBy(ntz_floor_hour(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.hll_sketch_agg(card, 12).alias("cards"), F.kll_sketch_agg_double("Amount_USD", 400).alias("amounts"))


def _merged() -> list:
    return [F.sum("txn_count").alias("txn_count"), F.hll_union_agg("cards").alias("cards"), F.kll_merge_agg_double("amounts").alias("amounts")]


def rolling_activity(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each date with transactions, the ``days`` days ending on it: txn_count,
    approx_cards and the approximate quantiles p50, p90 and p99 of the amounts."""
    daily = summaries.groupBy(F.to_date("hour_start").alias("day")).agg(*_merged())
    ahead = daily.withColumn("txn_date", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("day", i))))
    dates = daily.select(F.col("day").alias("txn_date"))
    rolled = ahead.join(dates, "txn_date", "left_semi").groupBy("txn_date").agg(*_merged())
    known = F.kll_sketch_get_n_double("amounts") > 0
    quantiles = [F.when(known, F.kll_sketch_get_quantile_double("amounts", F.lit(q / 100.0))).alias(f"p{q}") for q in (50, 90, 99)]
    return rolled.select("txn_date", "txn_count", F.hll_sketch_estimate("cards").alias("approx_cards"), *quantiles)
