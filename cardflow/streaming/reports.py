"""Streaming reports over the feed, kept current as messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.operators.silver import parse_silver, routed_rows
from cardflow.operators.silver import with_times
from cardflow.streaming.feed import decoded_feed


def routed_stream(landed: DataFrame, keep: tuple[str, ...] = ("msg_id", "enqueued_at")) -> DataFrame:
    """The routed messages of a landed table in silver form with event times."""
    return with_times(routed_rows(parse_silver(landed, keep=keep)))


def hourly_volume_stream(routed: DataFrame) -> DataFrame:
    """One-hour tumbling windows of transaction time; state never expires, so
    a late row updates its old hour however late it arrives."""
    timed = routed.where(F.col("event_time").isNotNull())
    return timed.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum(F.col("Amount_USD")).alias("total_amount")
    ).select(F.col("w.start").alias("hour_start"), "txn_count", "total_amount")


def card_sessions_stream(routed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per cardholder and card: a gap of ``gap_minutes`` or
    more starts a new session; late rows may merge sessions.

    Spark merges session windows that merely touch, so the window gap is one
    microsecond shorter than the quiet period and the session end adds that
    microsecond back: session_end is the last transaction plus the full gap.
    """
    gap_us = gap_minutes * 60 * 1_000_000 - 1
    rows = routed.where(F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("User", "Card", F.session_window("event_time", f"{gap_us} microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum(F.col("Amount_USD")).alias("total_usd")
    ).select("User", "Card", F.col("s.start").alias("session_start"),
             (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
             "txn_count", "total_usd")


def card_velocity_stream(routed: DataFrame, length: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Per card, transactions and USD in sliding windows of transaction time."""
    rows = routed.where(F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("User", "Card", F.window("event_time", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum(F.col("Amount_USD")).alias("total_usd")
    ).select("User", "Card", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "txn_count", "total_usd")


def distinct_users_hourly_stream(routed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per hour of transaction time: exact rows and a HyperLogLog++ estimate
    of distinct cardholders, merged across micro-batches in state."""
    rows = routed.where(F.col("User").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.approx_count_distinct("User", rsd).alias("approx_users")
    ).select(F.col("w.start").alias("hour_start"), "txn_count", "approx_users")


def hourly_volume_watermarked_stream(feed: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly volume with bounded state.

    One watermark, on transaction time read as UTC, bounds both the removal
    of landed copies (copies share every field, so they share that time) and
    the hourly windows: an hour closes ``delay`` after the newest transaction
    seen, its row is emitted once, and rows arriving later for it are dropped.
    A transaction dated more than a day after its own arrival has a wrong date;
    it is left out, or it would close every hour before that date.
    """
    keep = ("msg_id", "enqueued_at")
    parsed = with_times(routed_rows(parse_silver(decoded_feed(feed, keep=keep), keep=keep)))
    timed = parsed.where(F.col("event_ts") <= F.col("enqueued_at") + F.expr("INTERVAL 1 DAY")).withWatermark("event_ts", delay)
    distinct = timed.dropDuplicatesWithinWatermark(["msg_id"])
    return distinct.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum(F.col("Amount_USD")).alias("total_amount")
    ).select(F.col("w.start").alias("hour_start"), "txn_count", "total_amount")


def purchases_after_fraud_stream(fraud: DataFrame, safe: DataFrame, hours: int = 24, lateness: str | None = None) -> DataFrame:
    """Join two streams: each safe message with the frauds on its card that arrived
    up to ``hours`` before it.

    Rows meet by card and period of ``hours``, so a busy card's state is spread over
    tasks.  Whichever side comes first waits for the other.  By default it waits for
    ever and no match is lost; ``lateness`` lets state go once both streams are that
    far past the period, and rows that come later still are dropped.
    """
    if lateness:
        fraud, safe = fraud.withWatermark("enqueued_at", lateness), safe.withWatermark("enqueued_at", lateness)
    period = F.floor(F.unix_seconds("enqueued_at") / (hours * 3600))
    first = fraud.select(F.col("msg_id").alias("fraud_msg_id"), F.col("User").alias("_user"), F.col("Card").alias("_card"), F.col("enqueued_at").alias("fraud_at"),
                         F.explode(F.array(period, period + 1)).alias("_period"))
    then = safe.select(F.col("msg_id").alias("safe_msg_id"), "User", "Card", F.col("enqueued_at").alias("safe_at"), period.alias("period"), "Amount_USD")
    same = (F.col("User") == F.col("_user")) & (F.col("Card") == F.col("_card")) & (F.col("period") == F.col("_period"))
    soon = (F.col("safe_at") > F.col("fraud_at")) & (F.col("safe_at") <= F.col("fraud_at") + F.make_dt_interval(hours=F.lit(hours)))
    after = (F.unix_micros("safe_at") - F.unix_micros("fraud_at")) / 1_000_000
    return first.join(then, same & soon).select("fraud_msg_id", "safe_msg_id", "User", "Card", after.alias("seconds_after"), "Amount_USD")
