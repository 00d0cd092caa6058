"""Audits of the landed broker feed: redelivery, loss, resends, lateness
and arrival rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.functions.transactions import decode_body, json_key_types, utc_date, utc_floor
from cardflow.operators.joins import join_spread
from cardflow.operators.ordered import with_next
from cardflow.operators.silver import fraud_rows, routed_rows
from cardflow.plans.common import feed_silver
from cardflow.operators.silver import with_times
from cardflow.schemas import TRANSACTION_FIELDS
from cardflow.sources.tables import distinct_messages, read_messages

SEQ_BUCKET = 1 << 20


def message_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose msg_id landed more than once, with the number of copies."""
    msgs = read_messages(spark, root, "msg_id", "hub_partition", "seq_no")
    per = msgs.groupBy("msg_id").agg(
        F.min("hub_partition").alias("hub_partition"),
        F.min("seq_no").alias("seq_no"),
        F.count(F.lit(1)).alias("copies"),
    )
    return per.where(F.col("copies") > 1)


def sequence_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Runs of sequence numbers missing inside each partition's range."""
    seqs = read_messages(spark, root, "hub_partition", "seq_no").distinct()
    nxt = with_next(seqs, "seq_no", F.floor(F.col("seq_no") / SEQ_BUCKET),
                    partition_cols=("hub_partition",), out="_next")
    gaps = nxt.where(F.col("_next") - F.col("seq_no") > 1)
    return gaps.select(
        "hub_partition",
        (F.col("seq_no") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("seq_no") - 1).alias("missing"),
    )


def duplicate_body_report(spark: SparkSession, root: str) -> DataFrame:
    """Bodies sent under two or more distinct messages, such as producer resends."""
    msgs = distinct_messages(read_messages(spark, root, "msg_id", "enqueued_at", "body"))
    per = msgs.groupBy("body").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.max("enqueued_at").alias("last_enqueued_at"),
    )
    return per.where(F.col("copies") > 1)


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every key and value type that messages carry, how many messages carry it
    and since when, to notice a producer that departs from the expected fields.

    Messages of one layout are counted together before their keys are listed,
    so the work after the first aggregation grows with the number of layouts.
    """
    msgs = read_messages(spark, root, "msg_id", "enqueued_at", "body")
    keyed = distinct_messages(msgs.select("msg_id", "enqueued_at", json_key_types(decode_body(F.col("body"))).alias("pairs")))
    layouts = keyed.where(F.col("pairs").isNotNull()).groupBy("pairs").agg(
        F.count(F.lit(1)).alias("n"), F.min("enqueued_at").alias("first"), F.max("enqueued_at").alias("last"))
    expected = F.col("key_name").isin([name for name, _ in TRANSACTION_FIELDS])
    return layouts.select("n", "first", "last", F.inline("pairs")).groupBy("key_name", "value_type").agg(
        F.sum("n").alias("messages"), F.min("first").alias("first_enqueued_at"), F.max("last").alias("last_enqueued_at"),
    ).select("key_name", "value_type", expected.alias("expected"), "messages", "first_enqueued_at", "last_enqueued_at")


def _lagged(spark: SparkSession, root: str) -> DataFrame:
    fields = ("Year", "Month", "Day", "Time")
    feed = with_times(feed_silver(spark, root, keep=("msg_id", "enqueued_at"), fields=fields))
    lag = (F.unix_micros("enqueued_at") - F.unix_micros("event_ts")) / 1e6
    return feed.withColumn("lag", lag)


def late_arrival_report(spark: SparkSession, root: str, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC arrival date: messages, timed messages, messages over an hour
    late and the largest delay."""
    feed = _lagged(spark, root)
    return feed.groupBy(utc_date(F.col("enqueued_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_ts").alias("timed"),
        F.count_if(F.col("lag") > late_seconds).alias("late_messages"),
        F.max("lag").alias("max_lag_seconds"),
    )


def future_dated_messages(spark: SparkSession, root: str, ahead_seconds: float = 86400.0) -> DataFrame:
    """Messages whose transaction is dated more than a day after they arrived:
    a wrong clock or a mistyped date.  The watermarked report leaves them out."""
    ahead = _lagged(spark, root).where(F.col("lag") < -ahead_seconds)
    return ahead.select("msg_id", "enqueued_at", "event_time", (-F.col("lag") / 86400).alias("days_ahead"))


def fraud_loss_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each day's fraud loss as known when the day ended (UTC), what arrived
    later, and the final value, to correct figures already published."""
    fields = ("Year", "Month", "Day", "Time", "Amount_USD", "is_fraud")
    fraud = with_times(fraud_rows(feed_silver(spark, root, keep=("msg_id", "enqueued_at"), fields=fields)))
    dated = fraud.where(F.col("event_time").isNotNull()).withColumn("txn_date", F.to_date("event_time"))
    in_time = utc_date(F.col("enqueued_at")) <= F.col("txn_date")

    def total(rows):
        return F.coalesce(money_sum(F.when(rows, F.col("Amount_USD"))), F.lit(0.0))

    return dated.groupBy("txn_date").agg(
        F.count_if(in_time).alias("closing_rows"), total(in_time).alias("closing_usd"),
        F.count_if(~in_time).alias("late_rows"), total(~in_time).alias("late_usd"), total(F.lit(True)).alias("final_usd"))


def arrival_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages and payload bytes arriving per UTC minute."""
    msgs = read_messages(spark, root, "msg_id", "enqueued_at", "body").select(
        "msg_id", "enqueued_at", F.octet_length("body").alias("nbytes")
    )
    per = distinct_messages(msgs)
    return per.groupBy(utc_floor(F.col("enqueued_at"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("nbytes").cast("long").alias("body_bytes")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 95th and 99th percentile arrival delay per UTC hour."""
    feed = _lagged(spark, root).where(F.col("event_ts").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = feed.groupBy(utc_floor(F.col("enqueued_at"), 3600).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select("arrival_hour", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def card_amount_outliers(spark: SparkSession, root: str, min_rows: int = 10,
                         sigmas: float = 4.0) -> DataFrame:
    """Feed transactions more than ``sigmas`` population standard deviations
    from their card's mean amount, for cards with at least ``min_rows`` rows.

    Card statistics come from a partial aggregation; rows then meet their
    card's statistics in a join that spreads a hot card over many tasks.
    """
    fields = ("User", "Card", "Amount_USD", "is_fraud")
    feed = routed_rows(feed_silver(spark, root, keep=("msg_id",), fields=fields)).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("Amount_USD").isNotNull()
    ).select("msg_id", "User", "Card", "Amount_USD", "is_fraud")
    stats = feed.groupBy("User", "Card").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("Amount_USD").alias("mean_usd"),
        F.stddev_pop("Amount_USD").alias("std_usd"),
    ).where((F.col("_n") >= min_rows) & (F.col("std_usd") > 0))
    joined = join_spread(feed, stats, ["User", "Card"], ["msg_id"])
    out = joined.where(F.abs(F.col("Amount_USD") - F.col("mean_usd")) > sigmas * F.col("std_usd"))
    return out.select("msg_id", "User", "Card", "Amount_USD", "mean_usd", "std_usd", "is_fraud")


MESSAGE_REDELIVERY_REPORT_SQL = """
SELECT msg_id, MIN(hub_partition) AS hub_partition, MIN(seq_no) AS seq_no, COUNT(*) AS copies
FROM txn_messages GROUP BY msg_id HAVING COUNT(*) > 1
"""

SEQUENCE_GAP_CHECK_SQL = """
SELECT hub_partition, seq_no + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq_no - 1 AS missing
FROM (SELECT hub_partition, seq_no, lead(seq_no) OVER (PARTITION BY hub_partition ORDER BY seq_no) AS nxt
      FROM (SELECT DISTINCT hub_partition, seq_no FROM txn_messages))
WHERE nxt - seq_no > 1
"""

DUPLICATE_BODY_REPORT_SQL = """
SELECT body, COUNT(*) AS copies, MIN(enqueued_at) AS first_enqueued_at, MAX(enqueued_at) AS last_enqueued_at
FROM (SELECT DISTINCT msg_id, body, enqueued_at FROM txn_messages)
GROUP BY body HAVING COUNT(*) > 1
"""

ARRIVAL_THROUGHPUT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', enqueued_at AT TIME ZONE 'UTC') AS minute_start, COUNT(*) AS messages,
       SUM(octet_length(body)) AS body_bytes
FROM (SELECT DISTINCT msg_id, enqueued_at, body FROM txn_messages)
GROUP BY 1
"""
