"""Volume, rate and mix reports over routed bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.functions.transactions import ntz_floor_hour
from cardflow.operators import reports
from cardflow.operators.rates import latest_rate_value
from cardflow.operators.silver import is_fraud_flag, price_vnd, routed_rows, with_event_time, with_route
from cardflow.operators.summaries import hourly_summaries, rolling_activity
from cardflow.plans.common import bronze_routed, feed_silver
from cardflow.plans.sql import money_sum as sql_money_sum
from cardflow.plans.sql import with_silver
from cardflow.session import run_dir
from cardflow.sources.tables import read_rates


def _fraud_only(col: str):
    return F.when(F.col("is_fraud") == "Yes", F.col(col))


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and USD per clock hour over both silver routes."""
    return reports.hourly_volume(bronze_routed(spark, root, timed=True))


def hourly_volume_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Hourly transactions and USD split into the fraud and safe routes."""
    routed = with_route(bronze_routed(spark, root, timed=True))
    return reports.hourly_volume(routed, extra_keys=("route",)).select(
        "hour_start", "route", "txn_count", "total_amount"
    )


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction date: routed rows, fraud rows, fraud loss in USD and VND."""
    rate = latest_rate_value(read_rates(spark, root))
    routed = price_vnd(bronze_routed(spark, root, timed=True), rate)
    timed = routed.where(F.col("event_time").isNotNull())
    return timed.groupBy(F.to_date("event_time").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("routed_rows"),
        F.sum(is_fraud_flag()).cast("long").alias("fraud_rows"),
        money_sum(_fraud_only("Amount_USD")).alias("fraud_amount_usd"),
        money_sum(_fraud_only("Amount_VND")).alias("fraud_amount_vnd"),
    )


def user_daily_spend_vnd(spark: SparkSession, root: str) -> DataFrame:
    """Each cardholder's daily transactions and spend in VND across all cards."""
    rate = latest_rate_value(read_rates(spark, root))
    routed = price_vnd(bronze_routed(spark, root, timed=True), rate)
    rows = routed.where(F.col("User").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("User", F.to_date("event_time").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum(F.col("Amount_VND")).alias("spend_vnd")
    )


def card_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cardholder and card: transactions, first and last time, distinct
    merchants and USD total."""
    routed = bronze_routed(spark, root, timed=True)
    rows = routed.where(F.col("User").isNotNull() & F.col("Card").isNotNull())
    return rows.groupBy("User", "Card").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("merchant_name").alias("merchants"),
        money_sum(F.col("Amount_USD")).alias("total_usd"),
    )


def merchant_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and transaction date: transactions, fraud rows, USD total."""
    routed = bronze_routed(spark, root, timed=True)
    rows = routed.where(F.col("merchant_name").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("merchant_name", F.to_date("event_time").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(is_fraud_flag()).cast("long").alias("fraud_rows"),
        money_sum(F.col("Amount_USD")).alias("total_usd"),
    )


def rolling_7d_fraud_loss(spark: SparkSession, root: str) -> DataFrame:
    """Daily fraud loss in USD and its trailing seven-calendar-day total.

    Each day's loss is spread to the seven dates whose window holds it and
    summed per date: an equi-aggregation over one row per day and offset.
    """
    routed = bronze_routed(spark, root, timed=True).where(F.col("event_time").isNotNull())
    daily = routed.groupBy(F.to_date("event_time").alias("txn_date")).agg(
        F.coalesce(money_sum(_fraud_only("Amount_USD")), F.lit(0.0)).alias("fraud_amount_usd")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("txn_date"), F.date_add(F.col("txn_date"), 6))).alias("txn_date"),
        F.col("fraud_amount_usd").try_cast("decimal(28,2)").alias("_amount"),
    ).groupBy("txn_date").agg(F.sum("_amount").cast("double").alias("rolling_7d_usd"))
    return daily.join(spread, "txn_date", "left").select("txn_date", "fraud_amount_usd", "rolling_7d_usd")


def merchant_volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a merchant has far more transactions than usual."""
    return volume_spikes(bronze_routed(spark, root, timed=True))


def volume_spikes(routed: DataFrame, factor: float = 3.0, min_count: int = 5, hours: int = 24) -> DataFrame:
    """Merchant-hours whose routed transactions jump to at least ``factor``
    times the merchant's average over the previous ``hours`` clock hours
    (hours without rows count 0), with at least ``min_count`` transactions:
    a sign of a compromised terminal or a scripted attack.  Hours with
    transactions of any merchant in less than half of the hours before them
    are left out: where the data begins, there is no usual volume to compare.

    Each merchant-hour's count is spread to the ``hours`` hours after it and
    summed per target hour, an equi-aggregation over aggregated rows, so no
    merchant's history is sorted in one task.
    """
    known = routed.where(F.col("merchant_name").isNotNull() & F.col("event_time").isNotNull())
    hourly = known.groupBy("merchant_name", ntz_floor_hour(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"))
    spread = hourly.select(
        "merchant_name",
        F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("_k"),
        "hour_start", "txn_count",
    ).select(
        "merchant_name",
        (F.col("hour_start") + F.make_dt_interval(F.lit(0), F.col("_k"))).alias("hour_start"),
        F.col("txn_count").alias("_prior"),
    ).groupBy("merchant_name", "hour_start").agg(F.sum("_prior").alias("_trailing"))
    joined = hourly.join(spread, ["merchant_name", "hour_start"], "left")
    after = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    covered = hourly.select("hour_start").distinct().select("hour_start", after.alias("_k")).groupBy(
        (F.col("hour_start") + F.make_dt_interval(F.lit(0), F.col("_k"))).alias("hour_start")).count().where(
        F.col("count") >= hours / 2)
    joined = joined.join(covered, "hour_start", "left_semi")
    mean = (F.coalesce(F.col("_trailing"), F.lit(0)) / hours).alias("trailing_mean")
    out = joined.select("merchant_name", "hour_start", "txn_count", mean)
    return out.where((F.col("txn_count") >= min_count) & (F.col("txn_count") >= factor * F.col("trailing_mean")))


def fraud_rate_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of routed transactions labelled fraud per hour of the day."""
    routed = bronze_routed(spark, root, timed=True).where(F.col("event_time").isNotNull())
    return reports.fraud_rate_by(
        routed.withColumn("hour_of_day", F.hour("event_time").cast("int")), ["hour_of_day"]
    )


def fraud_rate_by_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Share of routed transactions labelled fraud per merchant category code."""
    return reports.fraud_rate_by(bronze_routed(spark, root), ["MCC"])


def fraud_rate_by_entry_mode(spark: SparkSession, root: str) -> DataFrame:
    """Share of routed transactions labelled fraud per entry mode, with the
    fraud rows' USD total."""
    return reports.fraud_rate_by(bronze_routed(spark, root), ["use_chip"], with_amount=True)


def fraud_by_merchant_state(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss, fraud rows and routed rows per merchant state or country."""
    out = reports.fraud_rate_by(bronze_routed(spark, root), ["merchant_state"], with_amount=True)
    return out.select("merchant_state", "routed_rows", "fraud_rows", "fraud_amount_usd")


def error_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each transaction error type occurs and how often with fraud."""
    routed = bronze_routed(spark, root)
    pieces = F.array_distinct(
        F.filter(F.transform(F.split(F.col("Errors?"), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")),
                 lambda p: p != "")
    )
    exploded = routed.select(F.explode(pieces).alias("error"), "is_fraud")
    out = exploded.groupBy("error").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(is_fraud_flag()).cast("long").alias("fraud_rows")
    )
    return out.withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows"))


def approx_distinct_cards_by_merchant(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Exact transactions and estimated distinct cards per merchant, with a
    HyperLogLog++ sketch per merchant merged across tasks."""
    routed = bronze_routed(spark, root).where(F.col("merchant_name").isNotNull())
    card = F.when(F.col("User").isNotNull() & F.col("Card").isNotNull(),
                  F.struct(F.col("User"), F.col("Card")))
    return routed.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.approx_count_distinct(card, rsd).alias("approx_cards"),
    )


def approx_amount_quantiles_by_mcc(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile USD amounts per MCC, from
    mergeable quantile sketches (rank error about n / accuracy)."""
    routed = bronze_routed(spark, root).where(F.col("MCC").isNotNull() & F.col("Amount_USD").isNotNull())
    q = F.percentile_approx("Amount_USD", [0.5, 0.9, 0.99], accuracy)
    out = routed.groupBy("MCC").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("MCC", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


_LATEST_RATE = "(SELECT rate FROM exchange_rates ORDER BY updated_at DESC, rate DESC LIMIT 1)"
_ROUTED = "silver WHERE is_fraud IN ('Yes', 'No')"
_FRAUD_FLAG = "CASE WHEN is_fraud = 'Yes' THEN 1 ELSE 0 END"

def rolling_card_activity(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Active cards and typical amounts of the seven days ending on each date, from
    a stored table of hourly summaries of the feed."""
    path = table or f"{run_dir(spark, 'hourly_summaries')}/table"
    fields = ("User", "Card", "Year", "Month", "Day", "Time", "is_fraud", "Amount_USD")
    hourly_summaries(with_event_time(routed_rows(feed_silver(spark, root, fields=fields)))).write.parquet(path)
    return rolling_activity(spark.read.parquet(path))


HOURLY_VOLUME_SQL = with_silver(f"""
SELECT date_trunc('hour', event_time) AS hour_start, COUNT(*) AS txn_count,
       {sql_money_sum('"Amount_USD"')} AS total_amount
FROM {_ROUTED} AND event_time IS NOT NULL GROUP BY 1
""")

HOURLY_VOLUME_BY_ROUTE_SQL = with_silver(f"""
SELECT date_trunc('hour', event_time) AS hour_start,
       CASE WHEN is_fraud = 'Yes' THEN 'fraud' ELSE 'safe' END AS route,
       COUNT(*) AS txn_count, {sql_money_sum('"Amount_USD"')} AS total_amount
FROM {_ROUTED} AND event_time IS NOT NULL GROUP BY 1, 2
""")

DAILY_FRAUD_SUMMARY_SQL = with_silver(f"""
SELECT CAST(event_time AS DATE) AS txn_date, COUNT(*) AS routed_rows,
       SUM({_FRAUD_FLAG}) AS fraud_rows,
       {sql_money_sum("CASE WHEN is_fraud = 'Yes' THEN \"Amount_USD\" END")} AS fraud_amount_usd,
       {sql_money_sum("CASE WHEN is_fraud = 'Yes' THEN \"Amount_USD\" * " + _LATEST_RATE + " END")} AS fraud_amount_vnd
FROM {_ROUTED} AND event_time IS NOT NULL GROUP BY 1
""")

USER_DAILY_SPEND_VND_SQL = with_silver(f"""
SELECT "User", CAST(event_time AS DATE) AS txn_date, COUNT(*) AS txn_count,
       {sql_money_sum('"Amount_USD" * ' + _LATEST_RATE)} AS spend_vnd
FROM {_ROUTED} AND event_time IS NOT NULL AND "User" IS NOT NULL GROUP BY 1, 2
""")

CARD_USAGE_SUMMARY_SQL = with_silver(f"""
SELECT "User", "Card", COUNT(*) AS txn_count, MIN(event_time) AS first_event_time,
       MAX(event_time) AS last_event_time, COUNT(DISTINCT merchant_name) AS merchants,
       {sql_money_sum('"Amount_USD"')} AS total_usd
FROM {_ROUTED} AND "User" IS NOT NULL AND "Card" IS NOT NULL GROUP BY 1, 2
""")

MERCHANT_DAILY_VOLUME_SQL = with_silver(f"""
SELECT merchant_name, CAST(event_time AS DATE) AS txn_date, COUNT(*) AS txn_count,
       SUM({_FRAUD_FLAG}) AS fraud_rows, {sql_money_sum('"Amount_USD"')} AS total_usd
FROM {_ROUTED} AND merchant_name IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
""")

ROLLING_7D_FRAUD_LOSS_SQL = with_silver(f"""
SELECT txn_date, fraud_amount_usd,
       CAST(SUM(CAST(fraud_amount_usd AS DECIMAL(18,2))) OVER (
         ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_7d_usd
FROM (SELECT CAST(event_time AS DATE) AS txn_date,
             coalesce({sql_money_sum("CASE WHEN is_fraud = 'Yes' THEN \"Amount_USD\" END")}, 0.0) AS fraud_amount_usd
      FROM {_ROUTED} AND event_time IS NOT NULL GROUP BY 1)
""")

FRAUD_RATE_BY_HOUR_OF_DAY_SQL = with_silver(f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, COUNT(*) AS routed_rows,
       SUM({_FRAUD_FLAG}) AS fraud_rows, SUM({_FRAUD_FLAG}) / COUNT(*) AS fraud_rate
FROM {_ROUTED} AND event_time IS NOT NULL GROUP BY 1
""")

FRAUD_RATE_BY_MCC_SQL = with_silver(f"""
SELECT "MCC", COUNT(*) AS routed_rows, SUM({_FRAUD_FLAG}) AS fraud_rows,
       SUM({_FRAUD_FLAG}) / COUNT(*) AS fraud_rate
FROM {_ROUTED} GROUP BY 1
""")

FRAUD_RATE_BY_ENTRY_MODE_SQL = with_silver(f"""
SELECT use_chip, COUNT(*) AS routed_rows, SUM({_FRAUD_FLAG}) AS fraud_rows,
       SUM({_FRAUD_FLAG}) / COUNT(*) AS fraud_rate,
       {sql_money_sum("CASE WHEN is_fraud = 'Yes' THEN \"Amount_USD\" END")} AS fraud_amount_usd
FROM {_ROUTED} GROUP BY 1
""")

FRAUD_BY_MERCHANT_STATE_SQL = with_silver(f"""
SELECT merchant_state, COUNT(*) AS routed_rows, SUM({_FRAUD_FLAG}) AS fraud_rows,
       {sql_money_sum("CASE WHEN is_fraud = 'Yes' THEN \"Amount_USD\" END")} AS fraud_amount_usd
FROM {_ROUTED} GROUP BY 1
""")

ERROR_TYPE_COUNTS_SQL = with_silver(f"""
SELECT error, COUNT(*) AS rows, SUM({_FRAUD_FLAG}) AS fraud_rows, SUM({_FRAUD_FLAG}) / COUNT(*) AS fraud_rate
FROM (SELECT DISTINCT rid, error, is_fraud FROM (
        SELECT row_number() OVER () AS rid, is_fraud,
               unnest(list_filter(list_transform(string_split("Errors?", ','),
                      lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')) AS error
        FROM {_ROUTED} AND "Errors?" IS NOT NULL))
GROUP BY 1
""")

MERCHANT_VOLUME_SPIKES_SQL = with_silver(f"""
SELECT merchant_name, hour_start, txn_count, trailing_mean FROM (
  SELECT merchant_name, hour_start, txn_count,
         coalesce(SUM(txn_count) OVER (PARTITION BY merchant_name ORDER BY hour_start
                  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) / 24.0 AS trailing_mean
  FROM (SELECT merchant_name, date_trunc('hour', event_time) AS hour_start, COUNT(*) AS txn_count
        FROM {_ROUTED} AND merchant_name IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2))
WHERE txn_count >= 5 AND txn_count >= 3 * trailing_mean AND hour_start IN (
  SELECT hour_start FROM (
    SELECT hour_start, COUNT(*) OVER (ORDER BY hour_start
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS hours_before
    FROM (SELECT DISTINCT date_trunc('hour', event_time) AS hour_start
          FROM {_ROUTED} AND merchant_name IS NOT NULL AND event_time IS NOT NULL))
  WHERE hours_before >= 12)
""")
