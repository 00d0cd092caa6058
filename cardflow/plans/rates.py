"""Exchange-rate jobs: crawler resolution, the rate history and its series,
and pricing transactions at the rate of their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.rates import rate_from_html as html_rate_col
from cardflow.functions.rates import rate_from_json as json_rate_col
from cardflow.functions.transactions import utc_date, utc_floor
from cardflow.operators import rates as R
from cardflow.operators.ordered import with_next, with_previous
from cardflow.operators.silver import routed_rows
from cardflow.plans.common import feed_silver
from cardflow.operators.silver import with_times
from cardflow.session import run_dir
from cardflow.sources.tables import read_fetches, read_rates
from cardflow.sources.versioned import VersionedTable


def latest_rate(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored USD to VND rate, the one silver pricing uses."""
    return R.latest_rate(read_rates(spark, root))


def rate_from_json(spark: SparkSession, root: str) -> DataFrame:
    """The rate each landed JSON API response gives."""
    f = read_fetches(spark, root, "fetch_id", "api_body")
    return f.select("fetch_id", json_rate_col(F.col("api_body")).alias("api_rate"))


def rate_from_html(spark: SparkSession, root: str) -> DataFrame:
    """The USD cash-buy rate each landed bank page gives."""
    f = read_fetches(spark, root, "fetch_id", "html")
    return f.select("fetch_id", html_rate_col(F.col("html")).alias("html_rate"))


def rate_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch resolved to a rate and its source: api, html or failed."""
    return R.resolve_fetches(read_fetches(spark, root)).select("fetch_id", "fetched_at", "rate", "source")


def crawler_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fetches per UTC date by outcome."""
    res = R.resolve_fetches(read_fetches(spark, root))
    return res.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("source") == "api").alias("api"),
        F.count_if(F.col("source") == "html").alias("html"),
        F.count_if(F.col("source") == "failed").alias("failed"),
    )


def api_html_rate_spread(spark: SparkSession, root: str) -> DataFrame:
    """API rate against bank page rate wherever one fetch landed both."""
    res = R.resolve_fetches(read_fetches(spark, root))
    both = res.where(F.col("api_rate").isNotNull() & (F.col("api_rate") != 0) & F.col("html_rate").isNotNull())
    return both.select("fetch_id", "fetched_at", "api_rate", "html_rate",
                       (F.col("api_rate") - F.col("html_rate")).alias("spread"))


def rate_json_html_agreement(spark: SparkSession, root: str, max_spread: float = 300.0) -> DataFrame:
    """Per UTC date, the fetches both sources answered and the share whose two
    rates lie more than ``max_spread`` VND apart."""
    both = api_html_rate_spread(spark, root)
    days = both.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("answered"), F.count_if(F.abs("spread") > max_spread).alias("apart"))
    return days.withColumn("apart_share", F.col("apart") / F.col("answered"))


def rate_refresh_gaps(spark: SparkSession, root: str, minutes: float = 30.0) -> DataFrame:
    """Periods longer than ``minutes`` between consecutive resolved fetches."""
    res = R.resolve_fetches(read_fetches(spark, root, "fetch_id", "fetched_at", "api_body", "html"))
    times = res.where(F.col("source").isin("api", "html")).select("fetched_at").distinct()
    nxt = with_next(times, "fetched_at", utc_floor(F.col("fetched_at"), R.DAY), out="gap_end")
    gaps = nxt.select(
        F.col("fetched_at").alias("gap_start"), "gap_end",
        ((F.unix_micros("gap_end") - F.unix_micros("fetched_at")) / 60e6).alias("gap_minutes"),
    )
    return gaps.where(F.col("gap_minutes") > minutes)


def rate_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum, mean and closing rate per UTC date."""
    rates = read_rates(spark, root)
    return rates.groupBy(utc_date(F.col("updated_at")).alias("rate_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("avg_rate"),
        F.max_by("rate", F.struct("updated_at", "rate")).alias("last_rate"),
    )


def rate_series_clean(spark: SparkSession, root: str) -> DataFrame:
    """One rate per currency and timestamp, with the change from the previous one."""
    rates = read_rates(spark, root)
    points = rates.groupBy("currency", "updated_at").agg(F.max("rate").alias("rate"))
    prev = with_previous(points, "updated_at", "rate", utc_floor(F.col("updated_at"), R.DAY),
                         partition_cols=("currency",), out="prev_rate")
    change = F.when(F.col("prev_rate").isNotNull(),
                    100 * (F.col("rate") - F.col("prev_rate")) / F.col("prev_rate"))
    return prev.select("currency", "updated_at", "rate", "prev_rate", change.alias("change_pct"))


def hourly_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """The rate in effect at the end of every UTC hour from the first stored
    rate to the last, carried forward through hours without a new rate."""
    rates = read_rates(spark, root)
    hour = 3_600_000_000
    bounds = rates.agg(F.min(F.unix_micros("updated_at")).alias("lo"),
                       F.max(F.unix_micros("updated_at")).alias("hi")).first()
    if bounds["lo"] is None:
        raise R.EmptyRateTable("the exchange-rate table holds no rate")
    lo_us, hi_us = bounds["lo"] // hour, bounds["hi"] // hour
    hours = spark.range(lo_us, hi_us + 1).select(F.timestamp_micros(F.col("id") * hour).alias("hour_start"))
    probe = hours.withColumn("_t", F.timestamp_micros(F.unix_micros("hour_start") + hour - 1))
    priced = R.attach_rate_asof(probe, "_t", rates)
    seen = rates.select(utc_floor(F.col("updated_at"), 3600).alias("hour_start")).distinct().withColumn("observed", F.lit(True))
    out = priced.join(seen, "hour_start", "left")
    return out.select("hour_start", "rate", F.coalesce(F.col("observed"), F.lit(False)).alias("observed"))


def rate_crawl_append(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append the rates of resolved fetches to a rate-history table.

    Fails, appending nothing, when no fetch resolved.  Without ``table`` a
    fresh history seeded from the stored one is used.
    """
    new_rows = R.resolved_rate_rows(R.resolve_fetches(read_fetches(spark, root)))
    if table is None:
        table = f"{run_dir(spark, 'rate_history')}/table"
        read_rates(spark, root).write.parquet(table)
    append_rates(new_rows, table)
    return new_rows


def append_rates(new_rows: DataFrame, table: str) -> None:
    if new_rows.isEmpty():
        raise R.EmptyRateTable("no fetch resolved to a rate; nothing appended")
    new_rows.write.mode("append").parquet(table)


def upsert_rates(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows as they are, plus new rows whose (currency, updated_at) is
    not stored yet, the higher rate among new rows sharing that pair."""
    key = ["currency", "updated_at"]
    fresh = new_rows.groupBy(*key).agg(F.max("rate").alias("rate"))
    inserted = fresh.join(stored.select(*key).distinct(), key, "left_anti")
    return stored.unionByName(inserted.select("currency", "rate", "updated_at"))


def rate_history_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge resolved crawler rates into a versioned rate history; merging the
    same fetches again adds nothing."""
    history = VersionedTable(spark, table or f"{run_dir(spark, 'rate_history')}/table")
    if history.latest_path() is None:
        history.commit(read_rates(spark, root))
    new_rows = R.resolved_rate_rows(R.resolve_fetches(read_fetches(spark, root)))
    history.commit(upsert_rates(history.read(), new_rows))
    return history.read()


def _routed_feed_asof(spark: SparkSession, root: str) -> DataFrame:
    fields = ("Year", "Month", "Day", "Time", "Amount_USD", "is_fraud")
    feed = with_times(routed_rows(feed_silver(spark, root, keep=("msg_id",), fields=fields)))
    return R.attach_rate_asof(feed, "event_ts", read_rates(spark, root))


def asof_rate_convert(spark: SparkSession, root: str) -> DataFrame:
    """Each routed feed transaction priced at the rate in effect at its own
    transaction time."""
    priced = _routed_feed_asof(spark, root)
    return priced.select("msg_id", "event_time", "Amount_USD", "rate",
                         (F.col("Amount_USD") * F.col("rate")).alias("Amount_VND"))


def fraud_loss_vnd_asof_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily fraud loss in VND, each transaction at the rate of its own time."""
    priced = _routed_feed_asof(spark, root).where(
        (F.col("is_fraud") == "Yes") & F.col("event_time").isNotNull()
    ).withColumn("Amount_VND", F.col("Amount_USD") * F.col("rate"))
    return priced.groupBy(F.to_date("event_time").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("fraud_rows"),
        F.count("Amount_VND").alias("priced_rows"),
        F.sum("Amount_VND").alias("fraud_amount_vnd"),
    )


LATEST_RATE_SQL = """
SELECT currency, rate, updated_at FROM exchange_rates ORDER BY updated_at DESC, rate DESC LIMIT 1
"""

RATE_DAILY_STATS_SQL = """
SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS rate_date, COUNT(*) AS n_rows,
       MIN(rate) AS min_rate, MAX(rate) AS max_rate, AVG(rate) AS avg_rate,
       arg_max(rate, (updated_at, rate)) AS last_rate
FROM exchange_rates GROUP BY 1
"""

RATE_SERIES_CLEAN_SQL = """
SELECT currency, updated_at, rate, prev_rate,
       CASE WHEN prev_rate IS NOT NULL THEN 100 * (rate - prev_rate) / prev_rate END AS change_pct
FROM (SELECT currency, updated_at, rate,
             lag(rate) OVER (PARTITION BY currency ORDER BY updated_at) AS prev_rate
      FROM (SELECT currency, updated_at, MAX(rate) AS rate FROM exchange_rates GROUP BY 1, 2))
"""

RATE_FROM_JSON_SQL = """
SELECT fetch_id,
       CASE WHEN regexp_matches(v, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(v AS DOUBLE) END AS api_rate
FROM (SELECT fetch_id,
             regexp_replace(CASE WHEN ok AND json_type(b, '$.usd') = 'OBJECT'
                                      AND json_type(b, '$.usd.vnd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR', 'HUGEINT')
                                 THEN json_extract_string(b, '$.usd.vnd') END,
                            '^\\s+|\\s+$', '', 'g') AS v
      FROM (SELECT fetch_id, CASE WHEN ok THEN api_body END AS b, ok
            FROM (SELECT fetch_id, api_body,
                         coalesce(json_valid(api_body), false)
                         AND coalesce(json_type(CASE WHEN json_valid(api_body) THEN api_body END) = 'OBJECT', false) AS ok
                  FROM rate_fetches)))
"""

HOURLY_RATE_SERIES_SQL = """
WITH pts AS (SELECT updated_at AT TIME ZONE 'UTC' AS t, MAX(rate) AS rate FROM exchange_rates GROUP BY 1),
hours AS (SELECT unnest(generate_series(date_trunc('hour', MIN(t)), date_trunc('hour', MAX(t)), INTERVAL 1 HOUR)) AS hour_start FROM pts)
SELECT h.hour_start,
       (SELECT rate FROM pts WHERE pts.t < h.hour_start + INTERVAL 1 HOUR ORDER BY pts.t DESC LIMIT 1) AS rate,
       EXISTS (SELECT 1 FROM pts WHERE pts.t >= h.hour_start AND pts.t < h.hour_start + INTERVAL 1 HOUR) AS observed
FROM hours h
"""
