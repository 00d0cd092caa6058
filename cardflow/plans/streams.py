"""Streaming jobs over the stored feed.

Each job streams the files of the stored feed (or bronze layer) until
everything available is processed, and returns what its sink holds.  Tables and checkpoints go to a fresh folder under the shared
checkpoint location, so every run starts from an empty checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.silver import fraud_rows, parse_silver, routed_rows, safe_rows
from cardflow.plans.model import scoring_start_col, train_fraud_model
from cardflow.schemas import BRONZE_SCHEMA
from cardflow.session import run_dir
from cardflow.sources import fs
from cardflow.sources.tables import read_rates
from cardflow.sources.versioned import VersionedTable
from cardflow.streaming import reports as sr
from cardflow.streaming.feed import read_feed_stream
from cardflow.streaming.landing import start_landing
from cardflow.streaming.medallion import (
    MedallionPaths,
    layer_counts,
    read_bronze,
    read_gold,
    read_silver,
    run_medallion,
    start_bronze,
)
from cardflow.streaming.pricing import read_routes, start_live_rate, start_refreshing_rate_join
from cardflow.streaming.scoring import start_fraud_scoring
from cardflow.streaming.sinks import append_parquet, read_buckets, write_buckets, write_snapshots

def stored_source(spark: SparkSession, root: str, name: str) -> tuple[str, dict[str, str]]:
    """Where a file stream finds the stored table ``name`` under ``root``, and
    the options to read it with: a table is a folder of files or one file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return (root, {"pathGlobFilter": f"{name}.parquet"}) if fs.is_file(spark, path) else (path, {})


def _feed(spark: SparkSession, root: str) -> DataFrame:
    source, options = stored_source(spark, root, "txn_messages")
    return read_feed_stream(spark, source, options=options)


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    source, options = stored_source(spark, root, "bronze_txn")
    return spark.readStream.schema(BRONZE_SCHEMA).options(**options).parquet(source)


LANDED = "msg_id long, enqueued_at timestamp, transaction_data string, batch_id long"


def _landed(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Land the feed below ``base`` and read the landed messages as a stream."""
    start_landing(_feed(spark, root), f"{base}/landed", f"{base}/landed_ids", f"{base}/landing", ("msg_id", "enqueued_at")).awaitTermination()
    return spark.readStream.schema(LANDED).parquet(f"{base}/landed").drop("batch_id")


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed message once, as raw text, in an append-only bronze table."""
    paths = MedallionPaths(run_dir(spark, "bronze_ingest"))
    start_bronze(spark, _feed(spark, root), paths).awaitTermination()
    return read_bronze(spark, paths)


def message_stream_scan(spark: SparkSession, root: str) -> DataFrame:
    """Subscribe to the landed feed and keep every delivered row as it came,
    binary body included, in an append-only table."""
    base = run_dir(spark, "message_stream_scan")
    append_parquet(_feed(spark, root), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def table_stream_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored bronze layer as a stream of new commits and keep what
    arrives: the layer's existing rows, then each later commit."""
    base = run_dir(spark, "table_stream_scan")
    append_parquet(_bronze(spark, root), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def _medallion(spark: SparkSession, root: str, name: str) -> MedallionPaths:
    paths = MedallionPaths(run_dir(spark, name))
    source, options = stored_source(spark, root, "txn_messages")
    run_medallion(spark, source, read_rates(spark, root), paths, feed_options=options)
    return paths


def silver_route(spark: SparkSession, root: str) -> DataFrame:
    """The silver fraud and safe tables the streaming chain writes from the
    feed, as one frame with each row's route."""
    paths = _medallion(spark, root, "silver_route")
    return read_silver(spark, paths, "fraud").withColumn("route", F.lit("fraud")).unionByName(
        read_silver(spark, paths, "safe").withColumn("route", F.lit("safe")))


def stream_fraud_by_card(spark: SparkSession, root: str) -> DataFrame:
    """All-time fraud loss and cases per card, kept by the streaming chain."""
    return read_gold(spark, _medallion(spark, root, "stream_fraud_by_card"))


def medallion_run(spark: SparkSession, root: str) -> DataFrame:
    """Run feed to bronze to silver to gold and report each table's rows."""
    return layer_counts(spark, _medallion(spark, root, "medallion_run"))


def _snapshot_report(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """Complete-mode report: each trigger stores the whole result."""
    base = run_dir(spark, name)
    result = build(sr.routed_stream(_landed(spark, root, base)))
    write_snapshots(result, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return VersionedTable(spark, f"{base}/table").read()


def _bucket_report(spark: SparkSession, root: str, name: str, build, keys: list[str]) -> DataFrame:
    """Update-mode report: each trigger replaces only the dates it changed; the
    last key is the time that places a row."""
    base = run_dir(spark, name)
    result = build(sr.routed_stream(_landed(spark, root, base)))
    write_buckets(result, f"{base}/table", f"{base}/checkpoint", keys, F.to_date(keys[-1])).awaitTermination()
    return read_buckets(spark, f"{base}/table", result.schema)


def stream_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Hourly transactions and USD kept current in one-hour tumbling windows."""
    return _bucket_report(spark, root, "stream_hourly_volume", sr.hourly_volume_stream, ["hour_start"])


def stream_card_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per-card activity sessions separated by 30 quiet minutes."""
    return _snapshot_report(spark, root, "stream_card_sessions", sr.card_sessions_stream)


def card_velocity_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Per-card transactions and USD in one-hour windows sliding every ten minutes."""
    return _bucket_report(spark, root, "card_velocity_sliding", sr.card_velocity_stream,
                          ["User", "Card", "window_start"])


def stream_approx_distinct_users_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cardholders per hour of transaction time."""
    return _bucket_report(spark, root, "stream_approx_distinct_users_hourly",
                          sr.distinct_users_hourly_stream, ["hour_start"])


def hourly_volume_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Hourly volume with bounded state: hours close behind a watermark and
    are appended once; rows for a closed hour are dropped."""
    base = run_dir(spark, "hourly_volume_watermarked")
    result = sr.hourly_volume_watermarked_stream(_feed(spark, root))
    append_parquet(result, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def fraud_score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score each arriving routed message with the stored fraud model."""
    base = run_dir(spark, "fraud_score_stream")
    train_fraud_model(spark, root, f"{base}/model")
    start_fraud_scoring(_landed(spark, root, base), f"{base}/model", f"{base}/table", f"{base}/checkpoint",
                        since=scoring_start_col()).awaitTermination()
    return spark.read.parquet(f"{base}/table")


def silver_live_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each routed feed message priced at the newest stored rate before its arrival."""
    base = run_dir(spark, "silver_live_rate")
    routed = routed_rows(parse_silver(_landed(spark, root, base), keep=("msg_id", "enqueued_at")))
    start_live_rate(routed, lambda: read_rates(spark, root), f"{base}/tables",
                    f"{base}/checkpoint").awaitTermination()
    return read_routes(spark, f"{base}/tables").select(
        "msg_id", "route", "enqueued_at", "Amount_USD", "rate", "Amount_VND"
    )


def refreshing_rate_join(spark: SparkSession, root: str) -> DataFrame:
    """Silver micro-batches of the bronze layer, each priced at the newest
    stored rate when it runs; rows already written keep their price."""
    base = run_dir(spark, "refreshing_rate_join")
    start_refreshing_rate_join(_bronze(spark, root), lambda: read_rates(spark, root), f"{base}/tables",
                               f"{base}/checkpoint").awaitTermination()
    return read_routes(spark, f"{base}/tables")


def purchases_after_fraud(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Transactions still accepted on a card within ``hours`` after a fraud on it
    arrived, matched from the streams of fraud and safe messages."""
    base = run_dir(spark, "purchases_after_fraud")
    routed = sr.routed_stream(_landed(spark, root, base))
    matches = sr.purchases_after_fraud_stream(fraud_rows(routed), safe_rows(routed), hours)
    append_parquet(matches, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(matches.schema).parquet(f"{base}/table")
