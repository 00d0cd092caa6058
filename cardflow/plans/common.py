"""Frames most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.transactions import decode_body
from cardflow.operators.rates import latest_rate_value
from cardflow.operators.silver import fraud_rows, parse_silver, price_vnd, routed_rows, with_event_time
from cardflow.sources.tables import distinct_messages, read_bronze, read_messages, read_rates


def bronze_silver(spark: SparkSession, root: str, with_object_flag: bool = False) -> DataFrame:
    """Every stored bronze row parsed to silver fields (USD only)."""
    return parse_silver(read_bronze(spark, root), with_object_flag=with_object_flag)


def bronze_fraud(spark: SparkSession, root: str) -> DataFrame:
    return fraud_rows(bronze_silver(spark, root))


def bronze_routed(spark: SparkSession, root: str, timed: bool = False) -> DataFrame:
    routed = routed_rows(bronze_silver(spark, root))
    return with_event_time(routed) if timed else routed


def bronze_priced(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows in silver form priced at the newest stored rate."""
    rate = latest_rate_value(read_rates(spark, root))
    return price_vnd(bronze_silver(spark, root), rate)


def feed_silver(spark: SparkSession, root: str, keep: tuple[str, ...] = ("msg_id",),
                fields: tuple[str, ...] | None = None) -> DataFrame:
    """One silver row per distinct feed message, with ``keep`` columns.

    Copies of a message are identical, so each body is parsed where it is
    read and copies are removed after projecting to ``keep`` and the silver
    ``fields`` the caller needs (all when None): only those columns cross
    the shuffle, and filters on them run before it.
    """
    cols = tuple(dict.fromkeys(("msg_id", *keep)))
    msgs = read_messages(spark, root, *dict.fromkeys((*cols, "body")))
    decoded = msgs.select(*cols, decode_body(F.col("body")).alias("transaction_data"))
    parsed = parse_silver(decoded, keep=cols)
    if fields is not None:
        parsed = parsed.select(*cols, *[F.col(f"`{f}`") for f in fields])
    return distinct_messages(parsed)
