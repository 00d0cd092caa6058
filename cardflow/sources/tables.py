"""Readers for the lakehouse's stored tables.

Each reader selects only the columns its caller needs, so Parquet scans read
no other column chunks; filters applied afterwards reach the scan as pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.transactions import decode_body


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The stored bronze layer: one raw text column."""
    return read_table(spark, root, "bronze_txn", "transaction_data")


def read_messages(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The landed broker feed, every physical row (copies included)."""
    return read_table(spark, root, "txn_messages", *columns)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id: rows sharing a msg_id are one message landed twice.

    Copies of a message are identical rows, so removing them is a plain
    ``distinct`` over the projected columns: a hash aggregation that drops
    copies inside each task before the shuffle, where keeping the first row
    per msg_id would need a sort-based aggregation.  Callers project to the
    columns they need first, so the shuffle moves only those columns.
    """
    return messages.distinct()


def message_bronze(messages: DataFrame) -> DataFrame:
    """Bronze rows of the feed: each distinct message's body as text."""
    return distinct_messages(messages.select("msg_id", "body")).select(
        decode_body(F.col("body")).alias("transaction_data")
    )


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exchange_rates", "currency", "rate", "updated_at")


def read_fetches(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    cols = columns or ("fetch_id", "fetched_at", "api_body", "html")
    return read_table(spark, root, "rate_fetches", *cols)


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_csv_lines", "file_name", "line_no", "line")
