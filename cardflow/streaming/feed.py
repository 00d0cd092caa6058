"""The broker feed as a stream: from a broker connector, whose format and options
pass through, or from a folder in which files of messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.csv import row_json
from cardflow.functions.transactions import decode_body
from cardflow.schemas import MESSAGE_SCHEMA


def publish_messages(rows: DataFrame, target: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Publish each row as one unkeyed message whose body is the row as a
    JSON object, in parallel and without pacing.

    Parquet writes a message folder with a binary ``body`` column; with
    ``fmt="kafka"`` the body goes to the ``value`` column and ``options``
    name the brokers and topic.
    """
    column = "value" if fmt == "kafka" else "body"
    out = rows.select(row_json(rows.columns).alias(column))
    writer = out.write.format(fmt).mode("append")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target) if fmt != "kafka" else writer.save()


def broker_messages(records: DataFrame, fmt: str) -> DataFrame:
    """Records of a Kafka topic or an Event Hubs stream under the columns of
    landed messages.  A record's partition and place in it identify it, so a
    record delivered twice has one msg_id; other formats pass unchanged."""
    if fmt == "kafka":
        place, arrived, body = F.col("offset"), F.col("timestamp"), F.col("value")
    elif fmt == "eventhubs":
        place, arrived, body = F.col("sequenceNumber"), F.col("enqueuedTime"), F.col("body")
    else:
        return records
    partition = F.col("partition").cast("int")
    return records.select(
        F.shiftleft(partition.cast("long"), 48).bitwiseOR(place.cast("long")).alias("msg_id"), partition.alias("hub_partition"),
        place.cast("long").alias("seq_no"), arrived.cast("timestamp").alias("enqueued_at"), body.cast("binary").alias("body"))


def read_feed_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming frame with the landed-message schema.

    ``source`` is a folder, the topic for ``fmt="kafka"``, and unused for
    ``fmt="eventhubs"``, whose options name the hub.
    """
    reader = spark.readStream.format(fmt)
    if fmt in ("parquet", "json", "orc"):
        reader = reader.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        reader = reader.option("subscribe", source)
    records = reader.load() if fmt in ("kafka", "eventhubs") else reader.load(source)
    return broker_messages(records, fmt)


def decoded_feed(stream: DataFrame, keep: tuple[str, ...] = ("msg_id", "enqueued_at")) -> DataFrame:
    return stream.select(*keep, decode_body(F.col("body")).alias("transaction_data"))
