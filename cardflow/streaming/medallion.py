"""The medallion chain as checkpointed streams: feed to bronze, bronze to the
silver fraud and safe tables, fraud to the per-card gold table.

Each layer is its own query with its own checkpoint, linked to the next
through a stored table that the next layer reads as a stream.  Bronze lands
each message once.  Silver parses each bronze micro-batch once and commits both
routes.  Every micro-batch is a ``batch_id=N`` folder that appears by a rename and
is never written twice, so the next layer reads every row exactly once.  Restarting any
layer on its checkpoint resumes where it stopped without loss or double
count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.rates import latest_rate_value
from cardflow.operators.reports import fraud_by_card
from cardflow.operators.silver import routed_rows, to_silver, with_route
from cardflow.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from cardflow.sources import fs
from cardflow.sources.versioned import VersionedTable
from cardflow.streaming.feed import broker_messages, read_feed_stream
from cardflow.streaming.landing import start_landing
from cardflow.streaming.sinks import commit_routes, write_snapshots

# Bronze and silver tables hold one folder per committed micro-batch.
BRONZE_TABLE_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
ROUTE_TABLE_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

# Bronze rows that keep where a message stood in the broker's log.
LANDED_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, *BRONZE_SCHEMA.fields])

LAYERS = ("bronze", "silver_fraud", "silver_safe", "gold")


@dataclass(frozen=True)
class MedallionPaths:
    """Table and checkpoint locations of one deployment of the chain, and the
    file format of its tables (any that Spark reads as a stream, such as orc)."""

    root: str
    fmt: str = "parquet"

    def table(self, layer: str) -> str:
        return f"{self.root}/tables/{layer}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/checkpoints/{layer}"


def start_bronze(spark: SparkSession, feed: DataFrame, paths: MedallionPaths, trigger: dict | None = None) -> StreamingQuery:
    """Land every message of the feed once, as raw text, whatever order it comes in."""
    return start_landing(feed, paths.table("bronze"), paths.table("message_ids"), paths.checkpoint("bronze"), (), trigger, paths.fmt)


def read_bronze(spark: SparkSession, paths: MedallionPaths) -> DataFrame:
    """The stored bronze table as a batch frame."""
    return spark.read.format(paths.fmt).schema(BRONZE_TABLE_SCHEMA).load(paths.table("bronze")).select("transaction_data")


def land_broker_records(records: DataFrame, fmt: str, table: str, checkpoint: str,
                        trigger: dict | None = None) -> DataFrame:
    """Land a stream of Kafka or Event Hubs records in a bronze table that
    keeps each message's position, arrival and bytes beside its text, until
    everything available is landed.  Run again, it goes on from its checkpoint."""
    messages = broker_messages(records, fmt)
    start_landing(messages, table, f"{table}_ids", checkpoint, tuple(messages.columns), trigger).awaitTermination()
    return records.sparkSession.read.schema(LANDED_SCHEMA).parquet(table).select(*LANDED_SCHEMA.fieldNames())


def silver_route_writer(spark: SparkSession, paths: MedallionPaths, rate_of_batch: Callable[[], float]):
    """foreachBatch function: parse each bronze micro-batch once, price it
    and commit its fraud and safe rows to their tables."""
    tables = {"fraud": paths.table("silver_fraud"), "safe": paths.table("silver_safe")}

    def write(batch: DataFrame, batch_id: int) -> None:
        silver = with_route(routed_rows(to_silver(batch, rate_of_batch())))
        commit_routes(spark, silver, tables, batch_id, paths.fmt)

    return write


def start_silver(spark: SparkSession, rates: DataFrame, paths: MedallionPaths,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None,
                 refresh_rate: Callable[[], DataFrame] | None = None) -> StreamingQuery:
    """Route bronze into the fraud and safe tables as one checkpointed query.

    Rows are priced at the newest stored rate as of start-up; with
    ``refresh_rate`` each micro-batch rereads the rate history instead, and
    rows already written keep their price.  Fails before writing when no
    rate exists.
    """
    pinned = latest_rate_value(rates)
    rate_of_batch = (lambda: latest_rate_value(refresh_rate())) if refresh_rate else (lambda: pinned)
    for layer in ("bronze", "silver_fraud", "silver_safe"):
        fs.mkdirs(spark, paths.table(layer))
    reader = spark.readStream.format(paths.fmt).schema(BRONZE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bronze = reader.load(paths.table("bronze")).select("transaction_data")
    return (
        bronze.writeStream.option("checkpointLocation", paths.checkpoint("silver"))
        .foreachBatch(silver_route_writer(spark, paths, rate_of_batch))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_silver(spark: SparkSession, paths: MedallionPaths, route: str) -> DataFrame:
    """A silver route table as a batch frame (its batch_id folders dropped)."""
    return spark.read.format(paths.fmt).schema(ROUTE_TABLE_SCHEMA).load(paths.table(f"silver_{route}")).select(*SILVER_SCHEMA.fieldNames())


def start_gold(spark: SparkSession, paths: MedallionPaths, trigger: dict | None = None,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per-card fraud totals as all-time state; each trigger stores
    the complete table as a new version."""
    fs.mkdirs(spark, paths.table("silver_fraud"))
    reader = spark.readStream.format(paths.fmt).schema(ROUTE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    gold = fraud_by_card(reader.load(paths.table("silver_fraud")))
    return write_snapshots(gold, paths.table("gold"), paths.checkpoint("gold"), trigger, files=1, fmt=paths.fmt)


def read_gold(spark: SparkSession, paths: MedallionPaths) -> DataFrame:
    """The newest gold table, empty while no fraud row has arrived."""
    empty = fraud_by_card(spark.createDataFrame([], SILVER_SCHEMA))
    return VersionedTable(spark, paths.table("gold"), paths.fmt).read(empty.schema)


def run_medallion(spark: SparkSession, feed_source: str, rates: DataFrame, paths: MedallionPaths,
                  feed_format: str = "parquet", feed_options: dict[str, str] | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Process everything available now through bronze, silver and gold.

    Layers run in order, each until its input is drained, so the run is a
    bounded catch-up that a scheduler can repeat; each layer resumes from
    its checkpoint.  ``max_files_per_trigger`` paces the feed only; later
    layers take whatever their input table committed.
    """
    feed = read_feed_stream(spark, feed_source, feed_format, feed_options, max_files_per_trigger)
    start_bronze(spark, feed, paths).awaitTermination()
    start_silver(spark, rates, paths).awaitTermination()
    start_gold(spark, paths).awaitTermination()


def start_medallion(spark: SparkSession, feed_source: str, rates: DataFrame, paths: MedallionPaths,
                    trigger: dict | None = None, feed_format: str = "parquet",
                    feed_options: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start all layers as long-running queries and return them.

    Each follows the table of the one before it.  Stop them at any point and
    start again on the same paths to resume.
    """
    live = trigger or {"processingTime": "10 seconds"}
    feed = read_feed_stream(spark, feed_source, feed_format, feed_options, max_files_per_trigger)
    return [start_bronze(spark, feed, paths, live), start_silver(spark, rates, paths, live), start_gold(spark, paths, live)]


def layer_counts(spark: SparkSession, paths: MedallionPaths) -> DataFrame:
    """Rows in each stored table of the chain (gold: its current version)."""
    frames = [
        read_bronze(spark, paths).select(F.lit("bronze").alias("layer")),
        read_silver(spark, paths, "fraud").select(F.lit("silver_fraud").alias("layer")),
        read_silver(spark, paths, "safe").select(F.lit("silver_safe").alias("layer")),
        read_gold(spark, paths).select(F.lit("gold").alias("layer")),
    ]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    counts = union.groupBy("layer").agg(F.count(F.lit(1)).alias("rows"))
    layers = spark.createDataFrame([(n,) for n in LAYERS], "layer STRING")
    joined = layers.join(F.broadcast(counts), "layer", "left")
    return joined.select("layer", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
