"""Silver pricing that follows the rate history while the stream runs.

A stream-static join fixes its static side's file listing at start-up, so
newly stored rates would go unseen.  Here each micro-batch rereads the rate
history inside ``foreachBatch`` and commits its fraud and safe rows to their
tables as ``batch_id=N`` folders by rename; a retried batch keeps what an
earlier attempt committed, so no row is ever written or priced twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.rates import attach_rate_asof, latest_rate_value
from cardflow.operators.silver import routed_rows, to_silver, with_route
from cardflow.schemas import SILVER_SCHEMA
from cardflow.sources import fs
from cardflow.streaming.sinks import commit_routes

ROUTES = ("fraud", "safe")


# What a pricing stream that has seen no routed row at all reads as.
ROUTED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("enqueued_at", T.TimestampType()), *SILVER_SCHEMA.fields,
    T.StructField("rate", T.DoubleType()), T.StructField("batch_id", T.LongType()), T.StructField("route", T.StringType())])


def route_tables(root: str) -> dict[str, str]:
    """The fraud and safe table paths under ``root``."""
    return {route: f"{root}/silver_{route}" for route in ROUTES}


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    """Both route tables under ``root`` as one frame with each row's route; a
    route without rows takes the columns of the other."""
    paths = {route: path for route, path in route_tables(root).items() if fs.list_dirs(spark, path)}
    if not paths:
        return spark.createDataFrame([], ROUTED_SCHEMA)
    frames = [spark.read.parquet(path).withColumn("route", F.lit(route)) for route, path in paths.items()]
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def _start(stream: DataFrame, write, root: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    for path in route_tables(root).values():
        fs.mkdirs(stream.sparkSession, path)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_refreshing_rate_join(bronze: DataFrame, load_rates: Callable[[], DataFrame], root: str,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route bronze micro-batches into fraud and safe tables under ``root``,
    each batch priced at the newest stored rate at the moment it runs; the
    rate used is kept with every row."""
    spark = bronze.sparkSession
    tables = route_tables(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        rate = latest_rate_value(load_rates())
        silver = with_route(routed_rows(to_silver(batch, rate))).withColumn("rate", F.lit(rate))
        commit_routes(spark, silver, tables, batch_id)

    return _start(bronze, write, root, checkpoint, trigger)


def start_live_rate(routed: DataFrame, load_rates: Callable[[], DataFrame], root: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Price each routed message at the newest stored rate not after its
    arrival and append it to the fraud or safe table under ``root``."""
    spark = routed.sparkSession
    tables = route_tables(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        priced = with_route(attach_rate_asof(batch, "enqueued_at", load_rates()))
        out = priced.select("msg_id", "route", "enqueued_at", "Amount_USD", "rate",
                            (F.col("Amount_USD") * F.col("rate")).alias("Amount_VND"))
        commit_routes(spark, out, tables, batch_id)

    return _start(routed, write, root, checkpoint, trigger)
