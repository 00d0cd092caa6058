"""Landing each message of a feed once, however often it is delivered.

Which messages have landed is kept in a table of their ids, one folder for each
day of arrival, not in the stream's state.  Copies of a message share its arrival
time, so a micro-batch compares its ids only with those of the same days, and
its cost doesn't grow with the age of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.transactions import decode_body
from cardflow.sources import fs
from cardflow.streaming.sinks import commit_batch_dir

SEEN = "msg_id long, copies long, known boolean, batch_id long, arrival_day int"
FEW = 100_000  # ids of repeated messages that may be broadcast
DAY_MICROS = 86_400_000_000


def _seen(spark, ids: str, days: list[int]) -> DataFrame:
    """The stored ids of some days; only their folders are listed."""
    stored = set(fs.list_dirs(spark, ids))
    folders = [f"{ids}/{name}" for name in (f"arrival_day={d}" for d in days) if name in stored]
    if not folders:
        return spark.createDataFrame([], SEEN)
    return spark.read.schema(SEEN).option("basePath", ids).parquet(*folders)


def first_copies(batch: DataFrame, ids: str, batch_id: int) -> DataFrame:
    """The messages of a micro-batch (msg_id, enqueued_at and more) that no earlier
    batch holds, each once; their ids are stored under ``ids``.

    Only ids are shuffled.  Message texts move for repeated messages alone, or
    when those are too many to broadcast.  A batch tried again doesn't count
    what its first try stored.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.floor(F.unix_micros("enqueued_at") / DAY_MICROS), F.lit(-1)).cast("int")
    keyed = batch.select("msg_id", day.alias("arrival_day"))
    spans = keyed.groupBy("arrival_day").agg(F.min("msg_id"), F.max("msg_id")).collect()
    if not spans:
        return batch
    days = [r[0] for r in spans]
    low, high = min((r[1] for r in spans if r[1] is not None), default=0), max((r[2] for r in spans if r[2] is not None), default=0)
    earlier = _seen(spark, ids, days).where((F.col("batch_id") < batch_id) & F.col("msg_id").between(low, high))
    counted = keyed.groupBy("arrival_day", "msg_id").agg(F.count(F.lit(1)).alias("copies")).join(
        earlier.select("arrival_day", "msg_id", F.lit(True).alias("known")).distinct(), ["arrival_day", "msg_id"], "left")
    stored = counted.select("msg_id", "copies", F.coalesce("known", F.lit(False)).alias("known"), F.lit(batch_id).cast("long").alias("batch_id"), "arrival_day")
    stored.repartition("arrival_day").write.mode("append").partitionBy("arrival_day").parquet(ids)

    repeated = _seen(spark, ids, days).where((F.col("batch_id") == batch_id) & (F.col("known") | (F.col("copies") > 1)))
    repeated = repeated.select(F.col("msg_id").alias("_id"), "known").distinct()
    count = repeated.limit(FEW + 1).count()
    if count == 0:
        return batch
    marked = batch.join(F.broadcast(repeated) if count <= FEW else repeated, F.col("msg_id").eqNullSafe(F.col("_id")), "left")
    once = marked.where("known is null")
    return once.union(marked.where("not known").dropDuplicates(["msg_id"])).select(*batch.columns)


def start_landing(feed: DataFrame, table: str, ids: str, checkpoint: str, keep: tuple[str, ...] = (),
                  trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append every message of ``feed`` to ``table`` once, in any order of delivery:
    the columns ``keep`` and transaction_data, its body as text.  Each micro-batch
    is one folder that appears whole."""
    spark = feed.sparkSession
    fs.mkdirs(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not fs.exists(spark, f"{table}/batch_id={batch_id}"):
            landed = first_copies(batch, ids, batch_id).select(*keep, decode_body(F.col("body")).alias("transaction_data"))
            commit_batch_dir(spark, landed, table, batch_id, partition_by=(), fmt=fmt)

    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()
