"""Sinks for streaming results that Parquet's append-only file sink cannot
take directly."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardflow.sources import fs
from cardflow.sources.versioned import VersionedTable


def drain(batch: DataFrame) -> None:
    """Run a micro-batch's plan without storing it: a retried batch whose
    output is already committed must still run, so that its stateful
    operators commit their state for the batch."""
    batch.write.format("noop").mode("overwrite").save()


def snapshot_writer(table: VersionedTable, files: int | None = None, keep_seconds: float | None = 3600.0):
    """foreachBatch function that stores each complete result as a version
    tagged with its batch id; a retried batch finds its tag and is drained.

    A version this writer committed is removed once it has been out of date
    for ``keep_seconds``, the time a slow reader has to finish with it;
    versions from other runs are left alone.
    """
    committed: list[tuple[float, str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = table.commit(batch, tag=f"b{batch_id}", files=files)
        if path is None:
            drain(batch)
            return
        now = time.monotonic()
        committed.append((now, path))
        while keep_seconds is not None and len(committed) > 1 and now - committed[1][0] > keep_seconds:
            fs.delete(table.spark, committed.pop(0)[1])

    return write


def write_snapshots(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    files: int | None = None, query_name: str | None = None,
                    keep_seconds: float | None = 3600.0, fmt: str = "parquet") -> StreamingQuery:
    """Run a complete-mode aggregate into a versioned table at ``path``."""
    spark = result.sparkSession
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_writer(VersionedTable(spark, path, fmt), files, keep_seconds))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def append_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Exactly-once append of a stream into a Parquet table; the sink's log
    lets later streams read only committed files."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def commit_batch_dir(spark: SparkSession, df: DataFrame, table: str, batch_id: int,
                     partition_by: tuple[str, ...] = ("route",), fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as ``table/batch_id=N`` with a single
    rename, skipping a batch already committed, so a retry neither loses nor
    repeats rows."""
    target = f"{table}/batch_id={batch_id}"
    if fs.exists(spark, target):
        drain(df)
        return
    staging = f"{table}/_staging/{uuid.uuid4().hex}"
    parts = [c for c in partition_by if c in df.columns]
    (df.write.partitionBy(*parts) if parts else df.write).format(fmt).save(staging)
    if not fs.rename(spark, staging, target):
        raise RuntimeError(f"could not commit {target}")


def commit_routes(spark: SparkSession, routed: DataFrame, tables: dict[str, str], batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to one table per route, parsing once.

    The batch is written in a single pass partitioned by route.  One rename
    then declares it ready, after which its routes only move into their tables
    as ``batch_id=N``.  A retry moves what is left of a ready batch, so both
    tables always hold the rows, and the prices, of the same attempt.
    """
    ready = f"{next(iter(tables.values()))}/_ready/batch_id={batch_id}"
    if fs.exists(spark, ready):
        drain(routed)
    else:
        staging = f"{next(iter(tables.values()))}/_staging/{uuid.uuid4().hex}"
        routed.where(routed["route"].isin(*tables)).write.partitionBy("route").format(fmt).save(staging)
        if not fs.rename(spark, staging, ready):
            raise RuntimeError(f"could not commit {ready}")
    for route, table in tables.items():
        src = f"{ready}/route={route}"
        if fs.exists(spark, src) and not fs.rename(spark, src, f"{table}/batch_id={batch_id}"):
            raise RuntimeError(f"could not commit batch {batch_id} of {table}")


def write_buckets(result: DataFrame, path: str, checkpoint: str, keys: list[str], bucket: Column,
                  trigger: dict | None = None, keep_seconds: float = 3600.0) -> StreamingQuery:
    """Run a keyed streaming aggregate in update mode into a table of buckets.

    ``bucket`` gives the part of the table that a row belongs to, such as its
    date.  A trigger replaces only the buckets it changed, each by a new version
    that appears by a rename; the others stay.  So neither a trigger nor a
    reader pays for the number of triggers before it, and a retry leaves what
    its first try replaced.  Versions that this run wrote are removed once they
    have been out of date for ``keep_seconds``.
    """
    spark, replaced = result.sparkSession, []
    fs.mkdirs(spark, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = f"{path}/_updates"
        commit_batch_dir(spark, batch.withColumn("bucket", bucket.cast("string")), updates, batch_id, partition_by=("bucket",))
        changed = [name for name in fs.list_dirs(spark, f"{updates}/batch_id={batch_id}") if name.startswith("bucket=")]
        if not changed:
            return
        schema = T.StructType([*result.schema.fields, T.StructField("bucket", T.StringType())])
        new = spark.read.schema(schema).parquet(f"{updates}/batch_id={batch_id}")
        before = {name: _newest(spark, f"{path}/{name}", batch_id) for name in changed}
        stored = [f"{path}/{name}/{version}" for name, version in before.items() if version]
        if stored:
            old = spark.read.schema(schema).option("basePath", path).parquet(*stored)
            new = new.unionByName(old.select(*new.columns).join(new.select("bucket", *keys), ["bucket", *keys], "left_anti"))
        staging = f"{path}/_staging/{uuid.uuid4().hex}"
        new.repartition("bucket").write.partitionBy("bucket").parquet(staging)
        now = time.monotonic()
        for name in changed:
            target = f"{path}/{name}/v{batch_id:010d}"
            if not fs.exists(spark, target) and not fs.rename(spark, f"{staging}/{name}", target):
                raise RuntimeError(f"could not replace {target}")
            replaced.append((now, name, target))
        while replaced and now - replaced[0][0] > keep_seconds:
            _, name, old_version = replaced.pop(0)
            if not old_version.endswith(_newest(spark, f"{path}/{name}")):
                fs.delete(spark, old_version)

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _newest(spark: SparkSession, bucket: str, before: int | None = None) -> str | None:
    """The newest version of a bucket, or the newest of the batches ``before`` one."""
    versions = [v for v in fs.list_dirs(spark, bucket) if before is None or int(v[1:]) < before]
    return max(versions, default=None)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table of buckets."""
    buckets = [f"{path}/{name}" for name in fs.list_dirs(spark, path) if name.startswith("bucket=")]
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{b}/{_newest(spark, b)}" for b in buckets)).select(*schema.fieldNames())
