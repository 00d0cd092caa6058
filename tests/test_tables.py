"""Commit primitives behind the tables: versioned snapshots and per-batch
route folders survive retries without losing or repeating rows."""

from cardflow.session import run_dir
from cardflow.sources import fs
from cardflow.sources.versioned import VersionedTable
from cardflow.streaming.sinks import commit_routes


def test_versioned_table_commits_and_skips_known_tags(spark):
    table = VersionedTable(spark, f"{run_dir(spark, 'versions')}/t")
    assert table.latest_path() is None
    table.commit(spark.range(3), tag="b0")
    table.commit(spark.range(5), tag="b1")
    assert table.commit(spark.range(100), tag="b0") is None
    assert table.read().count() == 5
    assert table.has_tag("b1") and not table.has_tag("b2")


def test_both_routes_come_from_one_attempt(spark):
    base = run_dir(spark, "routes_test")
    tables = {r: f"{base}/{r}" for r in ("fraud", "safe")}
    for table in tables.values():
        fs.mkdirs(spark, table)
    priced = lambda rate: spark.createDataFrame([("fraud", rate), ("safe", rate)], "route string, rate long").coalesce(1)
    commit_routes(spark, priced(1), tables, 0)
    # As if the first attempt had stopped before it moved the safe rows.
    assert fs.rename(spark, f"{tables['safe']}/batch_id=0", f"{tables['fraud']}/_ready/batch_id=0/route=safe")
    commit_routes(spark, priced(2), tables, 0)
    assert [spark.read.parquet(t).collect()[0].rate for t in tables.values()] == [1, 1]


def test_snapshot_writer_removes_its_own_outdated_versions(spark):
    from cardflow.streaming.sinks import snapshot_writer

    table = VersionedTable(spark, f"{run_dir(spark, 'retention')}/t")
    table.commit(spark.range(1), tag="earlier-run")
    write = snapshot_writer(table, keep_seconds=0)
    for batch_id in range(5):
        write(spark.range(batch_id + 1), batch_id)
    tags = [t for _, t, _ in table._versions()]
    assert tags == ["earlier-run", "b3", "b4"]
    assert table.read().count() == 5


def test_bucket_table_replaces_only_changed_buckets(spark):
    from pyspark.sql import functions as F

    from cardflow.streaming.sinks import read_buckets, write_buckets

    base = run_dir(spark, "buckets")
    # Made-up counts per key; the key's tens are its bucket.
    numbers = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k int").coalesce(1).write.mode("append").parquet(f"{base}/in")

    def run():
        counts = spark.readStream.schema("k int").parquet(f"{base}/in").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        write_buckets(counts, f"{base}/table", f"{base}/ck", ["k"], F.floor(F.col("k") / 10)).awaitTermination()
        return sorted(tuple(r) for r in read_buckets(spark, f"{base}/table", counts.schema).collect())

    numbers(1, 2, 11, 11)
    assert run() == [(1, 1), (2, 1), (11, 2)]
    numbers(2, 25)
    assert run() == [(1, 1), (2, 2), (11, 2), (25, 1)]
    assert [len(fs.list_dirs(spark, f"{base}/table/bucket={b}")) for b in (0, 1, 2)] == [2, 1, 1]
    commits = fs.list_files(spark, f"{base}/ck/commits")
    fs.delete(spark, max(c for c in commits if c.rsplit("/", 1)[1].isdigit()))  # the last batch is tried again
    assert run() == [(1, 1), (2, 2), (11, 2), (25, 1)]
