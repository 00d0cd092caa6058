"""Even shards, on made-up rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardflow.llm.sharding import with_shards


def shards_of(rows, shards):
    found = defaultdict(list)
    for r in with_shards(rows, shards, F.octet_length("text") + 16, F.coalesce("text", F.lit(""))).collect():
        found[r.shard].append(r)
    for members in found.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    return found


def test_sizes_are_nearly_equal_with_a_group_of_most_rows(spark):
    text = F.when(F.col("id") % 5 < 3, "the same text").otherwise(F.repeat(F.lit("ab"), (F.hash("id") % 400 + 400).cast("int")))
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = shards_of(rows, 7)
    sizes = [sum(len(r.text) + 16 for r in found[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 1616
    assert sum(len(m) for m in found.values()) == 30_000
    homes = defaultdict(set)
    for shard, members in found.items():
        for r in members:
            homes[r.text].add(shard)
    assert sum(len(s) > 1 for s in homes.values()) <= 7  # equal texts part only where a shard ends


def test_odd_rows(spark):
    schema = "doc_id long, text string, shard string, _key int, _SIZE int"
    odd = [(1, None, "a", 1, 2), (1, None, "a", 1, 2), (None, "", "b", None, None), (None, None, None, None, None), (2, "x" * 100_000, "c", 3, 4), (3, "é", "d", 5, 6)]
    rows = spark.createDataFrame(odd, schema)
    got = with_shards(rows, 3, F.octet_length("text"), F.col("text"))
    assert got.columns == ["doc_id", "text", "_key", "_SIZE", "shard", "slot"]
    assert sorted(map(repr, (tuple(r)[:2] for r in got.collect()))) == sorted(repr(r[:2]) for r in odd)
    assert {len(m) for m in shards_of(rows, 1).values()} == {6}
    assert with_shards(rows.where("false"), 3, F.lit(1), F.col("text")).count() == 0


@pytest.mark.parametrize("shards", [1, 4])
def test_the_same_rows_in_other_partitions_get_the_same_shards(spark, shards):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    one, two = (sorted(with_shards(r, shards, F.length("text"), F.col("text")).collect()) for r in (rows, rows.repartition(5)))
    assert one == two
