"""Shards of nearly equal size for training jobs that read one shard each."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096  # sorted one per task, so a range holds 1 / 4096 of all bytes or so
SAMPLES = 16 * RANGES  # sampled keys that reach the driver, whatever the table's size


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``rows`` has such a column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _longs(values: list[int]) -> Column:
    return F.expr("array(" + ",".join(f"{v}L" for v in values) + ")")


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of RANGES - 1 sorted splitters are at most ``key``, by halving."""
    listed, steps = _longs(splitters), []
    while not steps or steps[-1] > 1:
        steps.append((steps[-1] if steps else RANGES) // 2)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.element_at(listed, at + step) <= key, at + step).otherwise(at))


def _splitters(keyed: DataFrame, key: str, size: str, id_col: str) -> list[int]:
    """Quantiles of a sample of keys in which large rows are likelier.

    Rows are dealt into SAMPLES random groups, and each group gives one row, with
    a chance in proportion to its size.  Tasks send at most one row a group.
    """
    chance = F.shiftrightunsigned(F.xxhash64(key, id_col, F.lit("chance")), 11) + F.lit(1)
    drawn = keyed.groupBy(F.pmod(F.xxhash64(id_col, key), F.lit(SAMPLES))).agg(
        F.max_by(key, F.log(chance / F.lit(2.0**53 + 1)) / F.greatest(F.col(size), F.lit(1))).alias("key"))
    keys = sorted(r["key"] for r in drawn.select("key").collect())
    return [keys[len(keys) * i // RANGES] for i in range(1, RANGES)] if keys else [0] * (RANGES - 1)


def with_shards(rows: DataFrame, shards: int, size: Column, group: Column, id_col: str = "doc_id") -> DataFrame:
    """Put every row into one of ``shards`` shards whose sizes are nearly equal.

    Adds shard (int, from 0) and slot (long, gapless from 0 within the shard) and
    keeps all other columns; columns of these two names are replaced.  The sizes of
    two shards differ by about one row.  Rows are ordered by a hash of ``group``,
    then of their id: equal groups lie together, and even a group of most rows
    can be cut anywhere.  Sampled splitters cut this order into ranges, the ranges
    are measured, and a range that overfills its shard is divided between shards.

    A size of null counts as 0.  Repeated rows each take a slot of their own.  An
    empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    key, weight, part, rank, start = (free_name(rows, n) for n in ("_key", "_size", "_range", "_rank", "_start"))
    spread = F.xxhash64(F.col(id_col), F.lit("spread")).bitwiseAND(F.lit(0xFFFF))
    keyed = rows.withColumns({key: F.xxhash64(group).bitwiseAND(F.lit(~0xFFFF)).bitwiseOR(spread),
                              weight: F.coalesce(size.cast("long"), F.lit(0))})
    keyed = keyed.withColumn(part, _range_of(F.col(key), _splitters(keyed, key, weight, id_col)))

    measured = {r[0]: (r[1], r[2]) for r in keyed.groupBy(part).agg(F.sum(weight), F.count(F.lit(1))).collect()}
    sizes, counts = zip(*(measured.get(i, (0, 0)) for i in range(RANGES)))
    total = max(sum(sizes), 1)

    def before(totals) -> Column:
        return F.element_at(_longs([0, *accumulate(totals)][:RANGES]), F.col(part) + 1)

    in_order = Window.partitionBy(part).orderBy(key, id_col)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = before(sizes) + F.sum(weight).over(so_far) - F.col(weight) / 2  # of the row, in bytes from the first
    placed = keyed.withColumns({rank: before(counts) + F.row_number().over(in_order) - 1,
                                "shard": F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")})
    firsts = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min(rank).alias(start))
    joined = placed.join(F.broadcast(firsts), F.col("shard") == F.col("_shard"))  # one row a shard
    return joined.select(*(F.col(f"`{c}`") for c in rows.columns), "shard", (F.col(rank) - F.col(start)).alias("slot"))
