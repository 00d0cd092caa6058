"""Joins for tables in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, per_key: DataFrame, keys: list[str], spread_by: list[str], ways: int = 32,
                how: str = "inner") -> DataFrame:
    """Join (inner, or left) of ``rows`` with a table of one row per key.

    The rows of a key are spread over ``ways`` tasks by the values of
    ``spread_by``, and the key's one row is copied to each of them, so a hot
    key is no single task's work however adaptive execution judges its size.
    The copies are merged, never broadcast: Spark's estimate of their size leaves
    out that there are ``ways`` of each.
    """
    spread = rows.withColumn("_way", F.pmod(F.xxhash64(*spread_by), F.lit(ways)).cast("int"))
    copied = per_key.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return spread.join(copied.hint("merge"), [*keys, "_way"], how).drop("_way")
