"""What replacing a stored table changed, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The rows that differ between two versions of a table with one row per ``keys``.

    Returns the keys (NULL matches NULL), change (insert, update or delete) and,
    for each value, old_<value> and new_<value>.  Both versions meet in one
    aggregation, so no side is sorted or broadcast.
    """
    def side(version: DataFrame, name: str) -> DataFrame:
        return version.select(*keys, F.lit(name).alias("_side"), F.struct(*values).alias("_row"))

    def of(name: str):
        return F.max(F.when(F.col("_side") == name, F.col("_row"))).alias(name)

    both = side(old, "_old").unionByName(side(new, "_new")).groupBy(*keys).agg(of("_old"), of("_new"))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    pairs = [F.col(f"_{version}.{v}").alias(f"{version}_{v}") for v in values for version in ("old", "new")]
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*keys, change.alias("change"), *pairs)


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The new version of a table, from its old one and the changes between them."""
    after = changes.select(*keys, "change", *(F.col(f"new_{v}").alias(v) for v in values))
    kept = old.select(*keys, F.lit(None).cast("string").alias("change"), *values)
    latest = kept.unionByName(after).groupBy(*keys).agg(F.max_by(F.struct("change", *values), F.col("change").isNotNull()).alias("_row"))
    return latest.where("_row.change is null or _row.change <> 'delete'").select(*keys, *(f"_row.{v}" for v in values))
