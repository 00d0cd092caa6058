"""Serving the gold layer: rebuilds from bronze, publishing and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators.changes import row_changes
from cardflow.operators.rates import latest_rate_value
from cardflow.operators.reports import fraud_by_card as fraud_by_card_report
from cardflow.operators.reports import fraud_loss_by
from cardflow.operators.silver import fraud_rows, parse_silver, routed_rows, to_silver, with_route
from cardflow.plans.common import bronze_fraud, feed_silver
from cardflow.schemas import SILVER_SCHEMA
from cardflow.session import run_dir
from cardflow.sources.tables import message_bronze, read_bronze, read_messages, read_rates
from cardflow.sources.versioned import VersionedTable


def replay_bronze(spark: SparkSession, bronze: DataFrame, rates: DataFrame, target: str) -> DataFrame:
    """Rebuild the silver fraud and safe tables and the gold table from a
    whole bronze layer into new paths under ``target``; returns the rebuilt
    gold.  Bronze is parsed once: both routes come from one write
    partitioned by route, ``silver/route=fraud`` and ``silver/route=safe``.
    """
    silver = with_route(routed_rows(to_silver(bronze, latest_rate_value(rates))))
    silver.write.partitionBy("route").parquet(f"{target}/silver")
    # The declared schema also reads a table without any row.
    stored = spark.read.schema(T.StructType([*SILVER_SCHEMA.fields, T.StructField("route", T.StringType())]))
    fraud = stored.parquet(f"{target}/silver").where("route = 'fraud'")
    fraud_by_card_report(fraud).coalesce(1).write.parquet(f"{target}/gold")
    return spark.read.parquet(f"{target}/gold")


def bronze_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver and gold from the stored bronze layer plus the feed's
    bronze rows, into new tables, leaving live tables alone."""
    bronze = read_bronze(spark, root).unionByName(message_bronze(read_messages(spark, root, "msg_id", "body")))
    return replay_bronze(spark, bronze, read_rates(spark, root), run_dir(spark, "bronze_replay"))


def publish_gold(spark: SparkSession, gold: DataFrame, path: str, name: str,
                 keys: tuple[str, ...] = ("Card",)) -> DataFrame:
    """Store ``gold`` as a compact, key-sorted version and point the SQL table
    ``name`` at it.  Republishing writes a new version and swaps the table's
    location, so readers see the old or the new table, never a mix."""
    table = VersionedTable(spark, path)
    location = table.commit(gold, sort_by=list(keys))
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def gold_publish(spark: SparkSession, root: str, name: str = "gold_fraud_by_card") -> DataFrame:
    """Publish the per-card fraud table for SQL readers and dashboards."""
    gold = fraud_by_card_report(bronze_fraud(spark, root))
    return publish_gold(spark, gold, f"{run_dir(spark, 'gold_publish')}/table", name)


def merge_fraud_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per-card totals of ``stored`` and ``batch`` added together, card
    matched null-safely; a NULL amount on one side counts as absent."""
    s, b = stored.alias("s"), batch.alias("b")
    joined = s.join(b, F.col("s.Card").eqNullSafe(F.col("b.Card")), "full")
    amount = F.when(
        F.col("s.total_fraud_amount").isNull() & F.col("b.total_fraud_amount").isNull(), F.lit(None)
    ).otherwise(
        (F.coalesce(F.col("s.total_fraud_amount").try_cast("decimal(28,2)"), F.lit(0))
         + F.coalesce(F.col("b.total_fraud_amount").try_cast("decimal(28,2)"), F.lit(0))).cast("double")
    )
    return joined.select(
        F.coalesce(F.col("s.Card"), F.col("b.Card")).alias("Card"),
        amount.cast("double").alias("total_fraud_amount"),
        (F.coalesce(F.col("s.total_fraud_cases"), F.lit(0))
         + F.coalesce(F.col("b.total_fraud_cases"), F.lit(0))).cast("long").alias("total_fraud_cases"),
    )


def merge_into_gold(table: VersionedTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of per-card totals into the stored gold table; a batch
    id merged before is skipped.  Returns whether the batch was merged."""
    if table.has_tag(batch_id):
        return False
    merged = merge_fraud_totals(table.read(), batch)
    return table.commit(merged, tag=batch_id, files=1) is not None


def gold_merge_by_card(spark: SparkSession, root: str, table_path: str | None = None,
                       batch_id: str = "feed") -> DataFrame:
    """Upsert the feed's per-card fraud totals into a gold table built from
    the stored bronze layer."""
    table = VersionedTable(spark, table_path or f"{run_dir(spark, 'gold_merge')}/table")
    if table.latest_path() is None:
        table.commit(fraud_by_card_report(bronze_fraud(spark, root)), tag="bronze", files=1)
    feed = parse_silver(message_bronze(read_messages(spark, root, "msg_id", "body")))
    merge_into_gold(table, fraud_by_card_report(fraud_rows(feed)), batch_id)
    return table.read()


def gold_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored per-card fraud table of the bronze layer by the feed's and
    list the rows that this changed, for consumers that keep a copy."""
    table = VersionedTable(spark, f"{run_dir(spark, 'gold_versions')}/table")
    keys, names = ["User", "Card"], {"total_fraud_amount": "amount", "total_fraud_cases": "cases"}
    feed = fraud_rows(feed_silver(spark, root, fields=("User", "Card", "is_fraud", "Amount_USD")))
    old, new = (spark.read.parquet(table.commit(fraud_loss_by(rows, keys).withColumnsRenamed(names))) for rows in (bronze_fraud(spark, root), feed))
    return row_changes(old, new, keys, ["amount", "cases"])
