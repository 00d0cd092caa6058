"""Feed-quality and layer-consistency reports over the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.functions.transactions import event_time, is_json_object, parse_transaction, raw_field, typed_fields
from cardflow.plans.common import bronze_silver
from cardflow.plans.sql import money_sum as sql_money_sum
from cardflow.plans.sql import with_silver
from cardflow.operators.rates import latest_rate_value
from cardflow.operators.silver import price_vnd, to_silver, with_route
from cardflow.schemas import SILVER_COLUMNS, TRANSACTION_FIELDS
from cardflow.session import run_dir
from cardflow.sources.tables import read_bronze, read_rates
from cardflow.sources.versioned import VersionedTable
from cardflow.streaming.medallion import MedallionPaths
from cardflow.streaming.sinks import commit_routes

_SILVER_FIELDS = ["User", "Card", "Year", "Month", "Day", "Time", "use_chip", "merchant_name",
                  "merchant_city", "merchant_state", "Zip", "MCC", "Errors?", "is_fraud", "Amount_USD"]


def _outcome() -> F.Column:
    label = F.col("is_fraud")
    return F.when(label == "Yes", "fraud").when(label == "No", "safe").otherwise("unrouted")


def silver_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze row in its 16 silver columns, priced at the newest stored
    rate, routed or not: the parse all reports share."""
    return to_silver(read_bronze(spark, root), latest_rate_value(read_rates(spark, root)))


def transaction_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (Year, Month, Day, Time) with its bronze row count and the
    event time built from it."""
    silver = bronze_silver(spark, root)
    keys = ["Year", "Month", "Day", "Time"]
    counts = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(*keys, event_time(*[F.col(k) for k in keys]).alias("event_time"), "rows")


def label_values_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw fraud-label value in bronze with its row count and route."""
    silver = bronze_silver(spark, root)
    counts = silver.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))
    route = F.when(F.col("is_fraud") == "Yes", "fraud").when(F.col("is_fraud") == "No", "safe").otherwise("none")
    return counts.withColumn("route", route)


def parse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per silver field: bronze rows that give NULL after parsing, all rows,
    and rows that are not a JSON object.  One pass, one row per field."""
    silver = bronze_silver(spark, root, with_object_flag=True)
    aggs = [F.count_if(F.col(f).isNull()).alias(f"n{i}") for i, f in enumerate(_SILVER_FIELDS)]
    totals = silver.agg(
        *aggs,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("is_object")).alias("not_object_rows"),
    )
    stack_args = ", ".join(f"'{f.replace(chr(39), chr(39) * 2)}', n{i}" for i, f in enumerate(_SILVER_FIELDS))
    return totals.selectExpr(
        f"stack({len(_SILVER_FIELDS)}, {stack_args}) as (field, null_rows)",
        "total_rows",
        "not_object_rows",
    )


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows and USD split into fraud, safe and unrouted, always three
    rows, to prove nothing is lost between layers."""
    silver = bronze_silver(spark, root)
    per = silver.groupBy(_outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), money_sum(F.col("Amount_USD")).alias("amount_usd")
    )
    outcomes = spark.createDataFrame([("fraud",), ("safe",), ("unrouted",)], "outcome STRING")
    joined = outcomes.join(F.broadcast(per), "outcome", "left")
    return joined.select("outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "amount_usd")


def quarantine_rows(silver_with_text: DataFrame) -> DataFrame:
    """Rows that reach neither silver table, with the reason."""
    bad = silver_with_text.where(~F.coalesce(F.col("is_fraud").isin("Yes", "No"), F.lit(False)))
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("is_fraud").isNull(), "no_label")
        .otherwise("bad_label")
    )
    return bad.select("transaction_data", reason.alias("reason"))


def unrouted_quarantine(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append unrouted bronze rows with a reason to a quarantine table."""
    path = table or f"{run_dir(spark, 'quarantine')}/table"
    quarantine_rows(bronze_silver(spark, root, with_object_flag=True)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def repaired_fields(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows with their silver fields and route after a lenient reading.

    A key may be spelled in another letter case (an exact one comes first, then the
    first in the text), and the label may have other case and white space around
    it.  Rows that still have no valid label get a NULL route.
    """
    text = F.col("transaction_data")
    staged = quarantined.select("*", F.map_entries(F.from_json(text, "map<string,string>")).alias("_entries"),
                                is_json_object(text).alias("_object"), F.inline(F.array(parse_transaction(text))))

    def lenient(name: str) -> F.Column:
        alike = F.filter("_entries", lambda e: F.lower(e["key"]) == name.lower())
        exact = F.exists("_entries", lambda e: e["key"] == name)
        return F.when(exact, raw_field(name)).otherwise(F.get(alike, F.lit(0))["value"]).alias(name)

    read = staged.select(*quarantined.columns, "_object", *(lenient(name) for name, _ in TRANSACTION_FIELDS))
    label = F.lower(F.regexp_replace(raw_field("Is Fraud?"), r"^\s+|\s+$", ""))
    mended = F.when(F.col("_object"), F.when(label == "yes", "Yes").when(label == "no", "No"))
    typed = read.withColumn("Is Fraud?", mended).select(*quarantined.columns, *typed_fields())
    return with_route(typed)


def reprocess_quarantine(quarantine: VersionedTable, paths: MedallionPaths, rate: float) -> DataFrame:
    """Append the rows of a quarantine table that can be repaired to the silver
    tables, priced at ``rate``, and take them out of the quarantine.

    The append is tied to the quarantine's version, so a run that is repeated, or
    that stopped half-way, repairs nothing twice.  Returns the repaired rows.
    """
    spark, version = quarantine.spark, quarantine.latest_path()
    before = spark.read.parquet(version)
    read = repaired_fields(before)
    repaired = price_vnd(read.where("route is not null"), rate)
    number = int(version.rsplit("/v", 1)[1].split("-")[0])
    tables = {route: paths.table(f"silver_{route}") for route in ("fraud", "safe")}
    commit_routes(spark, repaired.select(*SILVER_COLUMNS, "route"), tables, -number, paths.fmt)  # batches of streams count up from 0
    quarantine.commit(read.where("route is null").select(*before.columns), tag=f"after{number}")
    return repaired


def quarantine_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Repair quarantined bronze rows whose keys or label are merely spelled
    differently and route them into the silver tables."""
    base = run_dir(spark, "quarantine_reprocess")
    quarantine = VersionedTable(spark, f"{base}/quarantine")
    quarantine.commit(quarantine_rows(bronze_silver(spark, root, with_object_flag=True)))
    repaired = reprocess_quarantine(quarantine, MedallionPaths(base), latest_rate_value(read_rates(spark, root)))
    return repaired.select("transaction_data", "route", "User", "Card", "Amount_USD")


TRANSACTION_EVENT_TIME_SQL = with_silver("""
SELECT "Year", "Month", "Day", "Time", event_time, COUNT(*) AS rows
FROM silver GROUP BY "Year", "Month", "Day", "Time", event_time
""")

LABEL_VALUES_AUDIT_SQL = with_silver("""
SELECT is_fraud, COUNT(*) AS rows,
       CASE WHEN is_fraud = 'Yes' THEN 'fraud' WHEN is_fraud = 'No' THEN 'safe' ELSE 'none' END AS route
FROM silver GROUP BY is_fraud
""")

PARSE_QUALITY_REPORT_SQL = with_silver(
    "SELECT field, null_rows, total_rows, not_object_rows FROM (SELECT "
    + ", ".join(f'COUNT(*) FILTER (WHERE "{f}" IS NULL) AS "n{i}"' for i, f in enumerate(_SILVER_FIELDS))
    + ", COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE NOT is_object) AS not_object_rows FROM silver) "
    + "CROSS JOIN LATERAL (VALUES "
    + ", ".join(f"""('{f}', "n{i}")""" for i, f in enumerate(_SILVER_FIELDS))
    + ") AS v(field, null_rows)"
)

LAYER_RECONCILIATION_SQL = with_silver(f"""
SELECT o.outcome, coalesce(s.rows, 0) AS rows, s.amount_usd
FROM (VALUES ('fraud'), ('safe'), ('unrouted')) AS o(outcome)
LEFT JOIN (SELECT CASE WHEN is_fraud = 'Yes' THEN 'fraud' WHEN is_fraud = 'No' THEN 'safe' ELSE 'unrouted' END AS outcome,
                  COUNT(*) AS rows, {sql_money_sum('"Amount_USD"')} AS amount_usd
           FROM silver GROUP BY 1) s USING (outcome)
""")

UNROUTED_QUARANTINE_SQL = with_silver("""
SELECT t AS transaction_data,
       CASE WHEN NOT is_object THEN 'not_json' WHEN is_fraud IS NULL THEN 'no_label' ELSE 'bad_label' END AS reason
FROM (SELECT parsed.t, parsed.is_object,
             json_extract_string(parsed.obj, '$."Is Fraud?"') AS is_fraud FROM parsed)
WHERE is_fraud IS NULL OR is_fraud NOT IN ('Yes', 'No')
""")

SILVER_PROJECTION_SQL = with_silver("""
SELECT "User", "Card", "Year", "Month", "Day", "Time", use_chip, merchant_name, merchant_city, merchant_state,
       "Zip", "MCC", "Errors?", is_fraud, "Amount_USD",
       "Amount_USD" * (SELECT rate FROM exchange_rates ORDER BY updated_at DESC, rate DESC LIMIT 1) AS "Amount_VND"
FROM silver
""")
