"""The layer operators one at a time, each over the stored tables: reading
export files, encoding and publishing messages, decoding, parsing, renaming,
routing, pricing and the rate table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.csv import record_json
from cardflow.functions.transactions import parse_amount, parse_transaction
from cardflow.operators.rates import latest_rate_value
from cardflow.operators.silver import fraud_rows, safe_rows, to_silver
from cardflow.plans.export import csv_records, named_cells
from cardflow.plans.sql import with_silver
from cardflow.schemas import RATE_SCHEMA, SILVER_RENAMES, TRANSACTION_FIELDS
from cardflow.session import run_dir
from cardflow.sources.tables import message_bronze, read_bronze, read_csv_lines, read_messages, read_rates

RAW_NAMES = [name for name, _ in TRANSACTION_FIELDS]


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every export-file record as string columns named by the files' headers."""
    return named_cells(csv_records(read_csv_lines(spark, root)))


def json_encode(spark: SparkSession, root: str, spread: int | None = None) -> DataFrame:
    """Each export-file record as one JSON object of strings, as the producer
    sends it: a missing cell is null, cells beyond the header are kept."""
    records = csv_records(read_csv_lines(spark, root), spread)
    return records.select("file_name", "line_no", record_json(F.col("header"), F.col("cells")).alias("body"))


def message_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every export-file record as one message to a message folder;
    returns the folder's messages with their bodies as text."""
    folder = f"{run_dir(spark, 'message_publish')}/messages"
    json_encode(spark, root).select(F.encode("body", "UTF-8").alias("body")).write.parquet(folder)
    return spark.read.parquet(folder).select(F.decode("body", "UTF-8").alias("body"))


def body_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct feed message's body as UTF-8 text, the bronze row."""
    return message_bronze(read_messages(spark, root, "msg_id", "body"))


def transaction_parse(spark: SparkSession, root: str) -> DataFrame:
    """The 15 raw fields of each bronze row, typed and flattened to columns,
    under their raw names; malformed rows give NULL fields."""
    text = read_bronze(spark, root).select(F.inline(F.array(parse_transaction(F.col("transaction_data")))))
    kinds = dict(TRANSACTION_FIELDS)
    return text.select(*[
        (F.col(f"`{n}`") if kinds[n] == "string" else F.col(f"`{n}`").try_cast(kinds[n])).alias(n)
        for n in RAW_NAMES
    ])


def column_rename(spark: SparkSession, root: str) -> DataFrame:
    """The parsed fields under their silver names."""
    return transaction_parse(spark, root).withColumnsRenamed(SILVER_RENAMES)


def amount_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's raw Amount text with the USD value parsed from it."""
    parsed = transaction_parse(spark, root)
    return parsed.select("Amount", parse_amount(F.col("Amount")).alias("Amount_USD"))


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return to_silver(read_bronze(spark, root), latest_rate_value(read_rates(spark, root)))


def currency_convert(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's USD amount, the newest stored rate and the VND amount."""
    rate = latest_rate_value(read_rates(spark, root))
    silver = to_silver(read_bronze(spark, root), rate)
    return silver.select("Amount_USD", F.lit(rate).alias("rate"), "Amount_VND")


def latest_rate_join(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with the newest stored rate attached to every row."""
    rate = latest_rate_value(read_rates(spark, root))
    return to_silver(read_bronze(spark, root), rate).withColumn("rate", F.lit(rate))


def fraud_filter(spark: SparkSession, root: str) -> DataFrame:
    """The silver fraud table's rows: labelled exactly 'Yes'."""
    return fraud_rows(_priced(spark, root))


def safe_filter(spark: SparkSession, root: str) -> DataFrame:
    """The silver safe table's rows: labelled exactly 'No'."""
    return safe_rows(_priced(spark, root))


def rate_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored rate history read with its declared schema."""
    return spark.read.schema(RATE_SCHEMA).parquet(f"{root.rstrip('/')}/exchange_rates.parquet")


_RAW_SELECT = ", ".join(
    f'json_extract_string(obj, \'$."{n}"\') AS "{n}"' if k == "string" else f'"{SILVER_RENAMES.get(n, n)}" AS "{n}"'
    for n, k in TRANSACTION_FIELDS
)
_LATEST = "(SELECT rate FROM exchange_rates ORDER BY updated_at DESC, rate DESC LIMIT 1)"

TRANSACTION_PARSE_SQL = with_silver(f"SELECT {_RAW_SELECT} FROM silver")

AMOUNT_PARSE_SQL = with_silver("""
SELECT json_extract_string(obj, '$."Amount"') AS "Amount", "Amount_USD" FROM silver
""")

CURRENCY_CONVERT_SQL = with_silver(f"""
SELECT "Amount_USD", {_LATEST} AS rate, "Amount_USD" * {_LATEST} AS "Amount_VND" FROM silver
""")

_SILVER_COLS = ('"User", "Card", "Year", "Month", "Day", "Time", use_chip, merchant_name, merchant_city, '
                'merchant_state, "Zip", "MCC", "Errors?", is_fraud, "Amount_USD", '
                f'"Amount_USD" * {_LATEST} AS "Amount_VND"')

FRAUD_FILTER_SQL = with_silver(f"SELECT {_SILVER_COLS} FROM silver WHERE is_fraud = 'Yes'")

SAFE_FILTER_SQL = with_silver(f"SELECT {_SILVER_COLS} FROM silver WHERE is_fraud = 'No'")

LATEST_RATE_JOIN_SQL = with_silver(f"SELECT {_SILVER_COLS}, {_LATEST} AS rate FROM silver")

RATE_TABLE_SCAN_SQL = "SELECT currency, rate, updated_at FROM exchange_rates"
