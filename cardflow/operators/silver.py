"""Bronze to silver: parse, type, price and route transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.transactions import (
    FRAUD_LABEL,
    raw_field,
    SAFE_LABEL,
    event_time,
    event_time_utc,
    is_json_object,
    parse_transaction,
    route_of,
    typed_fields,
)
from cardflow.schemas import SILVER_COLUMNS, TRANSACTION_FIELDS


def parse_silver(
    df: DataFrame,
    text_col: str = "transaction_data",
    keep: tuple[str, ...] = (),
    with_object_flag: bool = False,
) -> DataFrame:
    """Typed silver fields (Amount_USD, no VND yet) of each raw text row.

    The JSON text is parsed once and expanded by a generator.  Filters on the
    parsed fields (such as the label routes) then stay above the parse; were
    the struct a plain projection, Catalyst would push each filter below it
    as a second, pruned parse of every row.  Columns in ``keep`` pass through.
    """
    text = F.col(text_col)
    passthrough = [F.col(k) for k in keep] + ([text] if with_object_flag and text_col not in keep else [])
    staged = df.select(*passthrough, F.inline(F.array(parse_transaction(text))))
    cols = [F.col(k) for k in keep]
    if with_object_flag:
        # Any parsed field means the text was an object; only rows with no
        # field at all need the second look at the text.
        any_field = F.coalesce(*[raw_field(name) for name, _ in TRANSACTION_FIELDS]).isNotNull()
        flag = F.when(any_field, F.lit(True)).otherwise(is_json_object(text)).alias("is_object")
        cols += ([] if text_col in keep else [F.col(text_col)]) + [flag]
    return staged.select(*cols, *typed_fields())


def price_vnd(df: DataFrame, rate: float | Column) -> DataFrame:
    """Add Amount_VND = Amount_USD x rate, unrounded; NULL propagates."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return df.withColumn("Amount_VND", F.col("Amount_USD") * r)


def to_silver(df: DataFrame, rate: float | Column, text_col: str = "transaction_data",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """The 16 silver columns (plus ``keep``) of each raw row, routed or not."""
    parsed = price_vnd(parse_silver(df, text_col, keep), rate)
    return parsed.select(*keep, *SILVER_COLUMNS)


def fraud_rows(silver: DataFrame) -> DataFrame:
    """Rows labelled exactly 'Yes'."""
    return silver.where(F.col("is_fraud") == FRAUD_LABEL)


def safe_rows(silver: DataFrame) -> DataFrame:
    """Rows labelled exactly 'No'; not the complement of fraud_rows."""
    return silver.where(F.col("is_fraud") == SAFE_LABEL)


def routed_rows(silver: DataFrame) -> DataFrame:
    """Rows that reach either silver table."""
    return silver.where(F.col("is_fraud").isin(FRAUD_LABEL, SAFE_LABEL))


def with_route(silver: DataFrame) -> DataFrame:
    return silver.withColumn("route", route_of(F.col("is_fraud")))


def with_event_time(silver: DataFrame, name: str = "event_time") -> DataFrame:
    return silver.withColumn(
        name, event_time(F.col("Year"), F.col("Month"), F.col("Day"), F.col("Time"))
    )


def is_fraud_flag(col: str = "is_fraud") -> Column:
    """1 for a fraud row, else 0, for counting fraud within a group."""
    return F.when(F.col(col) == FRAUD_LABEL, 1).otherwise(0)


def with_times(df: DataFrame) -> DataFrame:
    """Add event_time (no zone) and event_ts (the same wall clock read as UTC)."""
    parts = (F.col("Year"), F.col("Month"), F.col("Day"), F.col("Time"))
    return df.withColumn("event_time", event_time(*parts)).withColumn("event_ts", event_time_utc(*parts))
