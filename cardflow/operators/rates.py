"""Exchange rates: resolution of crawler fetches, the newest stored rate, and
as-of pricing at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.rates import rate_from_html, rate_from_json, resolve_rate
from cardflow.functions.transactions import utc_floor
from cardflow.operators.ordered import with_next

DAY = 86_400
HOUR = 3_600


class EmptyRateTable(RuntimeError):
    """Raised when a job needs a stored rate and the history holds none."""


def latest_rate(rates: DataFrame) -> DataFrame:
    """The newest stored rate: greatest updated_at, ties to the higher rate.

    A top-1 that each partition pre-reduces, so no task sees more than its own
    split.  Raises EmptyRateTable when there is no row.
    """
    top = rates.orderBy(F.col("updated_at").desc(), F.col("rate").desc()).limit(1)
    rows = top.collect()
    if not rows:
        raise EmptyRateTable("the exchange-rate table holds no rate")
    return rates.sparkSession.createDataFrame(rows, rates.schema)


def latest_rate_value(rates: DataFrame) -> float:
    return float(latest_rate(rates).first()["rate"])


def resolve_fetches(fetches: DataFrame) -> DataFrame:
    """fetch_id, fetched_at, api_rate, html_rate, rate and source per fetch."""
    api = rate_from_json(F.col("api_body"))
    html = rate_from_html(F.col("html"))
    staged = fetches.select("fetch_id", "fetched_at", api.alias("api_rate"), html.alias("html_rate"))
    rate, source = resolve_rate(F.col("api_rate"), F.col("html_rate"))
    return staged.select("fetch_id", "fetched_at", "api_rate", "html_rate",
                         rate.alias("rate"), source.alias("source"))


def resolved_rate_rows(resolved: DataFrame) -> DataFrame:
    """Rate-history rows for the fetches that resolved: ('USD', rate, fetched_at)."""
    return resolved.where(F.col("source").isin("api", "html")).select(
        F.lit("USD").alias("currency"), "rate", F.col("fetched_at").alias("updated_at")
    )


def rate_points(rates: DataFrame) -> DataFrame:
    """One rate per stored timestamp, the higher one where rows tie."""
    return rates.groupBy("updated_at").agg(F.max("rate").alias("rate"))


def rate_intervals(rates: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of each stored rate; the
    newest rate has valid_to NULL."""
    points = rate_points(rates)
    nxt = with_next(points, "updated_at", utc_floor(F.col("updated_at"), bucket_seconds),
                    out="valid_to")
    return nxt.select(F.col("updated_at").alias("valid_from"), "valid_to", "rate")


def attach_rate_asof(
    df: DataFrame,
    ts_col: str,
    rates: DataFrame,
    out: str = "rate",
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Add ``out``: the rate of the newest stored row with updated_at not after
    ``ts_col`` (ties to the higher rate); NULL when none precedes it or the
    time is NULL.

    A range join made an equi-join: each closed validity interval is listed
    under every hour bucket it overlaps and rows join on their own hour, then
    the range condition picks the one interval that holds them.  The open
    newest interval is a single row, read once and applied as literals.
    Skewed hours are split by adaptive execution; the rate side grows with
    the time span, not with the number of transactions.
    """
    step = bucket_seconds * 1_000_000
    iv = rate_intervals(rates)
    closed = iv.where(F.col("valid_to").isNotNull()).select(
        F.explode(
            F.sequence(
                F.floor(F.unix_micros("valid_from") / step).cast("long"),
                F.floor((F.unix_micros("valid_to") - 1) / step).cast("long"),
            )
        ).alias("_bk"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col("rate").alias("_iv_rate"),
    )
    # The open interval starts at the newest stored rate (ties to the higher).
    newest = rates.select(
        F.max(F.struct(F.unix_micros("updated_at").alias("from_us"), F.col("rate").alias("rate"))).alias("m")
    ).first()["m"]
    left = df.withColumn("_lbk", F.floor(F.unix_micros(ts_col) / step).cast("long"))
    t = F.col(ts_col)
    joined = left.join(
        closed,
        (F.col("_lbk") == F.col("_bk")) & (t >= F.col("_from")) & (t < F.col("_to")),
        "left",
    )
    after_newest = (
        F.when(F.unix_micros(t) >= F.lit(newest["from_us"]), F.lit(newest["rate"]))
        if newest is not None else F.lit(None).cast("double")
    )
    rate = F.coalesce(F.col("_iv_rate"), after_newest)
    return joined.withColumn(out, rate).drop("_lbk", "_bk", "_from", "_to", "_iv_rate")
