"""Gold reports over silver rows.

Every report is a hash aggregation: partial aggregates form inside each scan
task and only one row per key and task crosses the shuffle, which also
absorbs hot keys such as the one merchant that takes a tenth of all rows.
Money totals use ``money_sum`` so they do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.functions.transactions import ntz_floor_hour
from cardflow.operators.silver import is_fraud_flag


def fraud_loss_by(fraud: DataFrame, keys: list[str], count_col: str | None = None,
                  amount: str = "Amount_USD", amount_out: str = "total_fraud_amount",
                  scale: int = 2, cases_out: str = "total_fraud_cases") -> DataFrame:
    """Fraud amount and cases per ``keys``.

    ``count_col`` counts only rows where that column is non-null (the per-card
    gold table counts `Card`, so its NULL group has 0 cases); by default every
    row counts.
    """
    cases = F.count(count_col) if count_col else F.count(F.lit(1))
    return fraud.groupBy(*keys).agg(
        money_sum(F.col(amount), scale).alias(amount_out), cases.alias(cases_out)
    )


def fraud_by_card(fraud: DataFrame, amount: str = "Amount_USD",
                  amount_out: str = "total_fraud_amount") -> DataFrame:
    """The flagship gold table: fraud loss and cases per card index."""
    return fraud_loss_by(fraud, ["Card"], count_col="Card", amount=amount, amount_out=amount_out)


def fraud_rate_by(routed: DataFrame, keys: list[str], with_amount: bool = False) -> DataFrame:
    """routed_rows, fraud_rows and fraud_rate per ``keys`` (plus the fraud
    rows' USD total when ``with_amount``)."""
    fraud_amount = F.when(F.col("is_fraud") == "Yes", F.col("Amount_USD"))
    aggs = [
        F.count(F.lit(1)).alias("routed_rows"),
        F.sum(is_fraud_flag()).cast("long").alias("fraud_rows"),
    ]
    if with_amount:
        aggs.append(money_sum(fraud_amount).alias("fraud_amount_usd"))
    out = routed.groupBy(*keys).agg(*aggs)
    cols = [*keys, "routed_rows", "fraud_rows"]
    if with_amount:
        cols.append("fraud_amount_usd")
    return out.withColumn("fraud_rate", F.col("fraud_rows") / F.col("routed_rows")).select(
        *cols[: len(keys) + 2], "fraud_rate", *cols[len(keys) + 2:]
    )


def top_by_amount(df: DataFrame, keys: list[str], k: int, amount: str,
                  extra: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``amount``, ties by ``keys`` ascending,
    numbered 1..k in that order.  Each partition keeps its own top k before
    the final merge (TakeOrderedAndProject), so at most k rows per task move.
    """
    ordered = df.where(F.col(amount).isNotNull()).orderBy(
        F.col(amount).desc(), *[F.col(c).asc_nulls_first() for c in keys]
    ).limit(k)
    # The numbering window sees only the k rows kept above.
    w = Window.orderBy(F.col(amount).desc(), *[F.col(c).asc_nulls_first() for c in keys])
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), *keys, amount, *extra)


def hourly_volume(routed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Transactions and USD per clock hour of event_time; rows without a valid
    time are left out and empty hours are absent."""
    timed = routed.where(F.col("event_time").isNotNull())
    return timed.groupBy(
        ntz_floor_hour(F.col("event_time")).alias("hour_start"), *extra_keys
    ).agg(F.count(F.lit(1)).alias("txn_count"), money_sum(F.col("Amount_USD")).alias("total_amount"))
