"""Fraud-loss reports over the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.operators import reports
from cardflow.operators.silver import fraud_rows
from cardflow.plans.common import bronze_fraud, bronze_priced
from cardflow.plans.sql import money_sum as sql_money_sum
from cardflow.plans.sql import with_silver


def fraud_by_card(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss in USD and fraud cases per card index: the flagship gold table."""
    return reports.fraud_by_card(bronze_fraud(spark, root))


def fraud_by_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss and fraud rows per merchant category code."""
    return reports.fraud_loss_by(bronze_fraud(spark, root), ["MCC"])


def fraud_by_card_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss and fraud rows per card index and merchant category code."""
    return reports.fraud_loss_by(bronze_fraud(spark, root), ["Card", "MCC"])


def fraud_by_user_card(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss and fraud rows per cardholder and card, keeping equal card
    indexes of different users apart."""
    return reports.fraud_loss_by(bronze_fraud(spark, root), ["User", "Card"])


def fraud_by_card_vnd(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss in VND per card at the newest stored rate."""
    fraud = fraud_rows(bronze_priced(spark, root))
    return reports.fraud_loss_by(fraud, ["Card"], count_col="Card", amount="Amount_VND",
                                 amount_out="total_fraud_amount_vnd")


def top_merchants_by_fraud_loss(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest fraud loss in USD."""
    fraud = bronze_fraud(spark, root).where(F.col("merchant_name").isNotNull())
    per = reports.fraud_loss_by(fraud, ["merchant_name"], amount_out="fraud_amount_usd",
                                cases_out="fraud_rows")
    return reports.top_by_amount(per, ["merchant_name"], k, "fraud_amount_usd", ["fraud_rows"])


def top_cards_by_fraud_loss(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` cards (cardholder and card index) with the largest fraud loss."""
    fraud = bronze_fraud(spark, root).where(F.col("User").isNotNull() & F.col("Card").isNotNull())
    per = reports.fraud_loss_by(fraud, ["User", "Card"], amount_out="fraud_amount_usd",
                                cases_out="fraud_rows")
    return reports.top_by_amount(per, ["User", "Card"], k, "fraud_amount_usd", ["fraud_rows"])


def merchant_fraud_rank_by_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Merchants ranked by fraud loss within their merchant category code;
    ties share a rank."""
    fraud = bronze_fraud(spark, root).where(
        F.col("MCC").isNotNull() & F.col("merchant_name").isNotNull()
    )
    per = reports.fraud_loss_by(fraud, ["MCC", "merchant_name"], amount_out="fraud_amount_usd",
                                cases_out="fraud_rows").where(F.col("fraud_amount_usd").isNotNull())
    w = Window.partitionBy("MCC").orderBy(F.col("fraud_amount_usd").desc())
    return per.withColumn("rank_in_mcc", F.rank().over(w).cast("int"))


_LATEST_RATE = "(SELECT rate FROM exchange_rates ORDER BY updated_at DESC, rate DESC LIMIT 1)"

FRAUD_BY_CARD_SQL = with_silver(f"""
SELECT "Card", {sql_money_sum('"Amount_USD"')} AS total_fraud_amount, COUNT("Card") AS total_fraud_cases
FROM silver WHERE is_fraud = 'Yes' GROUP BY "Card"
""")

FRAUD_BY_MCC_SQL = with_silver(f"""
SELECT "MCC", {sql_money_sum('"Amount_USD"')} AS total_fraud_amount, COUNT(*) AS total_fraud_cases
FROM silver WHERE is_fraud = 'Yes' GROUP BY "MCC"
""")

FRAUD_BY_CARD_MCC_SQL = with_silver(f"""
SELECT "Card", "MCC", {sql_money_sum('"Amount_USD"')} AS total_fraud_amount, COUNT(*) AS total_fraud_cases
FROM silver WHERE is_fraud = 'Yes' GROUP BY "Card", "MCC"
""")

FRAUD_BY_USER_CARD_SQL = with_silver(f"""
SELECT "User", "Card", {sql_money_sum('"Amount_USD"')} AS total_fraud_amount, COUNT(*) AS total_fraud_cases
FROM silver WHERE is_fraud = 'Yes' GROUP BY "User", "Card"
""")

FRAUD_BY_CARD_VND_SQL = with_silver(f"""
SELECT "Card", {sql_money_sum('"Amount_USD" * ' + _LATEST_RATE)} AS total_fraud_amount_vnd,
       COUNT("Card") AS total_fraud_cases
FROM silver WHERE is_fraud = 'Yes' GROUP BY "Card"
""")

TOP_MERCHANTS_BY_FRAUD_LOSS_SQL = with_silver(f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_amount_usd DESC, merchant_name) AS INTEGER) AS rank,
       merchant_name, fraud_amount_usd, fraud_rows
FROM (SELECT merchant_name, {sql_money_sum('"Amount_USD"')} AS fraud_amount_usd, COUNT(*) AS fraud_rows
      FROM silver WHERE is_fraud = 'Yes' AND merchant_name IS NOT NULL GROUP BY merchant_name)
WHERE fraud_amount_usd IS NOT NULL
ORDER BY fraud_amount_usd DESC, merchant_name LIMIT 20
""")

TOP_CARDS_BY_FRAUD_LOSS_SQL = with_silver(f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_amount_usd DESC, "User", "Card") AS INTEGER) AS rank,
       "User", "Card", fraud_amount_usd, fraud_rows
FROM (SELECT "User", "Card", {sql_money_sum('"Amount_USD"')} AS fraud_amount_usd, COUNT(*) AS fraud_rows
      FROM silver WHERE is_fraud = 'Yes' AND "User" IS NOT NULL AND "Card" IS NOT NULL
      GROUP BY "User", "Card")
WHERE fraud_amount_usd IS NOT NULL
ORDER BY fraud_amount_usd DESC, "User", "Card" LIMIT 10
""")

MERCHANT_FRAUD_RANK_BY_MCC_SQL = with_silver(f"""
SELECT "MCC", merchant_name, fraud_amount_usd, fraud_rows,
       CAST(rank() OVER (PARTITION BY "MCC" ORDER BY fraud_amount_usd DESC) AS INTEGER) AS rank_in_mcc
FROM (SELECT "MCC", merchant_name, {sql_money_sum('"Amount_USD"')} AS fraud_amount_usd, COUNT(*) AS fraud_rows
      FROM silver WHERE is_fraud = 'Yes' AND "MCC" IS NOT NULL AND merchant_name IS NOT NULL
      GROUP BY "MCC", merchant_name)
WHERE fraud_amount_usd IS NOT NULL
""")
