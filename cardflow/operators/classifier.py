"""A fraud classifier over silver fields, built from Spark ML stages so that
the same fitted model scores batch and streaming frames."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMERIC = ["log_amount", "is_refund", "is_online", "is_abroad", "n_errors", "is_night", "amount_missing",
            "hour_sin", "hour_cos", "over_200", "over_500"]


def features(silver: DataFrame) -> DataFrame:
    """Model inputs derived from silver fields only (never the label)."""
    amount = F.col("Amount_USD")
    state = F.coalesce(F.col("merchant_state"), F.lit(""))
    city = F.upper(F.trim(F.coalesce(F.col("merchant_city"), F.lit(""))))
    hour = F.try_element_at(F.split(F.col("Time"), ":"), F.lit(1)).try_cast("int")
    errors = F.filter(F.split(F.coalesce(F.col("Errors?"), F.lit("")), ","), lambda p: F.trim(p) != "")
    return silver.select(
        "*",
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("log_amount"),
        (F.coalesce(amount, F.lit(0.0)) < 0).cast("double").alias("is_refund"),
        amount.isNull().cast("double").alias("amount_missing"),
        (city == "ONLINE").cast("double").alias("is_online"),
        ((state != "") & ~state.rlike("^[A-Z]{2}$")).cast("double").alias("is_abroad"),
        F.size(errors).cast("double").alias("n_errors"),
        F.coalesce((hour < 6) | (hour >= 22), F.lit(False)).cast("double").alias("is_night"),
        F.coalesce(F.sin(hour * (2 * math.pi / 24)), F.lit(0.0)).alias("hour_sin"),
        F.coalesce(F.cos(hour * (2 * math.pi / 24)), F.lit(0.0)).alias("hour_cos"),
        (F.coalesce(amount, F.lit(0.0)) > 200).cast("double").alias("over_200"),
        (F.coalesce(amount, F.lit(0.0)) > 500).cast("double").alias("over_500"),
    )


def fraud_model_pipeline() -> Pipeline:
    """Logistic regression over compact numeric signals.

    Per-category one-hot features (cardholder, merchant category, hour)
    overfit the few fraud labels a month of feed holds, so the model keeps
    to signals that generalise: amount and large-amount flags, refund,
    online, abroad, errors, and the hour of day as a position on a circle.
    """
    assembler = VectorAssembler(inputCols=_NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.05, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, lr])


def labelled(routed: DataFrame) -> DataFrame:
    return routed.withColumn("label", (F.col("is_fraud") == "Yes").cast("int"))


def train(train_rows: DataFrame) -> PipelineModel:
    return fraud_model_pipeline().fit(features(labelled(train_rows)))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with fraud_score, the model's probability of fraud."""
    scored = model.transform(features(rows))
    return scored.withColumn("fraud_score", vector_to_array(F.col("probability"))[1])
