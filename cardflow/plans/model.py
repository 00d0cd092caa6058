"""Training and batch scoring of the fraud classifier on the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import classifier
from cardflow.operators.silver import routed_rows
from cardflow.plans.common import feed_silver
from cardflow.session import run_dir

# Feed messages enqueued before this instant train the model; later ones are scored.
SCORING_START = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)


# Silver fields the classifier reads (features and label).
MODEL_FIELDS = ("Amount_USD", "merchant_city", "merchant_state", "Time", "Errors?", "is_fraud")


def scoring_start_col() -> F.Column:
    return F.timestamp_micros(F.lit(int(SCORING_START.timestamp() * 1_000_000)))


def routed_feed(spark: SparkSession, root: str) -> DataFrame:
    return routed_rows(feed_silver(spark, root, keep=("msg_id", "enqueued_at"), fields=MODEL_FIELDS))


def train_fraud_model(spark: SparkSession, root: str, model_path: str) -> PipelineModel:
    """Fit on routed feed messages before the scoring start and store the model."""
    rows = routed_feed(spark, root).where(F.col("enqueued_at") < scoring_start_col())
    model = classifier.train(rows)
    model.write().overwrite().save(model_path)
    return model


def fraud_classifier_train(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train the classifier, store it, and score the later routed messages."""
    path = model_path or f"{run_dir(spark, 'fraud_model')}/model"
    train_fraud_model(spark, root, path)
    model = PipelineModel.load(path)
    later = routed_feed(spark, root).where(F.col("enqueued_at") >= scoring_start_col())
    scored = classifier.score(model, classifier.labelled(later))
    return scored.select("msg_id", "label", "fraud_score")
