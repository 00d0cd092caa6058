"""Scoring arriving feed messages with a stored fraud model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators import classifier
from cardflow.streaming.reports import routed_stream
from cardflow.streaming.sinks import append_parquet


def start_fraud_scoring(landed: DataFrame, model_path: str, table: str, checkpoint: str,
                        since: Column | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Score each routed message of a landed table with the model stored at
    ``model_path`` and append msg_id, label and fraud_score to ``table``.

    The file sink's log and the checkpoint make a restart resume where it
    stopped: no message is scored twice or skipped.  ``since`` keeps only
    messages enqueued at or after that time.
    """
    model = PipelineModel.load(model_path)
    routed = routed_stream(landed)
    if since is not None:
        routed = routed.where(F.col("enqueued_at") >= since)
    scores = classifier.score(model, classifier.labelled(routed)).select("msg_id", "label", "fraud_score")
    return append_parquet(scores, table, checkpoint, trigger)
