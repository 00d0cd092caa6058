"""Turn a folder of raw documents into encoded training text.

Each stage takes (spark, docs, root), where ``root`` holds the labels and
benchmark tables, and returns a DataFrame that is stored before the next stage
reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import jobs
from cardflow.llm.decontamination import with_benchmark_hits
from cardflow.llm.pseudonyms import pseudonymised
from cardflow.llm.quality import fit_quality, quality_score
from cardflow.llm.simhash import near_duplicates
from cardflow.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= jobs.GOOD_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near copies keep the document with the smallest id.  Rows that share
    an id are one document; rows without an id belong to no group and stay."""
    groups = near_duplicates(docs, shingle=4, max_distance=4)
    kept = groups.where("component_id = doc_id").select(F.col("component_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").union(docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = with_benchmark_hits(docs, spark.read.parquet(f"{root}/benchmark.parquet"), out="_found")
    return found.where(F.size("_found.items") == 0).drop("_found")


def pseudonymise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by linked pseudonyms."""
    return docs.withColumn("text", pseudonymised(F.col("text"), jobs.PSEUDONYM_KEY))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the text and decode it again."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark text", drop_benchmark_text),
    ("personal data", pseudonymise),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``, storing the
    result of each in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
