"""Corpus jobs: each reads the tables under ``root`` and applies one operator
to all of them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.chat import rotate_perspectives
from cardflow.llm.decontamination import with_benchmark_hits
from cardflow.llm.passages import repeated_passages
from cardflow.llm.pieces import pieces_and_text, read_model
from cardflow.llm.pseudonyms import pseudonymised
from cardflow.llm.quality import fit_quality, quality_score
from cardflow.llm.records import read_records, write_records
from cardflow.llm.sharding import free_name, with_shards
from cardflow.llm.simhash import near_duplicates
from cardflow.llm.toxicity import fit_toxicity, toxicity_score
from cardflow.llm.whitening import whitened_components
from cardflow.session import run_dir

END_OF_TEXT = 2
PSEUDONYM_KEY = "corpus"  # give a secret of your own to pseudonymised() for data that leaves the house
GOOD_QUALITY = 0.3
TOXIC = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every dialogue once for each participant, with the spans to learn."""
    return rotate_perspectives(_table(spark, root, "conversations"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data under linked pseudonyms."""
    docs = _table(spark, root, "documents")
    return docs.withColumn("text", pseudonymised(F.col("text"), PSEUDONYM_KEY))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-copy group of every document."""
    found = near_duplicates(_table(spark, root, "documents"), shingle=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents into record files and read the files back."""
    folder = run_dir(spark, "records")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        write_records(_table(spark, root, "documents"), folder, file.read(), END_OF_TEXT)
    return read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    found = with_benchmark_hits(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    hit = F.aggregate(F.zip_with("found.starts", "found.ends", lambda s, e: e - s), F.lit(0), lambda a, b: a + b).cast("long")
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.size("found.items") > 0).alias("contaminated"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document holds as well."""
    return repeated_passages(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document and the text they decode to."""
    return encode_documents(_table(spark, root, "documents").select("doc_id", "text"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Add piece_ids and decoded to documents, in place of their text and of any
    columns of these names."""
    model = read_model(docs.sparkSession, tokenizer_file("piece_bpe_32k.model"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "piece_ids", "decoded")]
    encoded = free_name(docs, "encoded")
    return docs.select(*kept, pieces_and_text(F.col("text"), model).alias(encoded)).select("*", f"{encoded}.*").drop(encoded)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs = _table(spark, root, "documents")
    model = fit_quality(docs, _table(spark, root, "labels").where(~_held_out(5, 0)))
    scored = docs.select("doc_id", _held_out(5, 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document; a third of the labels is held out."""
    docs = _table(spark, root, "documents")
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~_held_out(3, 1)))
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its table's four leading whitened components."""
    return whitened_components(_table(spark, root, "embeddings"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its slot there, for 40 shards of nearly
    equal size; 16 bytes a document are counted for its frame."""
    docs = _table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    placed = with_shards(sizes, 40, F.col("size"), F.col("group"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
