"""A text quality classifier: boosted trees over statistics of the document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.trees import BoostedTrees, fit_boosted_trees

# Groups of characters whose share of a text is a feature.
SIGNS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",",
         b"!?", b"|", b"#$%&*+~^@", b"(){}[]<>", b"=_/\\", b"\"'`", b":;-", bytes(range(128, 256)))


def document_statistics(text: str | None) -> list[float]:
    """Length, character shares, word shapes and repetition of a text; null
    counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    size = max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines, sentences = raw.split(), raw.split(b"\n"), raw.split(b". ")
    n = max(1, len(words))
    different = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(len(raw)), *(counts[list(group)].sum() / size for group in SIGNS),
        len(raw) / n, different / n, different / n ** 0.8, pairs / n, n / len(lines), n / len(sentences),
        len(set(lines)) / len(lines), len(set(sentences)) / len(sentences),
        max(map(len, words), default=0), sum(map(bytes.isalpha, words)) / n,
    ]


def _matrix(texts: pd.Series) -> np.ndarray:
    width = len(document_statistics(""))
    return np.array([document_statistics(t) for t in texts], float).reshape(len(texts), width)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    max_rows: int) -> DataFrame:
    """Texts and labels (columns text, label) of at most ``max_rows`` labelled
    documents, chosen by a hash of the id; rows without id or label are left out."""
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.dropna().orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", "label")


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", max_rows: int = 30_000) -> BoostedTrees:
    """Train on up to ``max_rows`` labelled documents.  Their statistics are
    computed where the texts are; only the numbers reach the driver."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(_matrix(batch["text"])), "y": batch["label"]})

    sample = labelled_sample(docs, labels, label_col, id_col, text_col, max_rows)
    rows = sample.mapInPandas(measure, "x array<double>, y int").toPandas()
    rows = rows.assign(key=rows["x"].map(tuple)).sort_values(["key", "y"])  # task order must not matter
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(document_statistics("")))
    return fit_boosted_trees(x, rows["y"].to_numpy(float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The probability that a text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_matrix(texts)) if len(texts) else [], dtype=float)

    return score(text)
