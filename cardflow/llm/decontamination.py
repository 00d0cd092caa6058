"""Find benchmark passages inside documents by a prefix-filtered join.

Every item is cut into windows of consecutive words.  Containment needs all
words of a window, so its rarest word, by the number of documents that hold
it, is a sufficient prefix: only documents with that word at a position where
the window fits are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import work_root

# Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters.
WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

FOUND = ("n_words long, starts array<int>, ends array<int>, items array<string>")


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def item_windows(items: list[tuple[str, str | None]], window: int) -> dict[tuple, set[str]]:
    """Each window of ``window`` words with the items that hold it; a shorter
    item is one window, an item without words none."""
    out: dict[tuple, set[str]] = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            out[tuple(words[i:i + window])].add(item)
    return out


def _document_counts(docs: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _matcher(windows: dict[tuple, set[str]], rarity: dict[bytes, int]):
    """A column function that adds one block of windows to what was found before."""
    by_prefix: dict[bytes, list] = defaultdict(list)
    for words, names in windows.items():
        at = min(range(len(words)), key=lambda i: (rarity.get(words[i], 0), words[i], i))
        if all(w in rarity for w in words):  # a window with a word no document has cannot occur
            by_prefix[words[at]].append((at, len(words), list(words), sorted(names)))
    prefixes = dict(by_prefix)

    @F.pandas_udf(FOUND)
    def match(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, starts, ends, items in zip(texts, before["starts"], before["ends"], before["items"]):
            words = words_of(text)
            spans, names = list(zip(starts, ends)), set(items)
            if not prefixes.keys().isdisjoint(words):
                for i, word in enumerate(words):
                    for at, size, wanted, owners in prefixes.get(word, ()):
                        start = i - at
                        if start >= 0 and start + size <= len(words) and words[start:start + size] == wanted:
                            spans.append((start, start + size))
                            names.update(owners)
            spans = _merged(spans)
            rows.append((len(words), [s for s, _ in spans], [e for _, e in spans], sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return match


def with_benchmark_hits(docs: DataFrame, items: DataFrame, out: str = "found", window: int = 10,
                        text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """Add struct ``out`` to every document: n_words, the disjoint word spans
    [starts, ends) covered by windows of items, and the sorted item ids.

    Items are taken in blocks of about ``block_bytes`` of text; the windows of
    one block travel to all tasks, and every further block is one more pass
    over the documents, so a benchmark of any size fits.  Null or wordless
    texts have no hits; repeated rows and extra columns stay as they are; an
    item without an id is named "null".
    """
    work_root(docs.sparkSession)
    items = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("null")).alias("item"),
                         F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    nothing: Column = F.struct(
        F.lit(0).cast("long").alias("n_words"), *(F.array().cast("array<int>").alias(c) for c in ("starts", "ends")),
        F.array().cast("array<string>").alias("items"))
    found = docs.withColumn(out, nothing)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = item_windows([(r.item, r.text) for r in part.collect()], window)
        rarity = _document_counts(docs, text_col, frozenset(w for words in windows for w in words))
        found = found.withColumn(out, _matcher(windows, rarity)(F.col(text_col), F.col(out)))
        if block + 1 < blocks:
            found = found.checkpoint()
    return found
