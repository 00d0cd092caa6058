"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Fingerprints that differ in at most k bits are found without comparing all
pairs.  The 64 bits are cut into k + 1 blocks, and pairs of blocks form
overlapping segments, chosen so that two linked fingerprints always differ by
at most one bit in some segment.  Every segment is indexed once per bit
position with that bit left out, so linked fingerprints meet in an equality
join.  A segment spans two blocks rather than one, which keeps chance meetings
rare when the corpus grows.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardflow.llm.components import connected_components
from cardflow.session import work_root

SEED = 42


def simhash(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority vote of the
    hashes of its word shingles.  No words (or null) give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    rows = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, rows, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.pandas_udf("long")
    def votes(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return votes(text)


def _spread(total: int, blocks: int):
    """All ways to put at most ``total`` errors into ``blocks`` blocks."""
    if blocks == 0:
        yield ()
        return
    for first in range(total + 1):
        for rest in _spread(total - first, blocks - 1):
            yield (first, *rest)


@lru_cache
def segment_blocks(max_distance: int) -> tuple[tuple[int, int], ...]:
    """Pairs out of max_distance + 1 blocks such that any max_distance
    differing bits leave some pair with one differing bit at most."""
    cases = list(_spread(max_distance, max_distance + 1))
    kept = list(combinations(range(max_distance + 1), 2))
    for pair in list(kept):
        fewer = [p for p in kept if p != pair]
        if all(any(case[i] + case[j] <= 1 for i, j in fewer) for case in cases):
            kept = fewer
    return tuple(kept)


def _variants(fp: Column, max_distance: int) -> Column:
    """All segments of a fingerprint with one bit left out, each as one long:
    the number of the variant above the segment's bits."""
    edges = [round(64 * i / (max_distance + 1)) for i in range(max_distance + 2)]
    out = []
    for i, j in segment_blocks(max_distance):
        wide, more = edges[i + 1] - edges[i], edges[j + 1] - edges[j]
        low = F.shiftrightunsigned(fp, edges[i]).bitwiseAND(F.lit((1 << wide) - 1))
        high = F.shiftrightunsigned(fp, edges[j]).bitwiseAND(F.lit((1 << more) - 1))
        segment = low.bitwiseOR(F.shiftleft(high, wide))
        for bit in range(wide + more):
            rest = ((1 << (wide + more)) - 1) ^ (1 << bit)
            out.append(segment.bitwiseAND(F.lit(rest)).bitwiseOR(F.lit(len(out) << 48)))
    return F.array(*out)


def _close(a: str, b: str, max_distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance


def fingerprint_groups(fps: DataFrame, max_distance: int = 4) -> DataFrame:
    """Group distinct fingerprints (column fp) that reach each other through
    links of at most ``max_distance`` differing bits (1 to 6).

    Rows that share a variant are first compared with one hub, the smallest
    fingerprint there, which costs one comparison per row and joins most of a
    large group of near copies.  Only then are rows of different components
    compared, each against the largest component of its variant, so no link
    between components is lost and links inside one are not listed again.

    Returns node (the fingerprint), component; single fingerprints do not appear.
    """
    work_root(fps.sparkSession)
    index = fps.select("fp", F.explode(_variants(F.col("fp"), max_distance)).alias("key"))
    index = index.where("fp is not null").repartition("key")
    shared = index.groupBy("key").agg(F.min("fp").alias("hub"), F.max("fp").alias("_top"))
    shared = shared.where("hub < _top").select("key", "hub")
    meets = index.join(shared, "key").where("fp <> hub").checkpoint()
    stars = meets.where(_close("fp", "hub", max_distance))
    links = stars.select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct().checkpoint()
    groups = connected_components(links)

    rest = meets.join(groups, F.col("fp") == F.col("node"), "left").select(
        "key", "fp", F.coalesce("component", "fp").alias("component"))
    sizes = rest.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("kinds"))
    mixed = rest.join(main.where("kinds > 1"), "key").checkpoint()
    few = mixed.where("component <> main").select(
        "key", F.col("fp").alias("a"), F.col("component").alias("_ca"))
    cross = few.join(mixed, "key").where("component <> _ca and (component = main or a < fp)").where(
        _close("a", "fp", max_distance))
    more = cross.select("a", F.col("fp").alias("b")).distinct()
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The fingerprint and the group of near copies of every document.

    Returns id_col, fp (long) and component_id, the smallest id reachable over
    links of at most ``max_distance`` bits, the document itself included.
    Texts that are null, empty or blank have fingerprint 0 and are linked like
    any other.  Repeated rows stay; other columns are left out.  An empty
    table gives an empty result.
    """
    work_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle).alias("fp"))
    marked = marked.checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("_id").alias("first"))
    groups = fingerprint_groups(distinct.select("fp"), max_distance)
    named = distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(firsts, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("_id").alias(id_col), "fp", "component_id")
