"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest run of
characters not seen as a phrase before.  Texts that would compress well
together share many phrases, so the overlap of their phrase sets, estimated
from the smallest hashes, tells how alike they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

SIZE = 128  # hashes kept per text; the estimate is off by about 0.04
ROWS = 256  # results that are handed on together


def _phrases(text: str, phrases: dict[str, None]) -> dict[str, None]:
    """Go on from the phrases that the start of the text has given."""
    phrase = ""
    for char in text[sum(map(len, phrases)):]:
        phrase += char
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return phrases


@lru_cache(maxsize=4)
def parse_text(text: str) -> dict[str, None]:
    """Cut a text into phrases, in order."""
    return _phrases(text, {})


def fingerprint_of(phrases: dict[str, None]) -> str:
    """The smallest phrase hashes in ascending order, eight hex digits each.
    Equal texts have equal fingerprints; the empty text has an empty one."""
    hashes = np.fromiter(map(xxh32_intdigest, phrases), np.uint32, len(phrases))
    return np.array(sorted(set(np.sort(hashes)[:8 * SIZE].tolist()))[:SIZE], ">u4").tobytes().hex()


@lru_cache(maxsize=4)
def phrase_fingerprint(text: str) -> str:
    return fingerprint_of(parse_text(text))


def version_fingerprint(text: str, base: str) -> str:
    """The fingerprint of a text.  The phrases of a long start that it shares
    with ``base`` are taken over from there."""
    a, b = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in (base, text))
    n = min(len(a), len(b))
    differs = a[:n] != b[:n]
    shared = int(differs.argmax()) if differs.any() else n
    if 2 * shared < len(text):
        return phrase_fingerprint(text)
    ends = accumulate(map(len, parse_text(base)))
    return fingerprint_of(_phrases(text, dict.fromkeys(p for p, end in zip(parse_text(base), ends) if end <= shared)))


def likeness(a: str, b: str) -> float:
    """The estimated share of common phrases, 0 to 1; two empty ones are alike."""
    if a == b:
        return 1.0
    one, two = ({x[i:i + 8] for i in range(0, len(x), 8)} for x in (a, b))
    smallest = sorted(one | two)[:SIZE]
    return sum(x in one and x in two for x in smallest) / len(smallest)


def _compared(text: str, *others: str) -> list[str | float]:
    """The fingerprint of a text, then the fingerprint and likeness of each other one."""
    own = phrase_fingerprint(text)
    row = [own]
    for other in others:
        found = version_fingerprint(other, text)
        row += [found, likeness(own, found)]
    return row


def compare_versions(texts: DataFrame, base: str, others: list[str]) -> DataFrame:
    """Fingerprint the text column ``base`` and every column of ``others``, and
    compare each of them with the base.

    Adds <column>_fingerprint for all and <column>_likeness for the others,
    and drops the texts.  Null counts as empty; rows and further columns stay.
    """
    names = [f"{base}_fingerprint", *(f"{c}_{what}" for c in others for what in ("fingerprint", "likeness"))]
    kinds = [pa.string(), *[pa.string(), pa.float64()] * len(others)]

    @F.arrow_udf(", ".join(f"`{n}` {'double' if k == pa.float64() else 'string'}" for n, k in zip(names, kinds)))
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for low in range(0, len(columns[0]), ROWS):
                rows = [_compared(*(t.as_py() or "" for t in row)) for row in zip(*(c.slice(low, ROWS) for c in columns))]
                yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    found = texts.withColumn("_found", compare(base, *others))
    return found.select(*(c for c in texts.columns if c not in (base, *others)), "_found.*")
