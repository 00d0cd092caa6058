"""Passages that repeat, exactly or with small changes, across documents.

Selected runs of five words (seeds) are joined by equality.  Each document is
matched with the first document that holds a seed, not with all others, so the
links grow with the text and not with the square of a passage's holders.

The first holder of a seed may hold only a part of the passage.  Where seeds
are shared, longer keys are therefore joined in the same way: every window as
long as the shortest passage, which finds all exact repeats, and pairs of seeds
that lie apart, which hold when words between them differ.  Matches of one pair
of documents are chained in the order both texts agree on, and the chained
stretches are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import run_dir

SEED_WORDS = 5
SAMPLE = 2  # one seed in so many is selected, by its own words alone
REPEAT = 16  # words within which the same seed again continues a run of repeated words
STEP = 12  # words between the matches that stand for a longer run of them
TOGETHER = 300_000  # characters of text whose seeds are taken in one go
GAP = 0.1  # cost of each word that a chain skips in either text
EDIT = 4  # words that must agree for each edit when a passage grows past its chain

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

SPANS = "array<struct<start:int,end:int,source_start:int,source_end:int>>"


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit hash of every word, ASCII case ignored."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def numbered(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys (hashes at ascending positions) that also tell how often the same
    words came just before.  Within a run of repeated words they then match the
    run of another text step by step, not all its one first place."""
    order = np.argsort(keys, kind="stable")
    again = (np.diff(keys[order]) == 0) & (np.diff(at[order]) <= REPEAT)
    if not again.any():
        return keys
    places = np.arange(len(keys))
    count = places - np.maximum.accumulate(np.where(np.concatenate([[False], again]), 0, places))
    out = keys.copy()
    out[order] ^= (count.astype(np.uint64) * np.uint64(BASE)).view(np.int64)
    return out


def laid_out(texts: Iterable[str | None], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Many texts as one line of word codes, with ``gap`` empty places after each:
    the codes, where each text starts, and how many of its words are left at each place."""
    codes = [word_codes(text) for text in texts]
    sizes = np.array([len(c) for c in codes])
    starts = np.cumsum(sizes + gap) - sizes - gap
    line = np.zeros(int((sizes + gap).sum()), np.uint32)
    for start, some in zip(starts.tolist(), codes):
        line[start:start + len(some)] = some
    return line, starts, np.repeat(starts + sizes, sizes + gap) - np.arange(len(line))


def select_seeds(codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the selected seeds.  Their neighbours have no say,
    so edits around a seed do not hide it.  Seeds that repeat a word are all
    selected, as a text of few words may have no others."""
    n = max(0, len(codes) - SEED_WORDS + 1)
    hashes, repeats = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(SEED_WORDS):
        hashes = (hashes ^ codes[k:n + k]) * np.uint64(BASE)
        hashes ^= hashes >> np.uint64(29)
        for j in range(k):
            repeats |= codes[k:n + k] == codes[j:n + j]
    at = np.flatnonzero((repeats | (hashes % np.uint64(SAMPLE) == 0)) & (left[:n] >= SEED_WORDS))
    return at, numbered(hashes[at].view(np.int64), at)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, from differences of running sums."""
    if len(codes) < size:
        return np.empty(0, np.int64)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(BASE)
    mixed ^= mixed >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * np.cumprod(np.full(len(codes), BASE, np.uint64)))])
    scale = np.cumprod(np.full(len(codes) - size + 1, pow(BASE, -1, 1 << 64), np.uint64))
    return ((sums[size:] - sums[:-size]) * scale).view(np.int64)


def passage_keys(codes: np.ndarray, left: np.ndarray, shared: np.ndarray, sources: np.ndarray, places: np.ndarray,
                 least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys as wide as a passage: hashes, positions and the distance to the last
    seed of each.

    ``shared`` are the positions of seeds that other documents hold too, with the
    first holder of each and its place there.  A window with any other selected seed
    stands nowhere else.  Seeds first held by one document, about as far apart
    there, already chain with it; keys are made only where that changes.
    """
    at, hashes = select_seeds(codes, left)
    held, slack = np.isin(at, shared), least_words // 5
    ends = np.flatnonzero(left == 0)  # each end of a text parts the seeds before it from those after
    sources, shifts = np.concatenate([sources, np.zeros_like(ends)]), np.concatenate([places - shared, np.full_like(ends, 1 << 40)])
    shared, once = np.unique(np.concatenate([shared, ends]), return_index=True)
    sources, shifts = sources[once], shifts[once]

    def apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (sources[one] != sources[other]) | (np.abs(shifts[one] - shifts[other]) > slack)

    seeds = np.arange(len(shared))
    lines = np.concatenate([[-1, 0], np.cumsum(apart(seeds[:-1], seeds[1:])), [-2]])  # no seed lies before the first or after the last
    windows, last = window_hashes(codes, least_words), least_words - SEED_WORDS
    alone = np.zeros(len(codes) + 1, np.int64)
    alone[at[~held] + 1] = 1
    alone = np.cumsum(alone)
    starts = np.flatnonzero((alone[last + 1:last + 1 + len(windows)] == alone[:len(windows)]) & (left[:len(windows)] >= least_words))
    before, after = np.searchsorted(shared, starts, "right"), np.searchsorted(shared, starts + last) + 1
    starts = starts[lines[before] != lines[after]]
    keys, found_at, reaches = [numbered(windows[starts], starts)], [starts], [np.full(len(starts), last)]
    at, hashes = at[held], hashes[held].view(np.uint64)
    none = np.uint64(2**64 - 1)
    line = np.full(len(codes) + least_words, none)
    line[at] = hashes
    for low, high in ((SEED_WORDS, least_words // 2), (least_words // 2, last + 1)):
        if high <= low or not len(at):
            continue
        ahead = line[at[:, None] + np.arange(low, high)]
        reach = ahead.argmin(axis=1)
        other = ahead[np.arange(len(at)), reach]
        found = np.flatnonzero(other != none)
        found = found[apart(np.searchsorted(shared, at[found]), np.searchsorted(shared, at[found] + reach[found] + low))]
        keys.append(((hashes * np.uint64(BASE) ^ other) * np.uint64(BASE))[found].view(np.int64))
        found_at.append(at[found])
        reaches.append(reach[found] + low)
    return np.concatenate(keys), np.concatenate(found_at), np.concatenate(reaches)


def thinned(matches: np.ndarray) -> list[tuple[int, int]]:
    """Matches (position, source position) without most of those inside a run of
    neighbours; its ends and one in STEP stay, which chain to the same stretch."""
    shift = matches[:, 0] - matches[:, 1]
    matches = matches[np.lexsort((matches[:, 0], shift))]
    breaks = (np.diff(matches[:, 0]) != 1) | (np.diff(matches[:, 1]) != 1)
    edge = np.concatenate([[True], breaks]) | np.concatenate([breaks, [True]])
    return list(map(tuple, matches[edge | (matches[:, 0] % STEP == 0)].tolist()))


class PrefixMaximum:
    """A Fenwick tree: the largest value, with its owner, at places below a limit."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def raise_to(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def below(self, place: int) -> tuple[float, int]:
        found = self.best[0]
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain_matches(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Chain matches (position, source position) that ascend in both texts.

    A match adds the words of a seed, every skipped word costs GAP, and a chain
    ends where going on would cost more than starting anew.  Each match serves
    one chain, the best first.  Returns start, end, source_start, source_end.
    """
    matches = sorted(set(matches))
    places = {s: i for i, s in enumerate(sorted({s for _, s in matches}))}
    tree, score, before = PrefixMaximum(len(places)), [0.0] * len(matches), [-1] * len(matches)
    first = 0
    for i, (p, s) in enumerate(matches):
        while matches[first][0] < p:  # a chain needs both positions to grow
            q, t = matches[first]
            tree.raise_to(places[t], (score[first] + GAP * (q + t), first))
            first += 1
        reach, j = tree.below(places[s])
        gain = reach - GAP * (p + s)
        score[i], before[i] = (SEED_WORDS + gain, j) if gain > 0 else (float(SEED_WORDS), -1)
    used, out = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=lambda i: (-score[i], i)):
        if used[i]:
            continue
        j = i
        while not used[j]:
            used[j], last = True, j
            if before[j] < 0:
                break
            j = before[j]
        out.append((matches[last][0], matches[i][0] + SEED_WORDS, matches[last][1], matches[i][1] + SEED_WORDS))
    return out


def edits_along(a: np.ndarray, b: np.ndarray, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """For each number of first words of ``a`` the fewest edits to any start of
    ``b``, and the length of that start; up to where more than ``spare`` edits
    in excess of the best place are lost."""
    both = min(len(a), len(b))
    differ = a[:both] != b[:both]
    same = int(differ.argmax()) if differ.any() else both  # a common start costs no edits
    edits, used, best = [0] * (same + 1), list(range(same + 1)), same
    a, b = a[same:], b[same:]
    row = line = np.arange(len(b) + 1)
    for i, word in enumerate(a, 1):
        new = row + 1
        np.minimum(new[1:], row[:-1] + (b != word), out=new[1:])
        row = np.minimum.accumulate(new - line) + line
        least = int(row.argmin())
        used.append(same + least)
        edits.append(int(row[least]))
        score = same + i - EDIT * edits[-1]
        best = max(best, score)
        if score < best - EDIT * (spare + 1):
            break
    return np.array(edits), np.array(used)


def may_be_alike(a: np.ndarray, b: np.ndarray, least_words: int, similarity: float) -> bool:
    """Whether two texts share as many pairs of neighbouring words as passages of
    ``least_words`` and ``similarity`` in them must: an edit breaks two pairs."""
    pairs = [x[:-1].astype(np.uint64) << np.uint64(32) | x[1:] for x in (a, b)]
    held = set(pairs[1].tolist())
    return sum(pair in held for pair in pairs[0].tolist()) >= least_words * (2 * similarity - 1) - 1 - 1e-9


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """The number of word edits between two texts.

    One column of the usual table is held as two long integers, whose bits say
    where it rises and where it falls (Myers 1999).
    """
    for _ in range(2):  # a common start, then a common end, costs no edits
        both = min(len(a), len(b))
        differ = a[:both] != b[:both]
        same = int(differ.argmax()) if differ.any() else both
        a, b = a[same:][::-1], b[same:][::-1]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, top, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    rises, falls = every, 0
    for word in b.tolist():
        equal = places.get(word, 0)
        down = equal | falls
        across = (((equal & rises) + rises) ^ rises) | equal
        up, less = falls | ~(across | rises) & every, rises & across
        distance += bool(up & top) - bool(less & top)
        up, less = up << 1 | 1, less << 1
        rises, falls = (less | ~(down | up)) & every, up & down & every
    return distance


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                      similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that another document holds
    with a similarity (one minus edits per word) of ``similarity`` or more.

    Returns id_col, start, end, source_id, source_start, source_end (word
    positions) and similarity, one row per passage and first document that
    holds it.  That document appears as source_id only.  Null, empty and short
    texts have no passages; rows that repeat an id are read as one document's.
    """
    folder = run_dir(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    gap = max(least_words, REPEAT)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // TOGETHER):
                yield part

    def rows(ids: pd.Series, starts: np.ndarray, keys: np.ndarray, at: np.ndarray, reach: np.ndarray) -> pd.DataFrame:
        text = np.searchsorted(starts, at, "right") - 1
        order, first = np.lexsort((at, keys)), np.ones(len(keys), bool)  # marks the first place of each key in a text
        first[order[1:]] = (np.diff(keys[order]) != 0) | (np.diff(text[order]) != 0)
        return pd.DataFrame({"id": ids.to_numpy()[text], "key": keys, "pos": at - starts[text], "reach": reach, "first": first})

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts(batches):
            codes, starts, left = laid_out(part["text"], gap)
            at, hashes = select_seeds(codes, left)
            yield rows(part["id"], starts, hashes, at, np.zeros_like(at))

    def wide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts(batches):
            codes, starts, left = laid_out(part["text"], gap)
            pos, sources, places = (np.concatenate(part[name].to_list()).astype(np.int64) for name in ("pos", "source", "place"))
            start = np.repeat(starts, part["pos"].str.len())
            own = left[start] - pos >= SEED_WORDS  # rows that repeat an id may have shorter texts
            keys, at, reach = passage_keys(codes, left, (start + pos)[own], sources[own], (start + places)[own], least_words)
            yield rows(part["id"], starts, keys, at, reach)

    def with_first_holder(keys: DataFrame) -> DataFrame:
        # Without nulls, and with all columns kept, both uses of the keys have one plan and share one shuffle.
        # Numbers alone are gathered by hash, without sorting all keys.
        keys = keys.dropna().repartition("key")
        first = keys.groupBy(F.col("key").alias("_key")).agg(
            F.min("id").alias("_source"), F.max("id").alias("_top"),
            F.expr("min_by(shiftleft(bigint(pos), 32) + reach, id) filter (where first)").alias("_place")).where("_source < _top")
        source = F.struct(F.col("_source").alias("id"), F.shiftright("_place", 32).cast("int").alias("pos"),
                          F.col("_place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("reach"))
        return keys.join(first.hint("shuffle_hash"), F.col("key") == F.col("_key")).select("id", "pos", "reach", source.alias("source"), "first")

    form = "id long, key long, pos int, reach int, first boolean"
    short = stored(with_first_holder(texts.mapInPandas(seeds, form)), "seeds")
    shared = short.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", F.col("source.id").alias("source"), F.col("source.pos").alias("place")))).alias("seeds"))
    seeded = texts.join(shared, "id").select("id", "text", "seeds.pos", "seeds.source", "seeds.place")
    long = with_first_holder(stored(seeded.mapInPandas(wide, form), "wide"))
    pairs = short.union(long).where("id <> source.id").groupBy("id", F.col("source.id").alias("source_id")).agg(F.collect_list(F.struct(
        "pos", "reach", F.col("source.pos").alias("source_pos"), F.col("source.reach").alias("source_reach"))).alias("matches"))
    pairs = pairs.where("size(matches) > 1 or matches[0].reach > 0")

    @F.pandas_udf(SPANS)
    def chained(pos: pd.Series, source: pd.Series, reach: pd.Series, source_reach: pd.Series) -> pd.Series:
        # Ends of a passage may hold no seed, and edits may remove some within.
        # A wide key stands for a line of matches from its first seed to its last.
        out, steps = [], least_words // STEP + 1
        for columns in zip(pos, source, reach, source_reach):
            m = np.column_stack(columns).astype(np.int64)
            far = m[m[:, 2] > 0]
            line = np.concatenate([m[:, :2], *(far[:, :2] + far[:, 2:] * step // steps for step in range(1, steps + 1))])
            line = np.unique(line[:, 0] << 32 | line[:, 1])
            line = np.column_stack([line >> 32, line & 0xFFFFFFFF])
            kept, long = [], []
            for c in chain_matches(thinned(line)):  # the best first; what lies within a longer passage of both texts adds none
                if c[1] - c[0] > SEED_WORDS and not any(p[0] <= c[0] and c[1] <= p[1] for p in long):
                    kept.append(dict(zip(("start", "end", "source_start", "source_end"), c)))
                    if c[1] - c[0] >= least_words:
                        long.append(c)
            out.append(kept)
        return pd.Series(out, dtype=object)

    chains = stored(pairs.select("id", "source_id", F.inline(chained("matches.pos", "matches.source_pos", "matches.reach", "matches.source_reach"))), "chains")

    own = chains.select("id", F.col("start").alias("low"), F.col("end").alias("high"))
    sources = chains.select(F.col("source_id").alias("id"), F.col("source_start").alias("low"), F.col("source_end").alias("high"))
    wanted = own.union(sources).distinct().groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    @F.pandas_udf("array<struct<low:int,high:int,words:binary>>")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, some in zip(text, spans):
            codes = word_codes(t)
            out.append([{"low": s["low"], "high": s["high"], "words": codes[max(0, s["low"] - least_words):s["high"] + least_words].tobytes()} for s in some])
        return pd.Series(out, dtype=object)

    slices = stored(texts.join(wanted, "id").select("id", F.inline(cut("text", "spans"))).dropDuplicates(["id", "low", "high"]), "slices")

    @F.pandas_udf("start int, end int, source_start int, source_end int, similarity double")
    def align(chain: pd.DataFrame, words: pd.Series, source_words: pd.Series) -> pd.DataFrame:
        out, spare = [], int(least_words * (1 - similarity) + 1e-9)
        for (a0, a1, b0, b1), x, y in zip(chain.itertuples(index=False), words, source_words):
            x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            if not may_be_alike(x, y, least_words, similarity):
                out.append((a0, a1, b0, b1, 0.0))
                continue
            i0, j0 = min(a0, least_words), min(b0, least_words)
            i1, j1 = i0 + a1 - a0, j0 + b1 - b0
            (lost, back), (more, on) = edits_along(x[:i0][::-1], y[:j0][::-1], spare), edits_along(x[i1:], y[j1:], spare)

            def passage(before: int, after: int) -> tuple[int, int, int, int, float]:
                p, q, s, t = i0 - before, i1 + after, j0 - int(back[before]), j1 + int(on[after])
                alike = 1 - edit_distance(x[p:q], y[s:t]) / max(q - p, t - s)
                return a0 - i0 + p, a0 - i0 + q, b0 - j0 + s, b0 - j0 + t, alike

            found = passage(*(int((np.arange(len(e)) - EDIT * e).argmax()) for e in (lost, more)))
            missing = least_words - (a1 - a0)
            if missing > 0 and (found[1] - found[0] < least_words or found[4] < similarity - 1e-9):
                # Edits at its ends may still belong to a passage of the least length.
                ways = [(lost[k] + more[missing - k], k) for k in range(max(0, missing - len(more) + 1), min(missing, len(lost) - 1) + 1)]
                if ways and min(ways)[0] <= spare:
                    found = passage(int(min(ways)[1]), missing - int(min(ways)[1]))
            out.append(found)
        return pd.DataFrame(out, columns=["start", "end", "source_start", "source_end", "similarity"])

    mine = slices.select(F.col("id").alias("_id"), F.col("low").alias("_low"), F.col("high").alias("_high"), F.col("words").alias("x"))
    theirs = slices.select(F.col("id").alias("_sid"), F.col("low").alias("_slow"), F.col("high").alias("_shigh"), F.col("words").alias("y"))
    both = chains.join(mine, (F.col("id") == F.col("_id")) & (F.col("start") == F.col("_low")) & (F.col("end") == F.col("_high")))
    both = both.join(theirs, (F.col("source_id") == F.col("_sid")) & (F.col("source_start") == F.col("_slow")) & (F.col("source_end") == F.col("_shigh")))
    # Called non-deterministic, the alignment runs once a row, not again for the filter on its result.
    aligned = both.select("id", "source_id", align.asNondeterministic()(F.struct("start", "end", "source_start", "source_end"), "x", "y").alias("a"))
    kept = aligned.where((F.col("a.similarity") >= similarity - 1e-9) & (F.col("a.end") - F.col("a.start") >= least_words))
    return kept.select(F.col("id").alias(id_col), "a.start", "a.end", "source_id", "a.source_start", "a.source_end", "a.similarity")
