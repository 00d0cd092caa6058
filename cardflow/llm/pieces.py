"""SentencePiece encoding and decoding with a suffix array.

The distinct words of a batch are joined into one text and its suffixes are
sorted.  A binary search finds, for all pieces of the vocabulary at once, the
range of suffixes that start with the piece, hence every place it occurs.  The
occurrences are edges from one position to a later one; sorted by their end,
they are relaxed from left to right.

A byte-pair model accepts exactly one path: the one on which every two
neighbouring pieces would also come out of merging just those two.  So a
position keeps the one edge that fits the edge kept at its start, and the
result equals that of merging pairs step by step.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardflow.llm.words import RecentWords, end_to_end, text_parts

SPACE = "▁"
BORDER = "\ud800"  # between words; valid text never holds it
STRING_SIZE = 3 << 18  # characters indexed at once


@dataclass
class PieceModel:
    """A byte-pair SentencePiece model with byte fallback."""

    pieces: list[str]  # by id; empty for pieces that text never becomes
    scores: list[float]
    byte_ids: list[int]  # ids of the 256 byte pieces
    checksum: int = 0  # of the model file

    @classmethod
    def load(cls, serialized: bytes) -> PieceModel:
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        return cls(["" if s else model.id_to_piece(i) for i, s in zip(ids, special)], [model.get_score(i) for i in ids],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], crc32(serialized))

    @cached_property
    def rank(self) -> np.ndarray:
        """The turn in which a piece is merged; single characters come first."""
        order = sorted(range(len(self.pieces)), key=lambda i: (len(self.pieces[i]) > 1, -self.scores[i], i))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return rank

    @cached_property
    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """The two pieces whose merge gives each piece; -1 for single
        characters, -2 for pieces that merging never reaches."""
        ids = {p: i for i, p in enumerate(self.pieces) if p}
        left, right = np.full(len(self.pieces), -1), np.full(len(self.pieces), -1)
        for piece, i in ids.items():
            if len(piece) == 1:
                continue
            parts = list(piece)
            while len(parts) > 2:
                merges = [(self.rank[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
                if not merges:
                    break
                k = min(merges)[1]
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            known = len(parts) == 2 and all(p in ids for p in parts)
            left[i], right[i] = (ids[parts[0]], ids[parts[1]]) if known else (-2, -2)
        return left, right

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all pairs of pieces that join into a piece, and its rank."""
        ids = {p: i for i, p in enumerate(self.pieces) if p}
        pairs = sorted((ids[p[:k]] * len(self.pieces) + ids[p[k:]], self.rank[i])
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        return np.array([k for k, _ in pairs], np.int64), np.array([r for _, r in pairs], np.int64)

    @cached_property
    def spelling(self) -> list[bytes]:
        """The bytes of the text that each piece stands for."""
        out = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        return out

    def prepared(self) -> PieceModel:
        """The model with its tables built, to be sent to tasks."""
        return self if self.parts and self.merges and self.searched else self

    @cached_property
    def searched(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, lengths and padded code points of the pieces that merging reaches."""
        ids = np.array([i for i, p in enumerate(self.pieces) if p and self.parts[0][i] != -2], np.int64)
        lengths = np.array([len(self.pieces[i]) for i in ids], np.int64)
        codes = np.zeros((len(ids), lengths.max(initial=1)), np.uint32)
        for row, i in enumerate(ids):
            codes[row, :lengths[row]] = [ord(c) for c in self.pieces[i]]
        return ids, lengths, codes

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of a + b ends in the pieces a, b.

        Walks down the inner edges of both pieces in the order in which they
        were merged; the pair fails if a merge across the border came earlier.
        """
        left, right = self.parts
        keys, ranks = self.merges
        fits = np.ones(len(a), bool)
        open_, a, b = np.arange(len(a)), a.copy(), b.copy()
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(open_):
            key = a * len(self.pieces) + b
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            bad = (keys[at] == key) & (ranks[at] < limit)
            fits[open_[bad]] = False
            can_a, can_b = right[a] >= 0, left[b] >= 0
            # Undo the later merge; on equal turns the left one was made first.
            from_a = can_a & (~can_b | (self.rank[a] > self.rank[b]))
            more = ~bad & (can_a | can_b)
            limit = np.where(from_a, self.rank[a], self.rank[b] + 1)[more]
            a, b = np.where(from_a, right[a], a)[more], np.where(from_a, b, left[b])[more]
            open_ = open_[more]
        return fits


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` (or more) characters that follow."""
    present = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
    present[codes] = 1
    key = present.cumsum()[codes]
    bits, width = int(key.max(initial=1)).bit_length(), 1
    while True:
        while width < depth and 2 * bits < 63:  # as many characters as one number holds
            after = np.zeros(len(key), np.int64)
            after[:-width] = key[width:]
            key, bits, width = key << bits | after, 2 * bits, 2 * width
        order = np.argsort(key)
        if width >= depth:
            return order
        in_order = key[order]
        rank = np.ones(len(key), np.int64)
        rank[1:] += np.cumsum(in_order[1:] != in_order[:-1])
        key[order] = rank
        bits = int(rank[-1]).bit_length()


def occurrences(codes: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place where a piece occurs: start, length and piece id."""
    ids, lengths, wanted = model.searched
    order = suffix_array(codes, wanted.shape[1])
    padded = np.concatenate([codes, np.zeros(wanted.shape[1], codes.dtype)])

    def first(after: bool) -> np.ndarray:
        low, high = np.zeros(len(ids), np.int64), np.full(len(ids), len(order))
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            sign, start = np.zeros(len(busy), np.int8), order[middle]
            equal = np.arange(len(busy))
            for k in range(wanted.shape[1]):
                equal = equal[lengths[busy[equal]] > k]
                have, want = padded[start[equal] + k], wanted[busy[equal], k]
                sign[equal] = (have > want).astype(np.int8) - (have < want)
                equal = equal[have == want]
            below = sign <= 0 if after else sign < 0
            low[busy[below]], high[busy[~below]] = middle[below] + 1, middle[~below]
        return low

    begin = first(False)
    count = first(True) - begin
    which = np.repeat(np.arange(len(ids), dtype=np.int32), count)
    place = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
    return order[place].astype(np.int32), lengths[which].astype(np.int32), ids[which].astype(np.int32)


def encode_words(words: list[str], model: PieceModel) -> list[bytes]:
    """The piece ids (32-bit numbers) of every word, with its mark for the space
    before it if it has one; characters no piece holds become bytes."""
    sizes = np.array([len(w) for w in words], np.int64)
    text = "".join(f"{w}{BORDER}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    start, length, piece = occurrences(codes, model)
    offset = np.arange(len(codes)) - np.repeat(bounds[:-1], sizes + 1)
    last = np.full(len(codes) + 1, -1)  # the piece kept at each end
    back = np.ones(len(codes) + 1, np.int64)
    single = np.zeros(len(codes), bool)
    single[start[length == 1]] = True
    end = offset[start] + length
    order = np.argsort(end, kind="stable")
    start, length, piece, end = start[order], length[order], piece[order], end[order]
    steps = np.searchsorted(end, np.arange(1, sizes.max(initial=0) + 2))
    for low, high in zip(steps, steps[1:]):
        s, n, p = start[low:high], length[low:high], piece[low:high]
        before = np.where(offset[s] == 0, -1, last[s])
        fits = before < 0
        inner = np.flatnonzero(~fits)
        fits[inner] = model.neighbours(before[inner].astype(np.int64), p[inner].astype(np.int64))
        last[(s + n)[fits]], back[(s + n)[fits]] = p[fits], n[fits]
    # Walk back from the end of all words at once.
    at, alive, path = bounds[:-1] + sizes, np.flatnonzero(sizes), []
    while alive.size:
        ends = at[alive]
        unknown = ~single[ends - 1] & (back[ends] == 1)
        path.append((alive, np.where(unknown, -1 - codes[ends - 1].astype(np.int64), last[ends])))
        at[alive] = ends - back[ends]
        alive = alive[at[alive] > bounds[alive]]
    if not path:
        return [b"" for _ in words]
    owner, ids = np.concatenate([o for o, _ in path])[::-1], np.concatenate([i for _, i in path])[::-1]
    order = np.argsort(owner, kind="stable")
    owner, ids = owner[order], ids[order]
    if (ids < 0).any():
        spelled = [[model.byte_ids[b] for b in chr(-1 - i).encode("utf-8", "surrogatepass")] if i < 0 else [i] for i in ids.tolist()]
        owner, ids = np.repeat(owner, [len(s) for s in spelled]), np.array([i for s in spelled for i in s])
    raw, cuts = ids.astype(np.int32).tobytes(), (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
    return [raw[low:high] for low, high in zip(cuts, cuts[1:])]


def split_words(text: str) -> list[str]:
    """The text cut at every run of spaces; a word leaves out the first space
    before it and marks the others.  No piece holds a space after another
    character, so none crosses a cut.  The mark of a space in a text is one too."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    words = text.split(" ")
    if "" not in words:
        return words
    out, marks = [], 0
    for word in words:
        if word:
            out.append(SPACE * marks + word)
            marks = 0
        else:
            marks += 1
    return [*out, SPACE * (marks - 1)] if marks else out


class Encoder:
    """Encodes batches of texts; words seen before are not indexed again.

    Words are kept by their text, parts of words with no space before them by a
    tuple of it."""

    PARTS = re.compile(r"(?<=[^\W\d_²³¹¼-¾])(?=[\W\d_])|(?<=\n)(?=.)")  # after letters, and after the end of a line

    def __init__(self, model: PieceModel, most: int = 600_000):
        self.model, self.words = model, RecentWords(most)
        # Where no piece reaches across such a border, the parts of a word are encoded apart.
        self.by_parts = not any(len(self.PARTS.split(p)) > 1 for p in model.pieces)

    def encode(self, texts: list[str | None] | pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()), "")
        self.words.turn()
        uneven = pc.match_substring_regex(texts, f"(^| )( |$)|{SPACE}")  # holds more than single spaces between words
        even = pc.invert(uneven)
        found = self._joined(pa.array(map(split_words, texts.filter(uneven).to_pylist()), pa.list_(pa.large_string())))
        found += self._joined(pc.split_pattern(texts.filter(even), " "))
        order = np.argsort(np.concatenate([np.flatnonzero(uneven), np.flatnonzero(even)]))
        return [np.frombuffer(found[n], np.int32) for n in order.tolist()]

    def _joined(self, split: pa.ListArray) -> list[memoryview]:
        """The ids of texts that are cut into words."""
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return end_to_end(self.words.results(words, self._learn), coded.indices.to_numpy(), split.offsets.to_numpy())

    def _learn(self, fresh: set[str | tuple[str]]) -> None:
        known, parted, first = self.words.newer, {}, 0
        if self.by_parts:
            for word in fresh:
                if not word.isalpha() and len(parts := self.PARTS.split(word)) > 1:
                    parted[word] = [parts[0], *((p,) for p in parts[1:])]
            fresh = fresh.difference(parted) | self.words.unknown(chain.from_iterable(parted.values()))
        new = sorted((SPACE + w, w) if isinstance(w, str) else (w[0], w) for w in fresh)
        while first < len(new):
            stop, size = first, 0
            while stop < len(new) and (size < STRING_SIZE or stop == first):
                size, stop = size + len(new[stop][0]), stop + 1
            known.update(zip([w for _, w in new[first:stop]], encode_words([text for text, _ in new[first:stop]], self.model)))
            first = stop
        known.update([(w, b"".join([known[p] for p in parts])) for w, parts in parted.items()])


_ENCODERS: dict[int, Encoder] = {}


def shared_encoder(model: PieceModel) -> Encoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    if model.checksum not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model.checksum] = Encoder(model)
    return _ENCODERS[model.checksum]


def decode(ids, model: PieceModel) -> str:
    """The text of a list of piece ids."""
    return b"".join(map(model.spelling.__getitem__, ids)).decode("utf-8", "replace")[1:]


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model file on the driver."""
    with io.open(path, "rb") as file:
        return PieceModel.load(file.read()).prepared()


def _encoded(encoder: Encoder, texts: pa.Array) -> pa.StructArray:
    found = encoder.encode(texts)
    bounds = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)]).astype(np.int32)
    ids = np.concatenate([np.empty(0, np.int32), *found])
    decoded = [str(text, "utf-8", "replace")[1:] for text in end_to_end(encoder.model.spelling, ids, bounds)]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, ids), pa.array(decoded, pa.string())], ["piece_ids", "decoded"])


def pieces_and_text(text: Column, model: PieceModel) -> Column:
    """A struct of piece_ids, the text's ids, and decoded, the text they spell;
    null and empty texts have no ids and decode to an empty text."""

    @F.arrow_udf("piece_ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(model)
        for texts in batches:
            parts = [_encoded(encoder, part.cast(pa.large_string())) for part in text_parts(texts, texts)]
            yield pa.concat_arrays(parts or [_encoded(encoder, texts.cast(pa.large_string()))])

    return encode(text)


def piece_text(ids: Column, model: PieceModel) -> Column:
    """The text that piece ids spell; null counts as no ids."""

    @F.pandas_udf("string")
    def spell(rows: pd.Series) -> pd.Series:
        return pd.Series([decode(() if r is None else r.tolist(), model) for r in rows], dtype=object)

    return spell(ids)
