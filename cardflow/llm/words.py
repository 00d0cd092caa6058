"""Results for the words of a corpus, kept between batches and tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RecentWords:
    """What was found for words, in at most about ``most`` entries.

    When the newer half is full it becomes the older one, whose words are dropped
    unless they are used again before the next turn.  So common words stay.
    """

    def __init__(self, most: int):
        self.most, self.newer, self.older = most, {}, {}

    def turn(self) -> None:
        """Call between batches, never while a batch still needs its words."""
        if len(self.newer) > self.most // 2:
            self.newer, self.older = {}, self.newer

    def unknown(self, words: Iterable[Hashable]) -> set:
        """The words with no result yet; the others are in ``newer`` from here on."""
        missing = {w for w in words if w not in self.newer}
        back = {w: self.older[w] for w in missing if w in self.older}
        self.newer.update(back)
        return missing.difference(back)

    def results(self, words: list, learn: Callable[[set], None]) -> list:
        """The results of all words; ``learn`` puts those of new ones into ``newer``."""
        found = list(map(self.newer.get, words))
        missing = [n for n, result in enumerate(found) if result is None]
        learn(self.unknown([words[n] for n in missing]))
        for n in missing:
            found[n] = self.newer[words[n]]
        return found


def text_parts(batch: pa.RecordBatch | pa.Array, texts: pa.Array, most: int = 8 << 20) -> Iterator[pa.RecordBatch | pa.Array]:
    """A batch in slices whose texts have about ``most`` bytes together."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        if low < high:
            yield batch.slice(low, high - low)


def end_to_end(results: list[bytes], which: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
    """The results that ``which`` numbers, joined from each bound to the next."""
    taken = pa.array(results, pa.large_binary()).take(pa.array(which))
    ends = np.frombuffer(taken.buffers()[1], np.int64, len(which) + 1)[bounds].tolist() if len(which) else [0] * len(bounds)
    data = memoryview(taken.buffers()[2] or b"")
    return [data[a:b] for a, b in zip(ends, ends[1:])]
