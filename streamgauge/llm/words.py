"""Words of a text as 64-bit hashes, and hashes of word runs, for use inside tasks.

A word is a run of characters other than the six ASCII white-space characters.
Hashes are the same on every executor and in every run.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.random.default_rng(20240229).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Remembers the hashes of words already seen by this task; ``limit`` bounds its memory.

    A-Z count as a-z unless ``cased``.
    """

    def __init__(self, cased: bool = False, limit: int = 500_000):
        super().__init__()
        self.cased = cased
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The hash of every word of the whole text, in order (none for a null text)."""
        data = (text or "").encode("utf-8", "surrogatepass")
        words = (data if self.cased else data.lower()).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, offsets: range | list[int]) -> np.ndarray:
    """For each start, one hash over the words at the given offsets; empty if the text is shorter."""
    count = len(words) - max(offsets)
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset, factor in zip(offsets, np.resize(_ODD, len(offsets)), strict=True):
        total += words[offset : offset + count] * factor
    return mix(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text counts as one run."""
    if 0 < len(words) < width:
        width = len(words)
    return np.unique(run_hashes(words, range(width)))
