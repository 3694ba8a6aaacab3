"""Words and runs of words as 64-bit numbers, for operators that compare texts with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 1 << 18
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The numbers with every bit made to depend on every other (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORDS = WordHashes()  # one for each worker process, kept between its tasks


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words, given the words' hashes."""
    n = max(len(words) - length + 1, 0)
    total = np.full(n, length, np.uint64)
    for i in range(length if n else 0):
        total = total * ODD + words[i:i + n]
    return mix(total)
