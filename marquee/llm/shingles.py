"""Word hashes and weighted word shingles of whole texts, in numpy."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
KEPT_WORDS = 100_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Hashes(dict):
    """64-bit hashes of words, kept while there is room."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.lower())
        return value

    def of(self, text: str) -> np.ndarray:
        """The hashes of a text's words, whatever their case and without punctuation."""
        return self.of_words(WORD.findall(text))

    def of_words(self, words: list[str]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(value: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the splitmix64 finisher)."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def roll(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by its first word."""
    n = len(words) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        out = out * _FACTOR + words[k:k + n]
    return mix(out)


def shingles(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingle hashes with repeats; a text of fewer words is one shingle, one of none has none."""
    return roll(words, min(length, len(words))) if len(words) else roll(words, length)
