"""Words of UTF-8 texts, found and hashed as whole arrays instead of one Python object each."""

from __future__ import annotations

from functools import cache

import numpy as np

from marquee.llm.shingles import mix

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUE_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def byte_class(members: bytes) -> np.ndarray:
    """A table that tells whether a byte is one of ``members``."""
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _chunks(inside: np.ndarray):
    """Cut points that split no word, about _CHUNK bytes apart."""
    start = 0
    while start < len(inside):
        end = min(start + _CHUNK, len(inside))
        while end < len(inside) and inside[end]:
            rest = np.flatnonzero(~inside[end:end + _CHUNK])
            end = min(end + (rest[0] if len(rest) else _CHUNK), len(inside))
        yield start, end
        start = end


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a line feed after each, and where each text starts, with the end
    of the last."""
    starts = np.cumsum([0] + [len(text) + 1 for text in texts])
    return np.frombuffer(b"".join(part for text in texts for part in (text, b"\n")), np.uint8), \
        starts


def hashed_words(letters: np.ndarray, members: np.ndarray, values: np.ndarray = _VALUE_OF_BYTE
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts, and its 64-bit hash. A word is a maximal run of bytes that the table
    ``members`` marks. ``values`` holds a random number for each byte; with longer tables the
    letters can be code points."""
    found, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    inside = members.take(letters, mode="clip")  # no letter is beyond the table, which need not be checked
    for start, end in _chunks(inside):
        edges = np.flatnonzero(np.diff(inside[start:end], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        size = max(2 * _CHUNK, 1 << int(end - start).bit_length())
        running = np.zeros(end - start + 1, np.uint64)
        terms = values.take(letters[start:end], mode="clip")
        terms *= _powers(_BASE, size)[:end - start]
        np.cumsum(terms, out=running[1:])
        found.append(first + start)
        hashes.append(mix((running[last] - running[first]) * _powers(_INVERSE, size)[first]))
    return np.concatenate(found), np.concatenate(hashes)
