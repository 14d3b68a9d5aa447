"""Words of many texts at once: positions and 64-bit hashes as numpy arrays.

The hash of a word is a polynomial in its bytes. All of them come from one
running sum over the batch, so a word costs a few array operations and never
becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space and the ASCII control characters tab to carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: ASCII characters other than letters and digits; every byte of a longer character belongs to a word.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ values >> np.uint64(32)) * _MIX
    return (values ^ values >> np.uint64(29)) * _MIX ^ values >> np.uint64(32)


@cache
def _letters(separators: bytes) -> np.ndarray:
    """A random number for each byte, equal for a letter's two cases, 0 for separators."""
    table = np.random.default_rng(7).integers(1, 2**64, 256, dtype="u8")
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(separators)] = 0
    return table


@lru_cache(1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, 2**bits of each."""
    return tuple(np.cumprod(np.array([1, *[b] * ((1 << bits) - 1)], "u8")) for b in (_BASE, pow(_BASE, -1, 2**64)))


class Words(NamedTuple):
    """``documents[i]`` to ``documents[i + 1]`` are the words of text ``i``; ``starts`` and ``ends`` are byte positions."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    documents: np.ndarray

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """Each word's hash, or that of its bytes up to ``ends``."""
        inverse = _powers(_bits(len(self.data)))[1]
        return mix((self.sums[self.ends if ends is None else ends] - self.sums[self.starts]) * inverse[self.starts])

    def prefixes(self, letters: int) -> np.ndarray:
        """Byte positions after the first ``letters`` characters of each word, or its end."""
        characters = np.append(np.flatnonzero(self.data & 0xC0 != 0x80), len(self.data))
        at = np.searchsorted(characters, self.starts) + letters
        return np.minimum(characters[np.minimum(at, len(characters) - 1)], self.ends)


def _bits(size: int) -> int:
    """One table serves all usual runs of texts; only a longer text needs a larger one."""
    return max(20, int(size).bit_length())


def text_slices(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into runs of about ``size`` bytes, or one longer text.

    Yields the run's first and last row, its bytes and each text's bounds in them; a null is an empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"") if len(texts) else texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, "i8")
    data = np.frombuffer(data, "u1") if data is not None else np.empty(0, "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> Words:
    """The words of texts that lie end to end in ``data``: all runs without ``separators``, upper-case A-Z as lower case."""
    values = _letters(separators)[data]
    inside = values != 0
    before, after = np.zeros((2, len(data)), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(values * _powers(_bits(len(data)))[0][:len(data)], out=sums[1:])
    return Words(data, bounds, starts, ends, sums, np.searchsorted(starts, bounds))
