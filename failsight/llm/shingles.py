"""Sets of word n-grams as 64-bit hashes, for many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from failsight.llm.words import WHITE_SPACE, find_words, mix


class Shingles(NamedTuple):
    """Distinct shingle hashes, sorted within each text; those of text ``i`` start at ``documents[i]``."""

    hashes: np.ndarray
    owners: np.ndarray
    documents: np.ndarray


def find_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> Shingles:
    """Distinct runs of ``size`` words of the texts in ``data``; a shorter text is one shingle, one without words none."""
    words = find_words(data, bounds, WHITE_SPACE)
    hashes = np.append(words.hashes(), np.zeros(size, "u8"))
    counts = np.diff(words.documents)
    first = np.repeat(words.documents[:-1], np.maximum(counts - size + 1, counts > 0))
    runs = np.diff(np.append(0, np.cumsum(np.maximum(counts - size + 1, counts > 0))))
    owners = np.repeat(np.arange(len(counts)), runs)
    starts = first + np.arange(len(first)) - np.repeat(np.append(0, np.cumsum(runs))[:-1], runs)
    total = np.zeros(len(starts), "u8")
    ends = words.documents[1:][owners]
    for n in range(size):
        total = mix(total + np.where(starts + n < ends, hashes[starts + n], np.uint64(n + 1)))
    order = np.lexsort((total, owners))
    total, owners = total[order], owners[order]
    kept = np.ones(len(total), bool)
    kept[1:] = (total[1:] != total[:-1]) | (owners[1:] != owners[:-1])
    total, owners = total[kept], owners[kept]
    return Shingles(total, owners, np.searchsorted(owners, np.arange(len(counts) + 1)))
