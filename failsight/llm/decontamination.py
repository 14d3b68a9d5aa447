"""Benchmark items in training documents, also with some words changed.

Texts are sequences of words. The CGK embedding (Chakraborty, Goldenberg and
Koucky, 2016) walks down a sequence and repeats or advances at random, with
coins that depend on the word. Two walks with the same coins fall into step
again after an edit, so few edits mean that most places of the embeddings
agree. Hashing a few sampled places, several times over, finds the windows of
a document that may hold an item; a word-level edit distance decides.

Only windows that hold enough of the items' word triples are embedded. An edit
destroys three triples at most, so this drops no window within the distance.

Short items have no room for edits; hashes of all runs of their length find them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failsight.llm.arrow import arrow_schema, batched, small_batches
from failsight.llm.words import PUNCTUATION, find_words, mix, text_slices

#: Walks, and places of each that make a key. Two windows a fifth of whose words differ agree in half of the places or
#: more, so all walks miss such a pair in fewer than one of a thousand cases.
WALKS, SAMPLED = 24, 2
#: Items that are searched at once; each such block reads the documents once.
BLOCK = 2_000
#: Of adjoining word triples, one in so many starts a window.
STRIDE = 4


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """``WALKS`` keys for each row, from sampled places of its embeddings; rows are word hashes, 0 after a text's end."""
    length = windows.shape[1]
    draw = np.random.default_rng(length)
    sampled = draw.random((length, WALKS)).argsort(0) < SAMPLED
    coins = draw.integers(0, 2**64, (length, WALKS), dtype="u8")
    rows, at = np.arange(len(windows))[:, None], np.zeros((len(windows), WALKS), "i8")
    keys = np.arange(WALKS, dtype="u8") + np.zeros((len(windows), 1), "u8")
    for take, coin in zip(sampled, coins, strict=True):
        word = windows[rows, at]
        keys = np.where(take, mix(keys + word), keys)
        at = np.minimum(at + (mix(word ^ coin) & np.uint64(1)).astype("i8"), length - 1)
    return keys


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The least number of edits between ``item`` and any stretch of ``text``, with its first word and its end."""
    row, starts = [0] * (len(text) + 1), list(range(len(text) + 1))
    words = text.tolist()
    for n, word in enumerate(item.tolist(), 1):
        last, last_start, row[0] = row[0], starts[0], n
        for j, other in enumerate(words, 1):
            cost, start = min((last + (word != other), last_start), (row[j] + 1, starts[j]), (row[j - 1] + 1, starts[j - 1]))
            last, last_start, row[j], starts[j] = row[j], starts[j], cost, start
    end = min(range(len(row)), key=row.__getitem__)
    return row[end], starts[end], end


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    found = np.zeros(max(0, len(words) - size + 1), "u8")
    for n in range(size):
        found = mix(found * np.uint64(3) + words[n:n + len(found)])
    return found


class Items:
    """Benchmark items, indexed by the keys of their windows."""

    def __init__(self, ids: list[int], texts: pa.Array, changed: float, least: int):
        self.ids, self.changed, self.words = ids, changed, []
        for _, _, data, bounds in text_slices(texts):
            found = find_words(data, bounds, PUNCTUATION)
            self.words += np.split(found.hashes(), found.documents[1:-1])
        self.distinct = [frozenset(w.tolist()) for w in self.words]
        #: Items of fewer than ``least`` words, by their number of words: sorted hashes, and the item of each.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(w) for w in self.words if 0 < len(w) < least}:
            own = np.array([n for n, w in enumerate(self.words) if len(w) == size])
            hashes = np.concatenate([run_hashes(self.words[n], size) for n in own])
            order = np.argsort(hashes)
            self.short[size] = hashes[order], own[order]
        self.triples = np.zeros(1 << 22, bool)
        #: By size of window, which is about the items' own: their lengths, sorted keys, and the item and offset of each.
        self.index: dict[int, tuple[list[int], np.ndarray, np.ndarray]] = {}
        sizes = [least]
        while sizes[-1] < max(map(len, self.words), default=0):
            sizes.append(sizes[-1] * 3 // 2 + 1)
        for size, larger in zip(sizes, [*sizes[1:], None], strict=True):
            own = [n for n, w in enumerate(self.words) if size <= len(w) and (larger is None or len(w) < larger)]
            # A document's window starts near the first triple left of the item, which edits may have moved this far.
            starts = [(n, o) for n in own for o in range(min(3 * self.edits(len(self.words[n])) + STRIDE, len(self.words[n])))]
            if starts:
                rows = np.zeros((len(starts), size), "u8")
                for row, (n, offset) in zip(rows, starts, strict=True):
                    self.triples[self.triple(self.words[n])] = True
                    part = self.words[n][offset:offset + size]
                    row[:len(part)] = part
                keys = walk_keys(rows).ravel()
                order = np.argsort(keys)
                self.index[size] = (sorted({len(self.words[n]) for n in own}), keys[order],
                                    np.array(starts, "i4")[order // WALKS])

    def edits(self, length: int) -> int:
        return int(self.changed * length)

    def triple(self, words: np.ndarray) -> np.ndarray:
        return mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) + words[2:]) % np.uint64(len(self.triples))

    def copies(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Like ``search``, the first exact copy of each short item in each text."""
        for size, (hashes, items) in self.short.items():
            own = run_hashes(words, size)
            first, end = (np.searchsorted(hashes, own, side) for side in ("left", "right"))
            hits = np.flatnonzero((end > first) & (ends[:len(own)] == ends[size - 1:][:len(own)]))
            _, once = np.unique(np.stack([begins[hits], first[hits]]), axis=1, return_index=True)
            for at in hits[once].tolist():
                for item in items[first[at]:end[at]].tolist():
                    yield item, at, at + size, 0

    def search(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, first word, end, edits) of all passages; ``begins`` and ``ends`` bound each word's text."""
        hits = np.flatnonzero(self.triples[self.triple(words)] & (ends[:-2] == ends[2:])) if len(words) > 2 else []
        if not len(hits):
            return
        # Of adjoining triples, every few are enough.
        run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        apart = (np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))) % STRIDE == 0
        tried = set()
        for size, (lengths, keys, places) in self.index.items():
            enough = np.zeros(len(hits), bool)
            for length in lengths:
                needed = length - 2 - 3 * self.edits(length) - STRIDE
                last = hits[max(needed, 1) - 1:]
                first = hits[:len(last)]
                enough[:len(last)] |= (last - first < length + self.edits(length)) & (ends[last] == ends[first])
            starts = hits[enough & apart]
            # The embedding sees nothing beyond the text's end.
            at = starts[:, None] + np.arange(size)
            windows = np.where(at < ends[starts][:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
            if len(starts):
                own = walk_keys(windows).ravel()
                first, end = (np.searchsorted(keys, own, side) for side in ("left", "right"))
                for i in np.flatnonzero(end > first):
                    start = int(starts[i // WALKS])
                    for item, offset in places[first[i]:end[i]].tolist():
                        length = len(self.words[item])
                        edits = self.edits(length)
                        place = item, (start - offset) // (edits + 1)
                        if place not in tried:
                            tried.add(place)
                            begin = max(start - offset - 2 * edits - 1, int(begins[start]))
                            stop = min(start - offset + length + 2 * edits + 2, int(ends[start]))
                            cost, a, b = self.compare(item, words[begin:stop], start - offset - begin, edits)
                            if cost <= edits:
                                yield item, begin + a, begin + b, cost

    def compare(self, item: int, text: np.ndarray, expected: int, edits: int) -> tuple[int, int, int]:
        """``best_match``, or ``edits + 1`` if too many words are missing; ``expected`` is where a whole item would start."""
        words = self.words[item]
        if expected >= 0 and np.array_equal(text[expected:expected + len(words)], words):
            return 0, expected, expected + len(words)
        if len(self.distinct[item].difference(text.tolist())) > edits:
            return edits + 1, 0, 0
        return best_match(words, text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, changed: float = 0.2, least: int = 8) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (``item_id``, ``text``) with at most ``changed`` of its words edited.

    One row for each document and item, for its best passage: ``doc_id``,
    ``item_id``, ``start`` and ``end`` (characters), ``edits`` (words put in,
    left out or replaced) and ``item_words``. Words are runs of letters and
    digits, A-Z as lower case. Items of fewer than ``least`` words are found only
    as exact copies, items without words never. Rows that share a ``doc_id``
    count as one document.
    """
    columns = "doc_id long, item_id long, start long, end long, edits int, item_words int"
    schema = arrow_schema(columns)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK))
    found = []
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).orderBy("item_id", "text").toArrow()

        index = Items(own["item_id"].to_pylist(), own["text"].combine_chunks(), changed, least)

        def find(batches: Iterator[pa.RecordBatch], index: Items = index) -> Iterator[pa.RecordBatch]:
            def leaks() -> Iterator[tuple]:
                for batch in batches:
                    for first, last, data, bounds in text_slices(batch["text"]):
                        words = find_words(data, bounds, PUNCTUATION)
                        owners = np.repeat(np.arange(last - first), np.diff(words.documents))
                        sides = words.documents[:-1][owners], words.documents[1:][owners]
                        hashes = words.hashes()
                        for item, a, b, edits in chain(index.copies(hashes, *sides), index.search(hashes, *sides)):
                            text = int(owners[a])
                            start, end = int(words.starts[a]), int(words.ends[b - 1])
                            before, inside = (len(bytes(data[x:y]).decode()) for x, y in ((bounds[text], start), (start, end)))
                            yield (batch["doc_id"][first + text].as_py(), index.ids[item], before, before + inside, edits,
                                   len(index.words[item]))
            return batched(leaks(), schema)

        found.append(small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(find, columns))
    best = found[0]
    for other in found[1:]:
        best = best.unionByName(other)
    details = F.struct("edits", "start", "end", "item_words")
    return (best.groupBy("doc_id", "item_id").agg(F.min(details).alias("best"))
            .select("doc_id", "item_id", "best.start", "best.end", "best.edits", "best.item_words"))
