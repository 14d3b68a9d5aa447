"""Byte-pair encoding and decoding, merged here rather than by a tokenizer library.

A short word's parts lie in two arrays: where each part starts, and the rank of
merging it with the part after it. The least rank is found by scanning, its
boundary deleted, and the two ranks beside it looked up anew. For the few bytes
of a word this beats any clever structure. A scan costs as much as the word is
long, so very long words take the same merges from a heap.

Words repeat, so each task remembers the ids of those it has met.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from failsight.llm.arrow import arrow_schema, batched, rows, small_batches
from failsight.llm.encoding import PIECES, byte_letters

#: Ranks beyond any merge: these parts stay apart.
APART = 1 << 62
#: Bytes of a word up to which its ranks are scanned.
SHORT = 256


class BytePairs:
    """A byte-level BPE vocabulary: texts to ids and back, as the ``tokenizers`` library does with the same file.

    ``path`` names a ``tokenizers`` JSON file with a byte-level pre-tokenizer,
    no normalizer and no added tokens that take in neighbouring characters;
    other files raise ``ValueError``. Truncation and padding are not applied.
    ``remembered`` bounds the words kept with their ids; it changes speed only.
    """

    def __init__(self, path: str, remembered: int = 300_000):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, before, added = config["model"], config["pre_tokenizer"] or {}, config["added_tokens"]
        unlike = [model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")]
        if (model["type"] != "BPE" or config["normalizer"] or any(unlike) or before.get("type") != "ByteLevel"
                or before.get("add_prefix_space") or not before.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        letters = byte_letters()
        vocabulary = model["vocab"]
        self.single = [vocabulary[letters[b]] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: (left id, right id) as one number: rank and merged id as one number.
        self.merges = {vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in added}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split
        self.pieces = regex.compile(PIECES).findall
        self.remembered, self.known = remembered, {}

        of_letter = {letter: b for b, letter in letters.items()}
        self.bytes_of = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, number in (vocabulary | self.added).items():
            whole = all(c in of_letter for c in token)
            self.bytes_of[number] = bytes(map(of_letter.__getitem__, token)) if whole else token.encode()

    def merge(self, word: bytes) -> list[int]:
        """The ids of ``word``: the pair of least rank merges first, the leftmost of equal ones."""
        if len(word) > SHORT:
            return self._merge_long(word)
        single, found = self.single, self.merges.get
        parts = [single[b] for b in word]
        ranks = [found(a << 32 | b, APART) for a, b in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == APART:
                break
            at = ranks.index(least)
            parts[at] = least & 0xFFFFFFFF
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = found(parts[at - 1] << 32 | parts[at], APART)
            if at < len(ranks):
                ranks[at] = found(parts[at] << 32 | parts[at + 1], APART)
        return parts

    def _merge_long(self, word: bytes) -> list[int]:
        """As ``merge``, in time that grows little faster than the word."""
        parts, found = [self.single[b] for b in word], self.merges.get
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        waiting = [(rank, at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                   if (rank := found(a << 32 | b, APART)) != APART]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            right = after[at]
            # Outdated if either part has changed since; merged parts are -1.
            if right < 0 or parts[at] < 0 or found(parts[at] << 32 | parts[right], APART) != rank:
                continue
            parts[at], parts[right], after[at] = rank & 0xFFFFFFFF, -1, after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0:
                    rank = found(parts[left] << 32 | parts[after[left]], APART)
                    if rank != APART:
                        heapq.heappush(waiting, (rank, left))
        return [p for p in parts if p >= 0]

    def _word(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.known) < self.remembered and len(word) <= SHORT:
            self.known[word] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for a null or empty one."""
        known, out = self.known.get, []
        # An added token stands for itself, wherever it is; the texts around it are split into words.
        for n, part in enumerate(self.split_added(text or "") if self.added else [text or ""]):
            if n % 2:
                out.append(struct.pack("<I", self.added[part]))
            else:
                out += [known(word) or self._word(word) for word in self.pieces(part)]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, added tokens included; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``; other columns are ignored) and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined
    by commas), ``decoded_sha256`` (of the decoded text in UTF-8) and, if
    ``with_ids``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``. A row
    for each row: null and empty texts have no ids, and repeated ids or texts
    stay as they are. ``vocabulary`` must be readable on every executor.
    """
    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary, decoded string" * with_ids
    schema = arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(vocabulary)
        decimal = [str(n) for n in range(len(pairs.bytes_of))]

        def results() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                ids = pairs.encode(text)
                decoded = pairs.decode(ids)
                listed = ",".join(map(decimal.__getitem__, ids.tolist()))
                yield (doc_id, len(ids), sha256(listed.encode()).hexdigest(), sha256(decoded.encode()).hexdigest(),
                       *([ids.tobytes(), decoded] if with_ids else []))

        return batched(results(), schema, 500 if with_ids else 5000)

    return small_batches(docs.select("doc_id", "text")).mapInArrow(run, columns)
