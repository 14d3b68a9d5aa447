"""Token ids of whole texts, several times faster than encoding text by text.

Byte-level BPE first splits a text into pieces (a word with its leading
space, a run of digits, ...) and then encodes each piece on its own. A corpus
repeats its words, so the ids of a word are looked up instead of merged anew.
Ids always come from the tokenizer's own model; tokenizers of another kind
are called on the whole text.
"""

from __future__ import annotations

import json
import os
import struct
import weakref
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: The split rule of byte-level BPE, as its pre-tokenizer states it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[int, str]:
    """Byte-level BPE's printable letter for each byte: itself if printable, else the next letter from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def pack(*ids: int) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Remembered(dict):
    """A dict that computes missing values and keeps the first ``limit`` of them."""

    def __init__(self, compute: Callable[[str], bytes | None], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> bytes | None:
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens.

    ``words`` bounds the remembered words; it changes speed, never ids.
    """

    def __init__(self, tokenizer_path: str, words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        config = json.loads(self.tokenizer.to_str())
        before = config["pre_tokenizer"] or {}
        self.by_piece = (config["normalizer"] is None and config["model"]["type"] == "BPE"
                         and not config["model"].get("dropout") and before.get("type") == "ByteLevel"
                         and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.special = [t["content"] for t in config["added_tokens"]]
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.findall = regex.compile(PIECES).findall
        # Without a reference cycle the remembered words go with the encoder; Python workers outlive their tasks.
        own = weakref.proxy(self)
        self.pieces = _Remembered(lambda piece: own._piece(piece), words // 8)
        self.words = _Remembered(lambda word: own._word(word), words)

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _piece(self, piece: str) -> bytes:
        mapped = piece.encode().decode("latin-1").translate(self.letters)
        return pack(*[t.id for t in self.model.tokenize(mapped)])

    def _word(self, word: str) -> bytes | None:
        """Ids of a word after a space, or after a line break that it starts with.

        None if more white space stands around it: its split then depends on its neighbours.
        """
        body = word[1:] if word[:1] == "\n" else word
        if body.split() != [body]:
            return None
        if body is not word:
            return b"".join(map(self.pieces.__getitem__, self.findall(word)))
        if word.isalpha():
            return self._piece(" " + word)
        first, *rest = self.findall(" " + word)  # often a known word with a mark after it
        known = self.words[first[1:]] if rest and first[1:].isalpha() else self.pieces[first]
        return b"".join([known, *map(self.pieces.__getitem__, rest)])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_piece or any(s in text for s in self.special):
            return pack(*self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.replace("\n", " \n").split(" ")
        if first.split() == [first]:
            try:
                return b"".join([*map(self.pieces.__getitem__, self.findall(first)), *map(self.words.__getitem__, rest)])
            except TypeError:  # a word is None: its split depends on its neighbours
                pass
        return b"".join(map(self.pieces.__getitem__, self.findall(text)))


def shared_encoder(tokenizer_path: str) -> TextEncoder:
    """This process's encoder for the file as it is now: a worker's next task finds the words of the last one."""
    return _shared(tokenizer_path, os.stat(tokenizer_path).st_mtime_ns)


@lru_cache(1)
def _shared(tokenizer_path: str, changed: int) -> TextEncoder:
    return TextEncoder(tokenizer_path)
