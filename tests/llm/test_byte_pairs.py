"""Byte pairs give the ids and texts of the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from failsight.llm.byte_pairs import SHORT, BytePairs, encode_and_decode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made up for the test: text that holds the vocabulary's end mark, whole and cut.
MARKED = "a<|endoftext|> b <|endoftext|><|endoftext|"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts():
    draw = random.Random(5)
    letters = "abcdethn eéß\n\t '​019!?漢字\U0001f600"
    return ["", " ", "\r\n \n x  ", MARKED, "x" * 3000, "ab" * 2000, "it's we'll 'S", "é￿",
            *("".join(draw.choices(letters, k=draw.randrange(300))) for _ in range(300)),
            *("".join(draw.choices("abcdethn", k=draw.randrange(SHORT - 50, SHORT + 400))) for _ in range(50))]


def test_ids_and_texts(library):
    pairs = BytePairs(PATH)
    for text in texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text).tolist() == ids
        assert pairs.decode(np.array(ids, "u4")) == text


def test_ids_that_cut_characters(library):
    pairs, draw = BytePairs(PATH), np.random.default_rng(1)
    for ids in draw.integers(0, library.get_vocab_size(), (500, 12)):
        assert pairs.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_documents(spark, library):
    documents = [(1, None, 9), (1, MARKED, 9), (None, "no id", None), (2, "same", 1), (2, "same", 1)]
    docs = spark.createDataFrame(documents, "doc_id long, text string, n_tokens int")
    want = []
    for doc_id, text, _ in documents:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = (sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text or ""))
        want.append((doc_id, len(ids), *digests, np.array(ids, "<u4").tobytes(), text or ""))
    assert sorted(map(str, (tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r))
                            for r in encode_and_decode(docs, PATH).collect()))) == sorted(map(str, want))
    assert encode_and_decode(docs.limit(0), PATH).count() == 0
