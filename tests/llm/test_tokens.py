"""Token files and packed sequences hold exactly what the tokenizer gives."""

from __future__ import annotations

import gc
import os
import weakref
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from failsight.llm.encoding import TextEncoder, shared_encoder
from failsight.llm.packing import pack_documents, plan_best_fit
from failsight.llm.token_files import TokenShard, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER, ENCODER = Tokenizer.from_file(PATH), TextEncoder(PATH, words=50)
TEXTS = ["", None, "a", "Two  spaces\n\nand lines ", "½ 中文 'll\t", "word " * 3000, "<|endoftext|> said", "a"]


def ids(text):
    return np.array([*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "Bé", "ß", "中", "12", "½", " ", " ", "\n", "\t", "'s", "!", "\x85", "​", "\r", "🎉"]),
                max_size=12).map("".join))
def test_encoder_equals_tokenizer(text):
    assert ENCODER.encode(text) == ids(text)[:-1].tobytes()


def documents(spark):
    rows = [(i if i else None, t, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_token_files_round_trip(spark, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    write_token_files(documents(spark), folder, PATH, 2)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(1, len(TEXTS))]
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        own = ids(text)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(own), own.tobytes())
        start += len(own)
    shard = spark.read.parquet(f"{folder}/manifest").orderBy("shard").first()
    assert TokenShard(folder, shard.name, shard.width)[0].tolist() == ids(TEXTS[0]).tolist()


@pytest.mark.parametrize("shard", [10, 32 << 20])
def test_repeated_ids_and_rows(spark, tmp_path, monkeypatch, shard):
    monkeypatch.setattr("failsight.llm.token_files.SHARD_TEXT", shard)
    texts = [(i, t) for i in (None, 7) for t in ("one", "two words", "one", None)] * 5
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    write_token_files(docs, f"file://{tmp_path}/tokens", PATH, 2)
    key = lambda doc_id, found: (doc_id or 0, bytes(found))
    want = sorted(key(i, ids(t or "")) for i, t in texts)
    rows = read_token_files(spark, f"file://{tmp_path}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None] * 20 + [7] * 20 and sorted(key(r.doc_id, r.ids) for r in rows) == want
    pieces = pack_documents(docs, PATH, 2).collect()
    assert sorted(key(p.doc_id, p.ids) for p in pieces) == want and len({(p.sequence_id, p.offset) for p in pieces}) == 40


def test_empty_corpus(spark, tmp_path):
    empty = documents(spark).where("false")
    write_token_files(empty, f"file://{tmp_path}/none", PATH, 2)
    assert read_token_files(spark, f"file://{tmp_path}/none").count() == 0
    assert pack_documents(empty, PATH, 2).count() == 0


def test_packing(spark):
    pieces = pack_documents(documents(spark), PATH, 2, size=64).collect()
    filled, texts = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0) and p.ids_crc32 == zlib.crc32(p.ids)
        filled[p.sequence_id] = p.offset + p.length
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start * 4 == len(texts.setdefault(p.doc_id, b""))
        texts[p.doc_id] += bytes(p.ids)
    assert texts == {i if i else None: ids(t).tobytes() for i, t in enumerate(TEXTS)}
    assert max(filled.values()) <= 64 and len(filled) == -(-sum(filled.values()) // 64)


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_best_fit_decreasing(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 500).tolist()
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= length]
        best = min(fits, key=free.__getitem__, default=None)
        if best is None:
            free.append(100)
            best = len(free) - 1
        free[best] -= length
    runs = plan_best_fit({n: lengths.count(n) for n in set(lengths)}, 100)
    assert sum(r.count for r in runs) == 500
    assert max(r.sequence + r.count for r in runs) == len(free)


def test_encoder_frees_its_words_at_once():
    encoder = TextEncoder(PATH)
    encoder.encode("some words")
    gone = weakref.ref(encoder.words)
    gc.disable()
    try:
        del encoder
        assert gone() is None
    finally:
        gc.enable()


def test_an_encoder_is_shared_until_its_file_changes(tmp_path):
    path = tmp_path / "vocabulary.json"
    TOKENIZER.save(str(path))
    first = shared_encoder(str(path))
    assert shared_encoder(str(path)) is first
    os.utime(path, ns=(1, 1))
    assert shared_encoder(str(path)) is not first
