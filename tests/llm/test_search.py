"""Joins and searches find what comparing everything with everything finds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from failsight.llm.decontamination import find_leaks
from failsight.llm.near_duplicates import near_duplicates
from failsight.llm.vector_search import nearest_vectors

WORDS = [f"w{i}" for i in range(400)]


def changed(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at:at + draw.randint(0, 1)] = draw.choice([[], ["new"], ["New", "words"]])
    return words


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block", [4_000_000, 900])
def test_near_duplicates(spark, block):
    draw = random.Random(1)
    texts = [None, "", " \n", "one", "One", "two words"]
    for copies in (1, 1, 2, 12):
        base = draw.choices(WORDS, k=90)
        texts += [" ".join(changed(base, draw.randint(0, 4), draw)) for _ in range(copies)]
    texts += [texts[-1], " ".join(WORDS * 30)]
    sets = [shingles(t, 4) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles string")
    found = near_duplicates(docs, size=4, percent=85, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}
    assert near_duplicates(docs.where("false")).count() == 0


def test_leaks(spark):
    draw = random.Random(2)
    items = [(i, " ".join(draw.choices(WORDS, k=draw.randint(10, 60)))) for i in range(30)] + [
        (30, "Quite short"), (31, None), (32, "quite short"), (33, "word"), (34, " ?"), (35, "end of one text and")]
    filler = lambda: " ".join(draw.choices([f"v{i}" for i in range(400)], k=80))
    docs = [(i, f"{filler()} é {' '.join(changed(t.split(), int(0.1 * len(t.split())), draw))}. {filler()}")
            for i, t in items[:30]]
    docs += [(100, filler()), (101, None), (102, ""), (103, "so (quite SHORT), quite short"), (104, "short quite"), (105, "at the end of one"),
             (106, "text and quite"), (107, "short word")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(30)} | {(103, 30), (103, 32), (107, 33)}
    assert {(r.start, r.end, r.edits, r.item_words) for r in found if r.doc_id == 103} == {(4, 15, 0, 2)}
    assert all(abs(r.start - docs[r.doc_id][1].index("é") - 2) < 30 for r in found if r.doc_id < 30)
    assert find_leaks(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 1, 12).round(1).tolist()) for i in range(150)]
    rows += [(150, rows[0][1]), (151, None), (152, [None] * 12), (153, [float("nan")] * 12), (None, rows[1][1]), (160, [1.0] * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(frame, frame["vec_id"] % 10 == 0, k=5, block=4).collect()
    whole = {i: np.floor(1024 * np.array(v, "f4").astype("f8")) for i, v in rows[:151]}
    expected = [(q, rank, i, -s) for q in whole if q % 10 == 0
                for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == expected
