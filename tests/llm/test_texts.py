"""Classifiers on held-out texts, personal data against plain patterns, chat logs there and back."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from failsight.llm.chat import chat_digest, read_back, render, replay
from failsight.llm.personal_data import KINDS, digits_of, find_personal_data, fit_random_field, luhn, pattern_spans, windows
from failsight.llm.quality import fit_quality, score_quality
from failsight.llm.toxicity import best_segments, score_toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "r", "st")]
ODD = [(10_000, None), (10_001, ""), (10_002, "word " * 40_000), (None, "no id")]


def corpus(spark, spoil, size, every):
    """Made-up texts of which one in ``every`` is spoilt and labelled so."""
    draw = random.Random(4)
    texts = [draw.choices(WORDS, k=draw.randint(20, 60)) for _ in range(size)]
    docs = [(i, " ".join(spoil(t, draw) if i % every == 0 else t)) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % every != 0), int(i % every == 0)) for i in range(size)],
                                   "doc_id long, quality int, toxic int")
    return spark.createDataFrame([(i, t, 0.5) for i, t in docs + ODD], "doc_id long, text string, score double"), labels


def accuracy(scored, expected):
    rows = [r for r in scored.collect() if r.doc_id is not None and r.doc_id < 10_000 and r.doc_id % 5 == 1]
    return sum((r.score > 0.5) == expected(r.doc_id) for r in rows) / len(rows)


def test_quality(spark):
    docs, labels = corpus(spark, lambda words, draw: [w + "%%" if draw.random() < 0.3 else w for w in words],
                          600, 3)
    scored = score_quality(docs, fit_quality(docs, labels, F.col("doc_id") % 5 != 1))
    assert accuracy(scored, lambda i: i % 3 != 0) > 0.95
    assert scored.count() == 604 and scored.where("score between 0 and 1").count() == 604
    assert score_quality(docs, fit_quality(docs, labels.where("false"), F.lit(True))).where("score = 0.5").count() == 604


def test_toxicity(spark):
    docs, labels = corpus(spark, lambda words, draw: [*words[:9], draw.choice(["zorgut", "Zorgin"]), *words[9:]],
                          2400, 12)
    scored = score_toxicity(docs, labels, F.col("doc_id") % 5 != 1).cache()
    assert accuracy(scored, lambda i: i % 12 == 0) > 0.99
    assert scored.count() == 2404
    passage = scored.where("doc_id = 24").first().passages[0]
    assert docs.where("doc_id = 24").first().text[passage.start:passage.end].lower().startswith("zorg")
    assert score_toxicity(docs, labels.where("false"), F.lit(True)).count() == 2404


def test_rare_toxic_words_count(spark):
    # Forty made-up words, each in five documents, one of them held out.
    rare = iter([f"{a}{b}xq" for a in "bdfgkmps" for b in "aeiou" for _ in range(5)])
    docs, labels = corpus(spark, lambda words, draw: [*words[:9], next(rare), *words[9:]], 2400, 12)
    assert accuracy(score_toxicity(docs, labels, F.col("doc_id") % 5 != 1), lambda i: i % 12 == 0) > 0.99


def test_segments_are_the_best_ones():
    draw = random.Random(6)
    for _ in range(300):
        scores = {i: draw.uniform(0.1, 3) for i in range(30) if draw.random() < 0.3}
        values = [scores.get(i, -0.3) for i in range(30)]
        found = best_segments(list(scores), list(scores.values()))
        best = max([0.0, *(sum(values[a:b]) for a in range(30) for b in range(a, 31))])
        assert abs(max([0.0, *(s for _, _, s in found)]) - best) < 1e-9
        assert all(abs(sum(values[a:b + 1]) - s) < 1e-9 for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:], strict=False))


def plain_patterns(text):
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([ -]?[0-9])+", 12, 19), ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 9, 15)):
        found += [(*m.span(), kind) for m in re.finditer(pattern, text)
                  if least <= len(digits_of(m.group())) <= most and (kind == "phone" or luhn(digits_of(m.group())))]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_patterns():
    draw = random.Random(7)
    parts = ["1", "23", "255", "300", "@", ".", ".", "a", "b-", "+", " ", "(", ")", "4111111111111111", "x@y.z", "é"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert pattern_spans(text) == plain_patterns(text)


def test_personal_data(spark):
    # Made-up addresses, numbers and keys.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    texts = [f"write to user{i}@mail.example.com or call +1 (555) 010-{i:04} with token = \"{key[i % 9:]}{i}\" now" for i in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), *ODD], "doc_id long, text string")
    found = {r.doc_id: r.found for r in find_personal_data(docs, fit_random_field(docs)).collect()}
    assert len(found) == 84 and not any(found[i] for i, _ in ODD)
    assert all([s.kind for s in found[i]][:2] == ["email", "phone"] for i in range(80))
    assert sum(any(s.kind == "secret" for s in found[i]) for i in range(80)) > 70


def test_windows_hold_whole_numbers():
    # Made-up phone numbers, also some words after another number.
    for number in ("1 (555) 010-1234", "212-555-0199", "06 12 34 56 78"):
        for words in range(16):
            text = f"since 1999 {'we ' * words}call {number} now"
            at = text.index(number)
            assert any(a <= at and at + len(number) <= b for a, b in windows(text, []))


def test_local_numbers_are_found(spark):
    # Made-up phone numbers; the last one is written without its plus sign.
    texts = [f"please call +1 (555) 010-{i:04} before noon" for i in range(80)] + ["please call 1 (555) 010-1234 before noon"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.found for r in find_personal_data(docs, fit_random_field(docs)).collect()}
    assert [(s.kind, texts[80][s.start:s.end]) for s in found[80]] == [("similar_phone", "1 (555) 010-1234")]


def test_chat_log(spark):
    # A made-up log: a stream with a copy delivered twice, an edit, and a reply generated anew.
    said = r"</s>[INST] <|end|> \ < ok [/INST]"
    log = [(1, 0, 0, "message", "user", "helo"), (1, 1, 0, "edit", None, said), (1, 2, 1, "delta", "assistant", "No"),
           (1, 3, 1, "regenerate", None, None), (1, 4, 1, "delta", None, "Yes, "), (1, 5, 1, "delta", None, said),
           (1, 5, 1, "delta", None, said), (2, 0, 0, "message", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    rendered = render(replay(events))
    read = {r.conv_id: r for r in read_back(rendered).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", said), ("assistant", "Yes, " + said)]
    assert read[1].learned == "Yes, " + said and [tuple(t) for t in read[2].turns] == [("", "")]
    assert "[INST]" not in rendered.where("conv_id = 1").first().formatted
    assert chat_digest(events).count() == 2 and chat_digest(events.where("false")).count() == 0


def test_pipeline_stages_on_odd_rows(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.where("false"), odd).count() == 0
        stage(spark, docs, odd).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs.count(), spark.read.parquet(f"{tmp_path}/{number}")
        if number < 4:
            assert docs.columns == columns and 0.9 * before < docs.count() <= before


def test_only_the_judged_row_goes(spark, tmp_path):
    draw = random.Random(9)
    item, *others = (" ".join(draw.choices(WORDS, k=40)) for _ in range(4))
    phrase = " ".join(others[0].split()[:3])  # too short to tell a leak
    spark.createDataFrame([(1, item), (2, phrase)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for i in (None, 7):
        docs = spark.createDataFrame([(i, t) for t in (item, *others, others[0] + " end")] + [(3, others[1])], "doc_id long, text string")
        left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
        assert sorted(r.text for r in left.collect()) == sorted([*others, others[0] + " end", others[1]])
        left = [(r.doc_id, r.text[:len(item) // 2]) for r in corpus_pipeline.drop_near_duplicates(spark, left, "").collect()]
        assert len(left) == 3 and (3, others[1][:len(item) // 2]) in left
