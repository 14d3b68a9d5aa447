"""Repeated lines are found as by comparing every line with all earlier ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from failsight.llm.line_dedup import counts_allow, drop_repeated_lines, letter_counts


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(docs: list[tuple], edits: int, least: int) -> dict[int, str]:
    """Comparing every pair; ``docs`` in order of their ids."""
    lines = [(i, n, line.strip(" ").lower()) for i, text in docs if text is not None
             for n, line in enumerate(text.split("\n")) if len(line.strip(" ")) >= least or len(line.split()) > 2]
    first: dict[str, int] = {}
    for at, (_, _, line) in enumerate(lines):
        first.setdefault(line, at)
    gone = {(i, n) for at, (i, n, line) in enumerate(lines)
            if first[line] != at or any(
                first[o] < at and min(len(o), len(line)) >= least and distance(o, line) <= edits for o in first if o != line)}
    return {i: None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone)
            for i, text in docs}


def edited(line: str, edits: int, draw: random.Random) -> str:
    letters = list(line)
    for _ in range(edits):
        at = draw.randrange(len(letters))
        letters[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "é"])
    return "".join(letters)


def test_like_brute_force(spark):
    draw = random.Random(5)
    base = ["".join(draw.choice("abcdé ") for _ in range(draw.randint(8, 24))) for _ in range(25)]
    lines = [*base, "Short", "", "i a m", "I a m ", "i a n", "  A padded LINE of text  ", "a padded line of text"]
    texts = ["\n".join(edited(x, draw.randint(0, 3), draw) if len(x) > 7 else x for x in draw.choices(lines, k=6))
             for _ in range(60)]
    docs = [*enumerate(texts), (60, None), (61, ""), (62, texts[3]), (63, "x" * 40_000), (64, "x" * 40_001)]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, name string")
    for edits in (1, 2):
        found = drop_repeated_lines(frame, edits=edits, least=8)
        assert found.columns == [*frame.columns, "dropped_lines"]
        assert {r.doc_id: r.text for r in found.collect()} == brute_force(docs[:63], edits, 8) | {
            63: "x" * 40_000, 64: ""}


def test_longer_lines_may_have_more_edits(spark):
    draw = random.Random(8)
    texts = []
    for length in (*range(30, 36), *range(56, 64), *range(86, 98), 150, 331):
        line = "".join(draw.choices("abcdefghijklmnopé", k=length))
        texts.append(line)
        for edits in (1, 2, 3, 4):
            texts += [edited(line, edits, draw) for _ in range(6)]
    # Only lines of one family are alike, so each is compared with those before it.
    kept = []
    for at, line in enumerate(texts):
        family = texts[at - at % 25:at]
        limit = lambda other, line=line: max(1, min(3, min(len(line), len(other)) // 30))
        kept.append(len(line) < 30 or not any(len(o) >= 30 and distance(o, line) <= limit(o) for o in family))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {i: t if k else "" for i, (t, k) in enumerate(zip(texts, kept, strict=True))}
    word = "the gate at the north end of the old harbour will be closed for repairs until the {} week of the spring season"
    pair = spark.createDataFrame([(1, word.format("last")), (2, word.format("first"))], "doc_id long, text string")
    assert {r.doc_id: r.dropped_lines for r in drop_repeated_lines(pair).collect()} == {1: 0, 2: 1}


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    line = "a line that is long enough to count as one"
    rows = drop_repeated_lines(spark.createDataFrame([(None, line), (1, line), (1, line)], schema)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, line), (1, ""), (1, "")]


def test_missing_and_shared_ids(spark):
    line, other = "a line that is long enough to count as one", "quite another text, which stands nowhere else"
    for i in (None, 7):
        docs = spark.createDataFrame([(1, line), (i, f"{line}\n{other}"), (i, f"{other[::-1]}\n{line}"), (i, other.upper()[::2] * 2)],
                                     "doc_id long, text string")
        assert sum(r.dropped_lines for r in drop_repeated_lines(docs).collect()) == 2
        kept = "\n".join(r.text for r in drop_repeated_lines(docs).collect())
        assert all(kept.count(x) == 1 for x in (line, other, other[::-1], other.upper()[::2] * 2))


def test_letter_counts_tell_how_far_lines_are_apart(spark):
    lines = spark.range(41).select("id", F.repeat(F.lit("e"), F.col("id").cast("int")).alias("one"), F.lit("").alias("two"))
    counted = lines.select("id", letter_counts(F.col("one")).alias("one"), letter_counts(F.col("two")).alias("two"))
    for edits in range(4):
        near = {r.id for r in counted.where(counts_allow("one", "two", F.lit(edits))).collect()}
        assert near == {n for n in range(41) if min(n % 16, -n % 16) <= 2 * edits}
