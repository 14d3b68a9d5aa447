"""Toxic passages: maximum-scoring segments of token log-odds.

Every word start and whole word is a token. Tokens that toxic documents hold
far more often than clean ones get a positive score, their log-odds under
Dirichlet priors taken from the whole corpus; all other words cost a little.
One linear scan then finds every passage whose total can't be raised by
growing or cutting it. How surprising the best passage is for a text of its
length follows an extreme-value law, which a logistic curve turns into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failsight.llm.arrow import arrow_schema, batched, small_batches
from failsight.llm.labelled import sample_labels, with_labels
from failsight.llm.words import PUNCTUATION, find_words, mix, text_slices
from failsight.session import run_folder

#: A word's first characters are a token too, as inflected and compound forms share them.
STEM = 4
#: What each word without evidence takes from a passage's score.
COST = 0.3
#: Documents' worth of prior counts, and standard errors taken off the log-odds.
PRIOR, CAUTION = 100.0, 1.0
#: Toxic documents that must hold a token for it to count, and the least log-odds: passages add up weaker evidence.
LEAST, EVIDENCE = 3, 2.0


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of whole words and of their stems, the words' byte positions, and each text's first word."""
    words = find_words(data, bounds, PUNCTUATION)
    stems = words.hashes(words.prefixes(STEM))
    return mix(words.hashes() + np.uint64(1)), stems, words.starts, words.documents


class Lexicon:
    """Tokens by hash with their scores; a table of flags answers most look-ups."""

    def __init__(self, tokens: np.ndarray, scores: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.scores = tokens[order].astype("u8"), scores[order]
        self.flags = np.zeros(1 << 20, bool)
        self.flags[self.tokens & np.uint64(len(self.flags) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known tokens stand in ``hashes``, and which they are."""
        at = np.flatnonzero(self.flags[hashes & np.uint64(len(self.flags) - 1)])
        which = np.searchsorted(self.tokens, hashes[at])
        found = self.tokens[np.minimum(which, len(self.tokens) - 1)] == hashes[at] if len(self.tokens) else at < 0
        return at[found], which[found]


def best_segments(at: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments of a text whose words at ``at`` have positive ``scores`` and whose others cost ``COST``.

    (first word, last word, total) of each, in order. A segment is kept on a
    stack with the running total before and after it, and joins an earlier one
    when that raises both (Ruzzo and Tompa's linear-time scan).
    """
    stack: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for i, score in zip(at, scores, strict=True):
        total -= COST * (i - last - 1)
        begin, before, total, last = i, total, total + score, i
        put_back: list[tuple[int, int, float, float]] = []
        while stack:
            if stack[-1][2] >= before:
                put_back.append(stack.pop())  # can't be joined, nor hide an earlier one that can
            elif stack[-1][3] >= total:
                break
            else:
                begin, _, before, _ = stack.pop()
                put_back.clear()
        stack += [*reversed(put_back), (begin, i, before, total)]
    return [(a, b, after - before) for a, b, before, after in stack]


@dataclass
class ToxicityModel:
    """``rate`` is the extreme-value law's decay; ``slope`` and ``level`` turn surprise into a probability."""

    lexicon: Lexicon
    rate: float = 1.0
    slope: float = 1.0
    level: float = 0.0

    def surprise(self, best: float, words: int) -> float:
        """Minus the log of how many segments this good chance would give in a text of ``words`` words."""
        return self.rate * best - float(np.log(max(words, 1)))


def _counted_tokens(texts: DataFrame, columns: str, lexicon: Lexicon | None = None) -> DataFrame:
    """How many documents hold each token, by the values of ``columns`` (one or none); only those of ``lexicon`` if given."""
    schema = f"token long, documents long{', ' + columns + ' int' if columns else ''}"
    arrow = arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            groups = batch[columns].to_numpy() if columns else np.zeros(batch.num_rows, int)
            for first, last, data, bounds in text_slices(batch["text"]):
                words, stems, _, documents = token_hashes(data, bounds)
                owner = np.repeat(np.arange(last - first), np.diff(documents))
                for hashes in (words, stems):
                    if lexicon:
                        at, which = lexicon.find(hashes)
                        pairs = np.unique(owner[at] * len(lexicon.tokens) + which)
                        np.add.at(seen.setdefault(0, np.zeros(len(lexicon.tokens), "i8")), pairs % len(lexicon.tokens), 1)
                        continue
                    pairs = np.unique(np.stack([hashes, owner.astype("u8")]), axis=1)
                    group = groups[first:last][pairs[1].astype("i8")]
                    for g in np.unique(group):
                        tokens, n = np.unique(pairs[0][group == g], return_counts=True)
                        yield pa.record_batch([pa.array(tokens.view("i8")), pa.array(n), pa.array(np.full(len(n), g, "i4"))],
                                              schema=arrow)
        for n in seen.values():
            yield pa.record_batch([pa.array(lexicon.tokens.view("i8")), pa.array(n)], schema=arrow)

    return (texts.select("text", *[columns] * bool(columns)).mapInArrow(count, schema)
            .groupBy("token", *[columns] * bool(columns)).agg(F.sum("documents").alias("documents")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, keep: Column, rows: int = 4000, longest: int = 20_000) -> Lexicon:
    """Token scores from up to ``rows`` labelled documents of each class and the whole corpus.

    ``keep`` chooses the rows of ``labels`` to learn from, and ``longest``
    (characters) those documents. Both bound the lexicon, which holds tokens of
    at least ``LEAST`` of these toxic documents. The priors are counted over
    all of ``docs``. Without toxic labels the lexicon is empty.
    """
    sample = sample_labels(labels, "toxic", keep, rows).select("doc_id", "label")
    learned = with_labels(docs, sample, longest)
    known = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = (float(known.get(c, 0)) for c in (1, 0))
    by_class = (_counted_tokens(learned, "label").groupBy("token")
                .agg(*[F.sum(F.when(F.col("label") == c, F.col("documents")).otherwise(0)).alias(name)
                       for c, name in ((1, "toxic"), (0, "clean"))])
                .where(F.col("toxic") >= LEAST)
                .where(F.col("toxic") * max(clean, 1.0) > 2 * F.col("clean") * toxic).orderBy("token").toPandas())
    tokens = by_class["token"].to_numpy("i8").view("u8")
    if not len(tokens):
        return Lexicon(tokens, np.empty(0))
    everywhere = {r.token: r.documents for r in _counted_tokens(docs, "", Lexicon(tokens, np.zeros(len(tokens)))).collect()}
    corpus = np.array([everywhere.get(t, 0) for t in by_class["token"]], float)
    prior = PRIOR * np.maximum(corpus, 1) / max(docs.count(), 1)
    in_toxic, in_clean = by_class["toxic"].to_numpy() + prior, by_class["clean"].to_numpy() + prior
    odds = np.log(in_toxic / (toxic + PRIOR)) - np.log(in_clean / (clean + PRIOR))
    # Not from the priors: they are tiny for rare words, which would then seem uncertain however toxic.
    scores = odds - CAUTION * np.sqrt(1 / (by_class["toxic"].to_numpy() + 1) + 1 / (by_class["clean"].to_numpy() + 1))
    return Lexicon(tokens[scores > EVIDENCE], scores[scores > EVIDENCE])


def find_passages(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``n_words``, ``best`` (the best passage's total, 0 if none) and ``passages`` of every row.

    A passage is a struct of ``start``, ``end`` (characters, end exclusive) and
    ``total``. Null and empty texts have none.
    """
    columns = "doc_id long, n_words long, best double, passages array<struct<start: long, end: long, total: double>>"
    schema = arrow_schema(columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                for first, last, data, bounds in text_slices(batch["text"]):
                    words, stems, starts, begins = token_hashes(data, bounds)
                    scores = np.zeros(len(words))
                    for hashes in (words, stems):
                        at, which = lexicon.find(hashes)
                        scores[at] = np.maximum(scores[at], lexicon.scores[which])
                    hits = np.flatnonzero(scores)
                    cuts = np.searchsorted(hits, begins)
                    for i in range(last - first):
                        own = hits[cuts[i]:cuts[i + 1]]
                        found = best_segments((own - begins[i]).tolist(), scores[own].tolist())
                        text = data[bounds[i]:bounds[i + 1]]
                        passages = []
                        for a, b, total in found:
                            start, tail = (int(starts[begins[i] + w] - bounds[i]) for w in (a, b))
                            word = bytes(text[tail:]).split(maxsplit=1)[0]
                            before, inside = (len(bytes(x).decode()) for x in (text[:start], text[start:tail]))
                            passages.append({"start": before, "end": before + inside + len(word.decode()), "total": total})
                        yield ids[first + i], int(begins[i + 1] - begins[i]), max([0.0, *(p[2] for p in found)]), passages
        return batched(documents(), schema)

    return small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(scan, columns)


def calibrate(found: DataFrame, lexicon: Lexicon, labels: DataFrame, keep: Column, rows: int = 4000) -> ToxicityModel:
    """Fit the extreme-value law and the logistic curve on ``found`` passages of up to ``rows`` labelled documents a class."""
    sample = sample_labels(labels, "toxic", keep, rows)
    known = (found.join(F.broadcast(sample), "doc_id").orderBy("doc_id")
             .select("label", "weight", "n_words", "best").toPandas())
    clean = known[known["label"] == 0]
    model = ToxicityModel(lexicon)
    # Chance gives each word of a clean text a score of -COST or, rarely, a positive one. The law's rate is where
    # the expected exponential of the score is one.
    hits = (clean["best"] > 0).sum() + 1
    chance, gain = hits / (clean["n_words"].sum() + 1e3), float(np.mean(lexicon.scores)) if len(lexicon.scores) else 1.0
    low, high = 1e-6, 50.0
    for _ in range(60):
        model.rate = (low + high) / 2
        expected = chance * np.exp(model.rate * gain) + (1 - chance) * np.exp(-COST * model.rate)
        low, high = (low, model.rate) if expected > 1 else (model.rate, high)
    x = np.array([model.surprise(b, n) for b, n in zip(known["best"], known["n_words"], strict=True)])
    y, weight = known["label"].to_numpy(float), known["weight"].to_numpy(float)
    centre, spread = (x.mean(), x.std() + 1e-3) if len(x) else (0.0, 1.0)
    inputs, fitted = np.stack([(x - centre) / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):  # Newton's method; the penalty keeps it finite if the classes don't overlap
        p = 1 / (1 + np.exp(-fitted @ inputs))
        slope = inputs @ (weight * (y - p)) - 0.1 * fitted
        fitted += np.linalg.solve((inputs * (weight * p * (1 - p))) @ inputs.T + 0.1 * np.eye(2), slope)
    model.slope = max(float(fitted[0] / spread), 0.0)
    model.level = float(fitted[1] - fitted[0] * centre / spread)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: Column) -> DataFrame:
    """Learn from the rows of ``labels`` for which ``keep`` holds and score every row of ``docs``.

    Returns ``doc_id``, ``score`` (0 to 1, higher is more toxic), ``n_words``
    and the significant ``passages``: those that chance would give fewer than
    one in a hundred texts of that length. Null and empty texts score as texts
    without any toxic word.
    """
    spark = docs.sparkSession
    lexicon = fit_toxicity(docs, labels, keep)
    path = f"{run_folder(spark, 'toxicity')}/passages"
    find_passages(docs, lexicon).write.parquet(path)
    found = spark.read.parquet(path)
    model = calibrate(found, lexicon, labels, keep)
    length = F.log(F.greatest("n_words", F.lit(1)))
    surprise = model.rate * F.col("best") - length
    significant = F.filter("passages", lambda p: model.rate * p["total"] - length > float(np.log(100)))
    return found.select("doc_id", (1 / (1 + F.exp(-(model.slope * surprise + model.level)))).alias("score"),
                        "n_words", significant.alias("passages"))
