"""Personal data: fixed patterns, and a semi-Markov random field for what they miss.

The patterns find well-formed e-mail and IP addresses, card and phone numbers.
Around digits and at signs that they leave open, a semi-Markov conditional
random field scores whole spans (their shape, digits, checksum and neighbours)
and chooses boundaries and types jointly. It learns from spans the patterns
found, also rewritten the way people disguise them, and from quoted keys.
"""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failsight.llm.arrow import arrow_schema, batched, rows, small_batches

KINDS = ("email", "ip", "card", "phone")
#: What the random field adds; ``similar_`` kinds are written unlike the patterns.
ADDED = ("similar_email", "similar_card", "similar_phone", "secret")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from the at signs, so a long run of letters costs no repeated search."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """All well-formed personal data, by start and then kind."""
    found = list(emails(text)) if "@" in text else []
    for m in CARD.finditer(text):
        digits = digits_of(m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m.group().split("."))]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits_of(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
#: What a span that the patterns leave open may hold: four digits in a row or six in groups, a disguised at sign, a long key.
OPEN = re.compile(r"[0-9]{4}|[0-9](?:[ ()./-]{0,3}[0-9]){5}|@|\b(?:at|AT)\b(?=.{1,40}\b(?:dot|DOT)\b)|[A-Za-z0-9]{20}")
#: Tokens in the longest span.
LONGEST = 11


def features(text: str, tokens: list[tuple[int, int]], a: int, b: int) -> list[str]:
    """Features of the span from token ``a`` up to token ``b``, apart from its type."""
    span = text[tokens[a][0]:tokens[b - 1][1]]
    digits = digits_of(span)
    key = max((len(t) for t in re.findall(r"[A-Za-z0-9]+", span)), default=0)
    mixed = bool(digits) and any(c.isalpha() for c in span)
    size = next(n for n in (0, 3, 8, 11, 15, 19, 1 << 60) if len(digits) <= n)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))[:24]
    return [f"shape {shape}", f"digits {size} {'mixed' if mixed else 'pure'}", f"key {min(key // 8, 4)} {mixed}",
            f"checked {12 <= len(digits) <= 19 and luhn(digits)}", f"ends {span[0].isalnum()} {span[-1].isalnum()}",
            f"before {text[slice(*tokens[a - 1])].lower()[:12] if a else ''}", f"tokens {min(b - a, 6)}",
            f"open {bool(OPEN.search(span))}"]


class RandomField:
    """Weights of (type, feature) and of neighbouring types; type 0 is ordinary text, one token at a time."""

    def __init__(self, types: tuple[str, ...] = ADDED):
        self.types = ("", *types)
        self.weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(self.types)))
        self.follows = np.zeros((len(self.types), len(self.types)))

    def segments(self, text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[str]]]:
        """Spans that may be an entity or, if one token long, ordinary text, by their first token."""
        for a in range(len(tokens)):
            for b in range(a + 1, min(a + LONGEST, len(tokens)) + 1):
                if b == a + 1 or OPEN.search(text, tokens[a][0], tokens[b - 1][1]):
                    yield a, b, features(text, tokens, a, b)

    def _scores(self, named: list[str], length: int) -> np.ndarray:
        total = sum((self.weights[f] for f in named if f in self.weights), np.zeros(len(self.types)))
        return total if length == 1 else np.append(-np.inf, total[1:])

    def decode(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best segmentation: (first token, end, type) of each segment."""
        n, kinds = len(tokens), len(self.types)
        best = np.full((n + 1, kinds), -np.inf)
        best[0, 0] = 0
        back = np.zeros((n + 1, kinds, 2), "i4")
        for a, b, named in self.segments(text, tokens):
            before = best[a][:, None] + self.follows
            score = before.max(0) + self._scores(named, b - a)
            for t in np.flatnonzero(score > best[b]):
                best[b, t] = score[t]
                back[b, t] = a, before[:, t].argmax()
        at, kind, path = n, int(best[n].argmax()), []
        while at:
            start, previous = back[at, kind].tolist()
            path.append((start, at, kind))
            at, kind = start, previous
        return path[::-1]

    def learn(self, examples: list[tuple[str, list[Span]]], epochs: int = 6, seed: int = 3) -> None:
        """Fit by gradient steps on the likelihood of each example's best segmentation against the known one."""
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(self.types)))
        order, step = random.Random(seed), 0
        for _ in range(epochs):
            order.shuffle(examples)
            for text, spans in examples:
                tokens = [m.span() for m in TOKEN.finditer(text)]
                true, at = [], 0
                while at < len(tokens):
                    span = next((s for s in spans if s[0] <= tokens[at][0] < s[1]), None)
                    end = at + 1
                    while span and end < len(tokens) and tokens[end][0] < span[1]:
                        end += 1
                    true.append((at, end, self.types.index(span[2]) if span else 0))
                    at = end
                step += 1
                guess = self.decode(text, tokens)
                for path, sign in ((true, 1.0), (guess, -1.0)) if guess != true else ():
                    for (a, b, kind), previous in zip(path, [0, *(p[2] for p in path)], strict=False):
                        self.follows[previous, kind] += sign
                        for f in features(text, tokens, a, b):
                            self.weights[f][kind] += sign
                            totals[f][kind] += sign * step
        for f, total in totals.items():  # the mean over all steps varies less than the last weights
            self.weights[f] = self.weights[f] - total / (step + 1)


def windows(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Character ranges that hold every span around an open place outside the ``known`` spans; none overlap."""
    begin, reach, taken = 0, -1, iter(known)
    span = next(taken, None)
    for m in OPEN.finditer(text):
        while span and span[1] <= m.start():
            span = next(taken, None)
        if span and span[0] <= m.start():
            continue
        left = [t.start() for t in TOKEN.finditer(text, max(0, m.start() - 400), m.start())][-LONGEST:]
        right = TOKEN.finditer(text, m.start(), min(len(text), m.start() + 400))
        start, end = (left or [m.start()])[0], max(t.end() for _, t in zip(range(LONGEST), right))
        if start > reach:
            if reach > 0:
                yield begin, reach
            begin = start
        reach = max(reach, end)
    if reach > 0:
        yield begin, reach


SECRET = re.compile(r"[\"']([A-Za-z0-9+/_-]{20,})[\"']")


def disguised(text: str, kind: str) -> str:
    """A well-formed span as people write it to escape patterns."""
    if kind == "email":
        return text.replace("@", " at ").replace(".", " dot ")
    return text.lstrip("+") if kind == "phone" else text[:-1] + str((int(text[-1]) + 1) % 10)


def examples_of(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Short passages with known spans, taken from a text's well-formed data, secrets and plain numbers."""
    known = pattern_spans(text)
    for a, b, kind in known:
        if kind != "ip":
            left, span, right = text[max(0, a - 30):a], disguised(text[a:b], kind), text[b:b + 20]
            yield left + span + right, [(len(left), len(left) + len(span), f"similar_{kind}")]
    for a, b in windows(text, known):
        part = text[a:min(b, a + 200)]
        yield part, [(*m.span(1), "secret") for m in SECRET.finditer(part)]


def fit_random_field(docs: DataFrame, documents: int = 1500, longest: int = 20_000) -> RandomField:
    """Learn from up to ``documents`` texts with digits, chosen by a hash of the text, of up to ``longest`` characters."""
    chosen = (docs.select("text").where((F.length("text") <= longest) & F.col("text").rlike(r"[0-9]{4}|@"))
              .orderBy(F.xxhash64("text"), "text").limit(documents).collect())
    field = RandomField()
    field.learn([e for r in chosen for e in list(examples_of(r.text))[:20]])
    return field


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """``doc_id`` and ``found`` for every row: structs of ``kind``, ``start`` and ``end`` (characters, end exclusive).

    Spans stand by start, then kind. Spans of the patterns (``KINDS``) are all
    there; the random field's (``ADDED``) never overlap them. Null and empty
    texts have none.
    """
    columns = "doc_id long, found array<struct<kind: string, start: long, end: long>>"
    schema = arrow_schema(columns)
    weights = {f: w for f, w in field.weights.items() if w.any()}, field.follows

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RandomField()
        own.weights.update(weights[0])
        own.follows = weights[1]
        order = {k: n for n, k in enumerate((*KINDS, *ADDED))}

        def documents() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                found = pattern_spans(text) if text else []
                added = []
                for a, b in windows(text or "", sorted(found)):
                    part = text[a:b]
                    tokens = [m.span() for m in TOKEN.finditer(part)]
                    for first, end, kind in own.decode(part, tokens):
                        span = a + tokens[first][0], a + tokens[end - 1][1]
                        if kind and not any(s[0] < span[1] and span[0] < s[1] for s in found):
                            added.append((*span, own.types[kind]))
                spans = sorted(found + added, key=lambda s: (s[0], order[s[2]], s[1]))
                yield doc_id, [{"kind": k, "start": s, "end": e} for s, e, k in spans]
        return batched(documents(), schema)

    return small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(find, columns)
