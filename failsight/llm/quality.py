"""Text quality: a small convolutional network over bytes.

Learned filters slide over every byte of a text. The strongest response of
each filter is taken in every chunk, and a document's chunks are combined by
their maximum and their mean into one probability. Chunks overlap by a filter's
width, so no position is missed, however long the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failsight.llm.labelled import sample_labels, with_labels
from failsight.llm.words import text_slices

WIDTH, FILTERS, CODE, CHUNK = 5, 12, 8, 256


@dataclass
class Network:
    """Byte codes, filters over them, and the weights that combine pooled responses."""

    codes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    level: np.ndarray

    @classmethod
    def random(cls, seed: int) -> Network:
        draw = np.random.default_rng(seed).normal
        return cls(draw(0, 0.5, (256, CODE)), draw(0, 0.4, (WIDTH, CODE, FILTERS)), np.zeros(FILTERS),
                   draw(0, 0.3, 2 * FILTERS), np.zeros(1))

    def parts(self) -> list[np.ndarray]:
        return [self.codes, self.filters, self.bias, self.out, self.level]

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Each filter's response at each position; ``data`` is followed by ``WIDTH - 1`` more bytes."""
        tables = (self.codes @ self.filters).astype("f4")
        total = tables[0][data[:len(data) - WIDTH + 1]]
        for j in range(1, WIDTH):
            total += tables[j][data[j:len(data) - WIDTH + 1 + j]]
        return total

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of each text that lies in ``data``; an empty text counts as a zero byte."""
        padded, begins = pad(data, bounds)
        chunks, documents = chunk_starts(begins)
        peaks = np.empty((len(chunks), FILTERS), "f4")
        step = 1 << 6
        for a in range(0, len(chunks), step):  # a part that fits the processor's cache
            end = chunks[a + step] if a + step < len(chunks) else begins[-1]
            peaks[a:a + step] = np.maximum.reduceat(self.respond(padded[chunks[a]:end + WIDTH - 1]),
                                                    chunks[a:a + step] - chunks[a])
        return sigmoid(combine(np.maximum(peaks + self.bias, 0), documents) @ self.out + self.level)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def pad(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with ``WIDTH`` zero bytes after each, and where they begin."""
    sizes = np.diff(bounds)
    begins = np.append(0, np.cumsum(sizes + WIDTH))
    padded = np.zeros(begins[-1] + WIDTH, "u1")
    padded[np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * WIDTH, sizes)] = data
    return padded, begins


def chunk_starts(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start, and the first chunk of each text."""
    counts = -(-np.diff(begins) // CHUNK)
    first = np.append(0, np.cumsum(counts))
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(begins[:-1], counts) + within * CHUNK, first


def combine(peaks: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """The maximum and the mean of each document's chunks."""
    return np.hstack([np.maximum.reduceat(peaks, documents[:-1]),
                      np.add.reduceat(peaks, documents[:-1]) / np.diff(documents)[:, None]])


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, epochs: int = 14, batch: int = 64,
        seed: int = 1) -> Network:
    """Train on whole texts by stochastic gradients (Adam) of the weighted cross-entropy."""
    net = Network.random(seed)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in net.parts()]
    order, step = np.random.default_rng(seed), 0
    encoded = [np.frombuffer(t.encode(), "u1") for t in texts]
    for epoch in range(epochs):
        shuffled = order.permutation(len(texts))
        for a in range(0, len(texts), batch):
            rows = shuffled[a:a + batch]
            own = [encoded[i] for i in rows]
            gradients = _gradients(net, np.concatenate(own), np.append(0, np.cumsum([len(x) for x in own])),
                                   labels[rows], weights[rows])
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for p, g, m in zip(net.parts(), gradients, moments, strict=True):
                g = g + 1e-4 * p
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                p -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return net


def _gradients(net: Network, data: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
               weights: np.ndarray) -> list[np.ndarray]:
    padded, begins = pad(data, bounds)
    chunks, documents = chunk_starts(begins)
    response = net.respond(padded[:begins[-1] + WIDTH - 1])
    ends = np.append(chunks[1:], begins[-1])
    where = np.array([response[a:b].argmax(0) + a for a, b in zip(chunks, ends, strict=True)])
    raw = np.take_along_axis(response, where, 0) + net.bias
    peaks = np.maximum(raw, 0)
    features = combine(peaks, documents)
    error = weights * (sigmoid(features @ net.out + net.level) - labels) / weights.sum()

    top, mean = np.split(error[:, None] * net.out, 2, axis=1)
    counts = np.diff(documents)
    best = peaks == np.repeat(features[:, :FILTERS], counts, axis=0)
    back = (np.repeat(top, counts, axis=0) * best + np.repeat(mean / counts[:, None], counts, axis=0)) * (raw > 0)
    # Only the window of each peak has a gradient.
    codes, filters = np.zeros_like(net.codes), np.zeros_like(net.filters)
    for j in range(WIDTH):
        seen = padded[where + j]
        by_byte = np.zeros((256, FILTERS))
        np.add.at(by_byte, (seen, np.arange(FILTERS)), back)
        filters[j] = net.codes.T @ by_byte
        codes += by_byte @ net.filters[j].T
    return [codes, filters, back.sum(0), features.T @ error, error.sum(keepdims=True)]


def fit_quality(docs: DataFrame, labels: DataFrame, keep: Column, rows: int = 2000, longest: int = 20_000) -> Network:
    """Fit the network on up to ``rows`` labelled documents of each class.

    ``keep`` chooses the rows of ``labels`` to learn from. Only documents of
    at most ``longest`` characters are learned from, which bounds what the
    driver holds; scoring has no such limit. With labels of one class only,
    scores lean to that class; without labels they are 0.5.
    """
    learned = with_labels(docs, sample_labels(labels, "quality", keep, rows), longest).orderBy("doc_id").toPandas()
    if learned.empty:
        blank = Network.random(0)
        blank.out[:] = 0
        return blank
    return fit(learned["text"].tolist(), learned["label"].to_numpy(float), learned["weight"].to_numpy(float))


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(data, bounds) for _, _, data, bounds in text_slices(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate([*scores, np.empty(0)]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
