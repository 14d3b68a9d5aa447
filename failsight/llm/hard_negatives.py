"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Both searches, for an anchor's nearest rows of its own label and for rows of
other labels below them, look for large inner products. A score at or above a
threshold means a small angle, so each component of the candidate's direction
must lie near the anchor's. Candidates stand in buckets by length, each with
its directions sorted by every coordinate. A binary search in the lists of an
anchor's largest components gives the feasible ranges; only candidates inside
all of them get an exact product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failsight.llm.vector_search import whole_numbers
from failsight.session import run_folder

#: An anchor's components whose ranges are looked up.
FOCUS = 4
#: Candidates in a bucket of similar lengths.
BUCKET = 1024
#: Pairs whose exact products are taken at once.
PAIRS = 1 << 17
#: Covers rounding in angles.
MARGIN = 1e-7


def with_component(vectors: np.ndarray) -> np.ndarray:
    """``vectors``, those without any component with a zero: that leaves their products at zero."""
    return vectors if vectors.shape[1] else np.zeros((len(vectors), 1))


class Bucket:
    """Candidates of similar length, with their directions sorted by each coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.ids, self.vectors, self.labels = ids, vectors, labels
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = directions.argsort(0, kind="stable").T
        self.sorted = np.take_along_axis(directions.T, self.order, 1)
        self.place = self.order.argsort(1)

    def feasible(self, directions: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, candidate) that can reach the score ``least`` of the anchor."""
        most = lengths * self.longest
        cosine = np.divide(least, most, out=np.where(least > 0, np.inf, -1.0), where=(most > 0) & (least >= 0)) - MARGIN
        # A threshold below zero, and a candidate without direction, say nothing about the angle.
        anchor = np.flatnonzero(cosine <= 1)
        if not len(anchor):
            return anchor, anchor
        widest = np.where(cosine[anchor] > 0, np.arccos(np.clip(cosine[anchor], -1, 1)), np.pi)[:, None]
        own = directions[anchor]
        focus = np.argsort(-np.abs(own), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(own, focus, 1), -1, 1))
        low = np.cos(np.minimum(angle + widest, np.pi)) - MARGIN
        high = np.cos(np.maximum(angle - widest, 0)) + MARGIN
        first, end = np.empty(focus.shape, "i8"), np.empty(focus.shape, "i8")
        for f in np.unique(focus):
            at = focus == f
            first[at] = np.searchsorted(self.sorted[f], low[at], "left")
            end[at] = np.searchsorted(self.sorted[f], high[at], "right")
        # The shortest range gives the candidates, the others sift them.
        shortest = (end - first).argmin(1)[:, None]
        start, size = np.take_along_axis(first, shortest, 1)[:, 0], np.take_along_axis(end - first, shortest, 1)[:, 0]
        pair = np.repeat(np.arange(len(anchor)), size)
        offset = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
        row = self.order[np.take_along_axis(focus, shortest, 1)[pair, 0], start[pair] + offset]
        for n in range(focus.shape[1]):
            place = self.place[focus[pair, n], row]
            kept = (place >= first[pair, n]) & (place < end[pair, n])
            pair, row = pair[kept], row[kept]
        return anchor[pair], row


class Wanted(NamedTuple):
    """What is looked for: the best ``k`` scores from ``low`` to ``high`` of each query; several may share an anchor."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int


class Search:
    """The best candidates offered so far for all queries of a block of anchors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, wanted: Wanted, same_label: bool):
        vectors = with_component(vectors)
        self.ids, self.vectors, self.labels, self.wanted, self.same = ids, vectors, labels, wanted, same_label
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.directions = vectors / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        self.low = wanted.low.astype("f8")
        self.query, self.vec_id, self.score = np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)
        # Queries of one anchor, beside one another: the n-th query of each anchor that has so many.
        order = np.argsort(wanted.anchor, kind="stable")
        turn = np.arange(len(order)) - np.searchsorted(wanted.anchor[order], wanted.anchor[order])
        self.turns = []
        for n in range(turn.max(initial=-1) + 1):
            of_anchor = np.full(len(ids), -1)
            of_anchor[wanted.anchor[order[turn == n]]] = order[turn == n]
            self.turns.append(of_anchor)

    def offer(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        """Take in candidates; those of one label stand together, the longest first."""
        vectors = with_component(vectors)
        order = np.lexsort((-np.linalg.norm(vectors, axis=1), labels))
        ids, vectors, labels = ids[order], vectors[order], labels[order]
        ends = [*(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
        for start, end in zip([0, *ends], ends):
            anchors = np.flatnonzero((self.labels == labels[start]) == self.same)
            for a in range(start, end, BUCKET):
                b = min(a + BUCKET, end)
                bucket = Bucket(ids[a:b], vectors[a:b], labels[a:b])
                step = max(1, PAIRS // (b - a))
                for n in range(0, len(anchors), step):
                    self._compare(bucket, anchors[n:n + step])

    def _compare(self, bucket: Bucket, anchors: np.ndarray) -> None:
        least = np.full(len(self.ids), np.inf)
        np.minimum.at(least, self.wanted.anchor, self.low)
        anchors = anchors[least[anchors] < np.inf]
        pair, row = bucket.feasible(self.directions[anchors], self.lengths[anchors], least[anchors])
        anchor = anchors[pair]
        score = np.einsum("ij,ij->i", self.vectors[anchor], bucket.vectors[row])
        other = bucket.ids[row] != self.ids[anchor]
        found = [(self.query, self.vec_id, self.score)]
        for of_anchor in self.turns:
            query = of_anchor[anchor]
            kept = np.flatnonzero(other & (query >= 0) & (score >= self.low[query]) & (score <= self.wanted.high[query]))
            found.append((query[kept], bucket.ids[row[kept]], score[kept]))
        if any(len(f[0]) for f in found[1:]):
            self._keep_best(*map(np.concatenate, zip(*found)))

    def _keep_best(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        rank = np.arange(len(order)) - np.searchsorted(query, query)
        kept = order[rank < self.wanted.k]
        self.query, self.vec_id, self.score = query[rank < self.wanted.k], vec_id[kept], score[kept]
        last = rank == self.wanted.k - 1
        self.low[query[last]] = np.maximum(self.low[query[last]], score[order[last]])


def _best(usable: DataFrame, block: list[tuple], wanted: Wanted, same_label: bool, scale: float) -> DataFrame:
    """``query``, ``vec_id``, ``score`` and ``rank`` of what is wanted for the anchors of ``block``, among all rows."""
    ids, labels = (np.array([b[n] for b in block], "i8") for n in (0, 2))
    vectors = np.array([b[1] for b in block], "f8").reshape(len(block), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(ids, vectors, labels, wanted, same_label)
        for batch in batches:
            for own, candidates, rows in whole_numbers_with_labels(batch, scale):
                if candidates.shape[1] == vectors.shape[1]:
                    found.offer(own, candidates, rows)
        yield pa.record_batch([pa.array(found.query.astype("i4")), pa.array(found.vec_id), pa.array(found.score.astype("i8"))],
                              ["query", "vec_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (usable.mapInArrow(search, "query int, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted.k))


def whole_numbers_with_labels(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors (scaled and rounded down) and labels for each length of vector in the batch."""
    places = pa.record_batch([pa.array(np.arange(batch.num_rows)), batch["embedding"]], ["vec_id", "embedding"])
    ids, labels = (batch[c].to_numpy().astype("i8") for c in ("vec_id", "label"))
    for rows, vectors in whole_numbers(places, scale):
        yield ids[rows], vectors, labels[rows]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: float = 256.0, block: int = 4096) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score nearly as high.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Scores are inner products of components ``floor(scale * x)``;
    higher ones come first, ties by smaller ``vec_id``. Positives are the best
    other rows of the anchor's label. Negatives are the best rows of other
    labels with a score of at least ``percent`` % of the positive's and not
    above it. A positive that scores below zero has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector, or with null or non-finite components, take no part, and vectors
    only meet those of their own length. Repeated rows count as often as they
    stand, as anchors once; rows that share an id are never each other's
    positives. An empty table gives an empty result.

    Anchors go to the tasks about ``block`` at a time, whatever their number;
    for each block all rows are read twice, by as many tasks as hold them.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~broken)
              .select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long")))
    anchors = usable.where(is_anchor).distinct().withColumn("size", F.size("embedding"))
    path = f"{run_folder(spark, 'hard_negatives')}/found"
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(path)
    for size, count in sorted((r["size"], r["count"]) for r in anchors.groupBy("size").count().collect()):
        blocks = -(-count // block)
        for number in range(blocks):
            dealt = F.pmod(F.xxhash64("vec_id", "embedding", "label"), F.lit(blocks)) == number
            whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
            own = [tuple(r) for r in anchors.where((F.col("size") == size) & dealt).select("vec_id", whole, "label").collect()]
            every = np.arange(len(own))
            found = _best(usable, own, Wanted(every, np.full(len(own), -np.inf), np.full(len(own), np.inf), positives),
                          True, scale).where("score >= 0").collect()
            if not found:
                continue
            score = np.array([f.score for f in found])
            wanted = Wanted(np.array([f["query"] for f in found]), -(-percent * score // 100), score, negatives)
            pairs = spark.createDataFrame([(n, own[f["query"]][0], f.vec_id, f.score) for n, f in enumerate(found)],
                                          "query int, anchor_id long, positive_id long, positive_score long")
            (_best(usable, own, wanted, False, scale).withColumnRenamed("score", "negative_score")
             .join(F.broadcast(pairs), "query")  # at most `positives` for each anchor of the block
             .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", "negative_score")
             .write.mode("append").parquet(path))
    return spark.read.schema(result).parquet(path)
