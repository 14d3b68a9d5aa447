"""Exact nearest vectors by inner product, pruned with segment statistics.

Cut two vectors into segments. Their inner product is at most the sum over
segments of ``length * (mean * mean + deviation * deviation)``. With few
segments that bound is cheap, with more it is tight. Candidates are dropped
coarse to fine, and only survivors get an exact product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failsight.session import run_folder

#: Segments at each resolution, coarse to fine.
RESOLUTIONS = (4, 16)
#: Candidates compared at once with a block of queries.
STEP = 512


def whole_numbers(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, scaled and rounded down, for each length of vector in the batch."""
    vectors = batch["embedding"]
    lengths, ids = vectors.value_lengths().to_numpy(), batch["vec_id"].to_numpy()
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype("f8"))
    ends = np.cumsum(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], values[(ends[rows] - length)[:, None] + np.arange(length)]


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Numbers whose products sum to the upper bound of an inner product."""
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    root = [np.sqrt(max(p.shape[1], 1)) for p in parts]
    means = [p.sum(1) / max(p.shape[1], 1) for p in parts]
    spreads = [np.sqrt(np.maximum((p * p).sum(1) / max(p.shape[1], 1) - m * m, 0)) for p, m in zip(parts, means, strict=True)]
    return np.stack([*(m * r for m, r in zip(means, root, strict=True)),
                     *(s * r for s, r in zip(spreads, root, strict=True))], axis=1)


class Found(NamedTuple):
    """Pairs of a query (its place in the block) and a candidate, best first within each query."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> Found:
        order = np.lexsort((self.vec_id, -self.score, self.query))
        query = self.query[order]
        rank = np.arange(len(order)) - np.searchsorted(query, query)
        return Found(*(x[order[rank < k]] for x in self))


class Search:
    """The best ``k`` of all candidates offered so far, for a block of queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [statistics(vectors, s) for s in RESOLUTIONS]
        self.found = Found(np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0))
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for a in range(0, len(ids), STEP):
            own, part = ids[a:a + STEP], vectors[a:a + STEP]
            stats = [statistics(part, s) for s in RESOLUTIONS]
            # The margin covers rounding, so a bound never drops a true neighbour.
            margin = 1e-9 * np.linalg.norm(self.vectors, axis=1) * np.linalg.norm(part, axis=1).max(initial=0) + 1e-6
            least = self.least - margin
            query, row = np.nonzero((self.levels[0] @ stats[0].T >= least[:, None]) & (self.ids[:, None] != own))
            for level, fine in zip(self.levels[1:], stats[1:], strict=True):
                kept = np.einsum("ij,ij->i", level[query], fine[row]) >= least[query]
                query, row = query[kept], row[kept]
            score = np.einsum("ij,ij->i", self.vectors[query], part[row])
            kept = score >= self.least[query]
            self.found = Found(*(np.append(x, y) for x, y in zip(
                self.found, (query[kept], own[row[kept]], score[kept]), strict=True))).best(self.k)
            full = np.flatnonzero(np.bincount(self.found.query, minlength=len(self.ids)) == self.k)
            last = np.searchsorted(self.found.query, full, "right") - 1
            self.least[full] = self.found.score[last]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
                    block: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers), whose
    components count as ``floor(scale * x)``; rows for which ``is_query`` holds
    are the queries, all other rows their candidates. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, and all candidates if there are
    fewer than ``k``. Rows with a null id, a null vector or a null or
    non-finite component take no part. Vectors are compared with those of
    their own length. Rows that share an id are never each other's neighbours;
    as queries, equal ones count once and differing ones are ranked apart.

    Queries go to the tasks about ``block`` at a time, whatever their number,
    and each block reads the candidates once.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~broken)
    candidates = usable.select(F.col("vec_id").cast("long"), "embedding")
    queries = usable.where(is_query).select(F.col("vec_id").cast("long"), "embedding").distinct()
    blocks = -(-queries.count() // block)
    path = f"{run_folder(spark, 'vector_search')}/neighbours"
    result = "block int, query int, query_id long, vec_id long, score long"
    spark.createDataFrame([], result).write.parquet(path)
    for number in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)) == number).toArrow().combine_chunks()

        def search(batches: Iterator[pa.RecordBatch], own: pa.Table = own) -> Iterator[pa.RecordBatch]:
            # Queries of one length are numbered on from those of the lengths before it.
            searches: dict[int, tuple[int, Search]] = {}
            first = 0
            for batch in own.to_batches():
                for ids, block_vectors in whole_numbers(batch, scale):
                    searches[block_vectors.shape[1]] = first, Search(ids, block_vectors, k)
                    first += len(ids)
            for batch in batches:
                for ids, candidates in whole_numbers(batch, scale):
                    if candidates.shape[1] in searches:
                        searches[candidates.shape[1]][1].offer(ids, candidates)
            for first, s in searches.values():
                yield pa.record_batch([pa.array((s.found.query + first).astype("i4")), pa.array(s.ids[s.found.query]),
                                       pa.array(s.found.vec_id), pa.array(s.found.score.astype("i8"))],
                                      ["query", "query_id", "vec_id", "score"])

        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        (candidates.mapInArrow(search, "query int, query_id long, vec_id long, score long")
         .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
         .select(F.lit(number).alias("block"), "query", "query_id", "vec_id", "score")
         .write.mode("append").parquet(path))
    ranked = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return spark.read.parquet(path).select("query_id", F.row_number().over(ranked).alias("rank"), "vec_id", "score")
