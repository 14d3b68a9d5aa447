"""Nearest-centroid clustering that compares most vectors with one centroid only.

Every vector keeps a lower bound of its distance to all centroids but its own.
While its own centroid is nearer than that, nothing else needs to be looked at.
When centroids move, the bound has to be loosened, and the usual amount is the
whole way that a centroid went. But a cluster is a ball, and only vectors
straight behind the moved centroid see it come nearer by its whole way. The
plane through the ball's centre and the centroid's old and new place shows how
little the others see of it (``approach``), so bounds stay tight for longer.
Vectors whose bound no longer decides are compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failsight.llm.arrow import arrow_schema
from failsight.session import run_folder

#: Components may reach this value, so that squared distances of 64 of them are exact in doubles.
LARGEST = 1 << 22
#: Covers rounding in bounds.
MARGIN = 1e-6


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """At most how much nearer any point of a ball gets to a centroid that moves from ``old`` to ``new``.

    Points that get nearer by ``s`` lie on a branch of a hyperbola around
    ``new``, hence within its asymptotes: a cone from the middle of the way,
    whose half angle has the cosine ``s / way``. So the smallest angle under
    which the ball is seen from there bounds ``s``.
    """
    way = np.linalg.norm(new - old)
    to_ball = centre - (old + new) / 2
    away = np.linalg.norm(to_ball)
    if way == 0 or away <= radius:
        return float(way)
    angle = np.arccos(np.clip(to_ball @ (new - old) / (away * way), -1, 1)) - np.arcsin(radius / away)
    return float(way * np.clip(np.cos(max(angle, 0.0)), 0, 1))


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, by how much its vectors' bounds fall when the centroids ``old`` become ``new``."""
    others = [[j for j in range(len(old)) if j != i] for i in range(len(old))]
    return np.array([max((approach(old[i], radii[i], old[j], new[j]) for j in js), default=0.0) + MARGIN
                     for i, js in enumerate(others)])


def assign(vectors: np.ndarray, cluster: np.ndarray, bound: np.ndarray,
           centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Clusters, squared distances and bounds of ``vectors``, and how many had to be compared with all centroids."""
    distance = np.square(vectors - centroids[cluster]).sum(1)
    unsure = np.flatnonzero(np.sqrt(distance) >= bound - MARGIN)
    cluster, bound = cluster.copy(), bound.copy()
    for rows in np.array_split(unsure, -(-len(unsure) // 1024) or 1):
        # |v - c|² = |v|² - 2vc + |c|², exact as all numbers are whole and below 2^53.
        part = vectors[rows]
        squares = np.square(part).sum(1)[:, None] - 2 * part @ centroids.T + np.square(centroids).sum(1)
        nearest = squares.argmin(1)
        cluster[rows], distance[rows] = nearest, squares[np.arange(len(rows)), nearest]
        squares[np.arange(len(rows)), nearest] = np.inf
        bound[rows] = np.sqrt(squares.min(1, initial=np.inf))
    return cluster, distance, bound, len(unsure)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: float = 256.0,
                    seed: int = 2) -> DataFrame:
    """Put each vector of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored) into one of ``k`` clusters.

    Components count as ``floor(scale * x)``. The first centroids are the
    ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, rows without an
    id last, rows of one id by their components. Each round puts every vector
    to its nearest centroid (ties: the smaller number) and moves each centroid
    to the mean of its vectors, rounded down; one without vectors stays. A last
    pass assigns all vectors once more. All of this is exact.

    Returns a row for each vector: ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (its sums over the cluster
    and over all) and ``centroid_sha256`` (of the final centroid's components,
    joined by commas). Null vectors, those of another length and those with
    null, non-finite or huge components (beyond 2^22 when scaled) are left out.
    Repeated rows count as often as they stand; fewer than ``k`` vectors give
    as many clusters, and an empty table an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "centroids")
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("int"))
    fits = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) * scale < LARGEST)
    # ``when`` keeps the cast away from components that don't fit.
    usable = F.when((F.size("embedding") == dimensions) & F.forall("embedding", fits), whole)
    (vectors.select(F.col("vec_id").cast("long"), usable.alias("vector")).where(F.col("vector").isNotNull())
     .select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("bound")).write.parquet(f"{folder}/0"))
    stored = spark.read.parquet(f"{folder}/0")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], "f8").reshape(-1, dimensions)
    k = len(centroids)

    # A task's rows are its vectors, then a row of sums for each of its clusters: one pass serves both.
    columns = ("vec_id long, vector array<int>, cluster int, distance long, bound double, "
               "members long, sums array<long>, inertia long, farthest long")
    schema = arrow_schema(columns)
    for number in range(rounds + 1):
        fall = loosening(before, centroids, radii) if number else np.zeros(k)

        def step(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids,
                 fall: np.ndarray = fall) -> Iterator[pa.RecordBatch]:
            members, inertia, farthest = (np.zeros(k, "i8") for _ in range(3))
            sums = np.zeros((k, dimensions), "i8")
            for batch in batches:
                x = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
                old = batch["cluster"].to_numpy()
                cluster, distance, bound, _ = assign(x.astype("f8"), old, batch["bound"].to_numpy() - fall[old], centroids)
                distance = distance.astype("i8")
                members += np.bincount(cluster, minlength=k)
                sums += ((cluster == np.arange(k)[:, None]).astype("f8") @ x).astype("i8")
                np.add.at(inertia, cluster, distance)
                np.maximum.at(farthest, cluster, distance)
                none = [pa.nulls(len(x), f.type) for f in list(schema)[5:]]
                yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(cluster.astype("i4")), pa.array(distance),
                                       pa.array(bound), *none], schema=schema)
            own = np.flatnonzero(members)
            yield pa.record_batch([pa.nulls(len(own), pa.int64()), pa.nulls(len(own), schema.field("vector").type),
                                   pa.array(own.astype("i4")), pa.nulls(len(own), pa.int64()), pa.nulls(len(own), pa.float64()),
                                   pa.array(members[own]), pa.array(sums[own].tolist(), schema.field("sums").type),
                                   pa.array(inertia[own]), pa.array(farthest[own])], schema=schema)

        stored.select("vec_id", "vector", "cluster", "bound").mapInArrow(step, columns).write.parquet(f"{folder}/{number + 1}")
        passed = spark.read.parquet(f"{folder}/{number + 1}")
        stored = passed.where("members is null")
        totals = passed.where("members is not null").groupBy("cluster").agg(
            F.sum("members").alias("members"), F.sum("inertia").alias("inertia"), F.max("farthest").alias("farthest"),
            F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(dimensions))).alias("sums")).collect()
        before, radii = centroids, np.zeros(k)
        if number < rounds:
            centroids = centroids.copy()
            for t in totals:
                radii[t.cluster] = np.sqrt(t.farthest) + MARGIN
                centroids[t.cluster] = [s // t.members for s in t.sums]

    digest = [sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    final = spark.createDataFrame([(t.cluster, t.inertia, sum(u.inertia for u in totals), digest[t.cluster]) for t in totals],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return stored.select("vec_id", "cluster", "distance").join(F.broadcast(final), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
