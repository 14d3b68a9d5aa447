"""Clusters and hard negatives equal those of comparing everything with everything."""

from __future__ import annotations

from hashlib import sha256
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from failsight.llm.centroids import approach, assign, cluster_vectors, loosening
from failsight.llm.hard_negatives import mine_hard_negatives

ODD = [None, [], [1.0] * 5, [None] + [0.5] * 7, [nan] * 8, [inf] * 8, [1e300] * 8]


def groups(draw, n, size=8, around=6):
    """Vectors in loose groups, many of them equal."""
    centres = draw.normal(size=(around, size))
    found = centres[draw.integers(0, around, n)] + draw.normal(scale=0.3, size=(n, size))
    found[: n // 5] = found[0]
    return found


def plain_clusters(rows, k, rounds):
    rows = sorted(rows, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.array([np.floor(256 * np.array(v)) for _, v in rows], "i8")
    centroids = x[:k].copy()
    distances = lambda: ((x[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        cluster = distances().argmin(1)
        for c in set(cluster.tolist()):
            centroids[c] = x[cluster == c].sum(0) // (cluster == c).sum()
    d = distances()
    cluster, d = d.argmin(1), d.min(1)
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, int(c), int(own), int(d[cluster == c].sum()), int(d.sum()), digest[c])
                  for (i, _), c, own in zip(rows, cluster, d))


@pytest.mark.parametrize("n,k", [(300, 7), (3, 5), (1, 1)])
def test_clusters(spark, n, k):
    rows = list(enumerate(groups(np.random.default_rng(n), n).tolist()))
    rows += rows[:1]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + [(-1, v) for v in ODD]], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(vectors.repartition(5), k=k, rounds=4, dimensions=8)
    assert sorted(tuple(r) for r in found.collect()) == plain_clusters(rows, k, 4)


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert cluster_vectors(none).count() == 0
    assert mine_hard_negatives(none.withColumn("label", F.lit(1)), F.lit(True)).count() == 0


def test_points_of_a_ball_get_no_nearer_than_told():
    draw = np.random.default_rng(3)
    less = 0
    for _ in range(300):
        centre, old, new = draw.normal(size=(3, 4)) * draw.choice([0.3, 1, 5], size=(3, 1))
        radius = draw.uniform(0, 2)
        points = draw.normal(size=(500, 4))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None]
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        told = approach(centre, radius, old, new)
        assert nearer.max() <= told + 1e-9
        less += told < 0.9 * np.linalg.norm(old - new)
    assert less > 100


def test_bounds_spare_most_comparisons():
    x = np.floor(256 * groups(np.random.default_rng(4), 4000, 16, 12))
    centroids, compared = x[900::300], []
    cluster, bound = np.zeros(len(x), "i4"), np.zeros(len(x))
    for _ in range(8):
        cluster, distance, bound, unsure = assign(x, cluster, bound, centroids)
        compared.append(unsure)
        moved = np.array([np.floor(x[cluster == c].mean(0)) for c in range(len(centroids))])
        radii = np.array([np.sqrt(distance[cluster == c].max()) for c in range(len(centroids))])
        bound = bound - loosening(centroids, moved, radii)[cluster]
        centroids = moved
    assert compared[0] == len(x) and compared[-1] < len(x) / 4


def plain_negatives(rows, step):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x, found = np.floor(256 * np.array([r[1] for r in rows])), set()
    for a in np.flatnonzero(ids % step == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        order = order[ids[order] != ids[a]]
        own, other = order[labels[order] == labels[a]][:5], order[labels[order] != labels[a]]
        for p in own:
            near = other[(80 * score[p] <= 100 * score[other]) & (score[other] <= score[p])][:5]
            found |= {(int(ids[a]), int(ids[p]), n + 1, int(ids[o]), int(score[p]), int(score[o])) for n, o in enumerate(near)}
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 7])
def test_hard_negatives(spark, block):
    draw = np.random.default_rng(8)
    x = groups(draw, 400) * draw.choice([0, 0.1, 1, 3], size=(400, 1))
    rows = [(n, v, int(label)) for n, (v, label) in enumerate(zip(x.tolist(), draw.integers(0, 3, 400)))]
    odd = [(1000, v, 1) for v in ODD if v != [1.0] * 5 and v != [1e300] * 8] + [(2000, x[0].tolist(), None), (None, x[0].tolist(), 1)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, rank int")
    found = mine_hard_negatives(vectors.repartition(3), F.col("vec_id") % 10 == 0, block=block)
    want = plain_negatives(rows, 10)
    assert len(want) > 100 and sorted(tuple(r) for r in found.collect()) == want
