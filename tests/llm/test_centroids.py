"""Clusters by bit planes against plain integer arithmetic on small random vectors."""

import hashlib
import math
import random

import numpy as np

from timefeat.llm.centroids import bit_planes, cluster_vectors, component_sums, dot_products, squared_lengths

SCHEMA = "vec_id long, embedding array<float>, cluster string, planes int"


def test_bit_planes_are_exact():
    rng = np.random.default_rng(1)
    for high in (1, 2, 100, 1 << 20):
        a, b = rng.integers(-high, high, (9, 64)), rng.integers(-high, high, (5, 64))
        digits = 1 + high.bit_length()
        x, y = bit_planes(a, digits), bit_planes(b, digits)
        assert (dot_products(x, y) == a @ b.T).all()
        assert (squared_lengths(x) == (a * a).sum(1)).all()
        assert (component_sums(x) == a.sum(0)).all()


def clustered(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]
    near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        of = {}
        for _, v in kept:
            of.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(of[k]) for x in zip(*of[k])] if k in of else c for k, c in enumerate(centroids)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = lambda k=None: sum(d for _, c, d in found if k in (None, c))
    return sorted((i, c, d, inertia(c), inertia(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


def test_clusters(spark):
    rnd = random.Random(3)
    single = lambda x: float(np.float32(x))
    rows = [(i, [single(rnd.gauss(i % 5, 0.5)) for _ in range(64)]) for i in range(80)]
    rows += [(100 + i, rows[3][1]) for i in range(20)]
    rows += [(200, None), (201, []), (202, [1.0] * 63), (203, [1.0] * 65), (204, [None] + [1.0] * 63), (205, [math.nan] * 64), (206, [1.0] * 63 + [math.inf])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for clusters, rounds in ((16, 3), (3, 1), (200, 2)):
        found = cluster_vectors(vectors, clusters, rounds).drop("centroid").collect()
        assert sorted(map(tuple, found)) == clustered(rows, clusters, rounds)


def test_odd_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [0.5] * 64, "x", 1), (7, [0.0] * 64, "x", 1), (7, [0.0] * 64, "x", 1)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=2).collect()
    # Both first centroids are the repeated vector; the other row then pulls the first of them to itself.
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 0, 0), (7, 1, 0), (7, 1, 0)]
