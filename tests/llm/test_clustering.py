"""Centroid clustering against Lloyd's rounds in plain Python, on vectors made up for the test."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from sparkwright.llm.clustering import LARGEST, cluster

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(vectors, order, k, rounds, scale):
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    centroids = [points[i] for i in sorted(points, key=order)[:k]]

    def choose():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        near = choose()
        for n in range(len(centroids)):
            members = [points[i] for i in points if near[i][1] == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    near = choose()
    inertia = [sum(d for d, n in near.values() if n == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia), digests[n]) for i, (d, n) in near.items()}


def test_clusters_equal_plain_rounds(spark):
    r = random.Random(1)
    middles = [[r.uniform(-1, 1) for _ in range(20)] for _ in range(4)]
    vectors = {i: [float(round(m + r.gauss(0, 0.3), 3)) for m in middles[i % 4]] for i in range(300)}
    vectors |= {300: vectors[7], 301: [0.0] * 20, 302: [3000.5] * 20}
    odd = [(400, None, "x"), (401, [], "x"), (402, [1.0] * 19, "x"), (403, [1.0] * 19 + [None], "x"), (404, [1.0] * 19 + [math.nan], "x"),
           (405, [math.inf] * 20, "x"), (406, [float(LARGEST)] * 20, "x")]
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + odd, SCHEMA.replace("float", "double")).repartition(5)
    got = {g[0]: tuple(g)[1:] for g in cluster(rows, F.sha2(F.col("vec_id").cast("string"), 256), 5, 6, 20, 100).collect()}
    assert got == plain(vectors, lambda i: hashlib.sha256(str(i).encode()).hexdigest(), 5, 6, 100)


def test_few_equal_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x"), (None, [5.0, 5.0], "x")], SCHEMA)
    got = cluster(rows, F.col("vec_id"), 8, 3, 2, 1).collect()
    assert sorted((str(g.vec_id), g.cluster, g.distance) for g in got) == [("1", 0, 0), ("1", 0, 0), ("None", 2, 0)]
    assert cluster(rows.where("false"), F.col("vec_id"), 8, 3, 2, 1).collect() == []
