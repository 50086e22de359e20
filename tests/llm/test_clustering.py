"""Clusters against a plain k-means in Python integers."""

import hashlib
import math

from leadflow.llm import clustering


def plain_clusters(vectors, k, rounds):
    points = [(key, [math.floor(256 * x) for x in v]) for key, v in vectors]
    mark = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centres = [x for _, x in sorted(points, key=lambda p: (mark(f"2:{p[0]}"), p[1]))[:k]]
    for last in [False] * rounds + [True]:
        near = [min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centres)) for _, x in points]
        if not last:
            for i in range(len(centres)):
                own = [x for (_, x), (_, c) in zip(points, near) if c == i]
                centres[i] = [sum(column) // len(own) for column in zip(*own)] if own else centres[i]
    inertia = {i: sum(d for d, c in near if c == i) for i in range(len(centres))}
    return sorted((key, c, d, inertia[c], sum(inertia.values()), mark(",".join(map(str, centres[c])))) for (key, _), (d, c) in zip(points, near))


def test_clusters_equal_plain_kmeans(spark, sf001, monkeypatch):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 37)
    monkeypatch.setattr(clustering, "CHUNKS_PER_TASK", 3)
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    copies = df.limit(5).union(df.limit(5))
    rows = [(r.vec_id, r.embedding) for r in df.union(copies).collect() if r.embedding]
    found = clustering.cluster(df.union(copies).repartition(3), "vec_id", "embedding", n_columns=64, k=12, rounds=3)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 12, 3)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0, 2.0], 9), (2, [0.5, None, 2.0], 9), (3, [0.5, nan, 2.0], 9), (4, [inf, 1.0, 2.0], 9), (5, None, 9),
            (6, [0.5], 9), (None, [0.5, 1.0, 2.0], 9), (7, [-1e9, 0.0, 0.0], 9), (8, [-0.001, 0.0, 400_000.0], 9), (8, [-0.001, 0.0, 400_000.0], 9)]
    df = spark.createDataFrame(rows, "id long, v array<double>, cluster int")
    found = clustering.cluster(df, "id", "v", n_columns=3, k=5, rounds=2, blocks=2)
    good = [(1, [0.5, 1.0, 2.0]), (8, [-0.001, 0.0, 400_000.0]), (8, [-0.001, 0.0, 400_000.0])]
    assert sorted(map(tuple, found.collect())) == plain_clusters(good, 5, 2)
    assert clustering.cluster(df.limit(0), "id", "v", n_columns=3, k=5, rounds=2).count() == 0
