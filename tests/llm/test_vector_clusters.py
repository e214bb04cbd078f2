"""Clusters against the same steps in plain Python whole numbers."""

import hashlib
import math
import random

from txnpulse.llm.vector_clusters import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, size: int, scale: int = 1024, seed: int = 3) -> list[tuple]:
    whole = [(i, [math.floor(float(x) * scale) for x in v]) for i, v, *_ in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [(nearest(v)[1], v) for _, v in whole]
        for n in range(len(centroids)):
            own = [v for m, v in members if m == n]
            centroids[n] = [sum(parts) // len(own) for parts in zip(*own)] if own else centroids[n]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), key=str)


def test_clusters_equal_plain_python(spark):
    rng = random.Random(4)
    rows = [(n, [rng.choice([-1, 0, 3]) + rng.gauss(0, 0.3) for _ in range(4)], "x") for n in range(150)]
    rows = [(n, [float(x) for x in spark_float(v)], x) for n, v, x in rows]
    odd = [None, [], [1.0, 2.0], [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [0.0] * 4, [0.0] * 4, [-0.5] * 4]
    rows += [(1000 + n, v, None) for n, v in enumerate(odd)] + [rows[3], rows[3], (None, [0.25] * 4, None)]
    for clusters, rounds in ((5, 10), (40, 2), (300, 1)):
        found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=clusters, rounds=rounds, dimensions=4)
        assert sorted(((r.vec_id, r.cluster, r.distance) for r in found.members.collect()), key=str) == plain_clusters(rows, clusters, rounds, 4)
        assert sum(found.inertia().values()) == sum(distance for *_, distance in plain_clusters(rows, clusters, rounds, 4))


def spark_float(vector: list[float]) -> list[float]:
    """Components as a column of 32-bit floats holds them."""
    import numpy as np

    return np.array(vector, dtype=np.float32).tolist()


def test_no_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert found.centroids == [] and found.members.count() == 0 and found.inertia() == {}


def test_every_embedding_is_in_a_cluster(spark, data_dir):
    rows = embedding_clusters(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").count()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    assert len({(r.cluster, r.cluster_inertia, r.centroid_sha256) for r in rows}) == len({r.cluster for r in rows})
