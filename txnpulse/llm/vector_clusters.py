"""Group embedding vectors around centroids, in exact whole numbers.

Every component is scaled and rounded down to an integer once.  Distances,
sums and means are then exact, so a run gives the same clusters whatever the
number of partitions or the order of the rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.llm.shared_tables import written

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
DIMENSIONS = 64


@dataclass(frozen=True)
class Clusters:
    """Vectors with their ``cluster`` and squared ``distance``, and the final centroids."""

    members: DataFrame
    centroids: list[list[int]]

    def inertia(self) -> dict[int, int]:
        """Squared distances summed over each cluster that has members."""
        return {row["cluster"]: row["total"] for row in self.members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}


def whole_components(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """A vector's components times ``scale``, rounded down; null unless it has ``dimensions`` finite ones."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) == dimensions) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """The (distance, cluster) of the nearest centroid; of equally near ones, the smaller number."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(vector, F.lit(centroid).cast("array<bigint>"), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``; equal hashes go by components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    return [row["vector"] for row in vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.col("vector")[i]) for i in range(len(centroids[0]))]
    members = vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
    moved = list(centroids)
    for cluster, count, *totals in members.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, scale: int = SCALE, dimensions: int = DIMENSIONS, seed: int = 3) -> Clusters:
    """Assign vectors to centroids that are moved ``rounds`` times.

    ``members`` has ``id_column``, ``cluster`` and ``distance``.  A vector that
    is null, has another number of components, or holds a null, NaN or infinite
    one is left out.  Repeated rows count each time; a null id takes part but
    comes last when the first centroids are chosen.  With fewer vectors than
    ``clusters`` there are fewer centroids, and without vectors none.  Squared
    distances beyond 64 bits raise an error.  Other columns are ignored.

    Each round reads the written integers once and shuffles one row of sums per
    task and cluster; only centroids reach the driver.
    """
    whole = vectors.select(F.col(id_column).alias("id"), whole_components(F.col(vector_column), dimensions, scale).alias("vector"))
    whole = written(whole.where("vector is not null"), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    for _ in range(rounds if centroids else 0):
        before, centroids = centroids, moved_centroids(whole, centroids)
        if centroids == before:
            break
    near = nearest(F.col("vector"), centroids) if centroids else F.lit(None).cast("struct<distance: bigint, cluster: int>")
    members = whole.select(F.col("id").alias(id_column), near.alias("near")).select(id_column, "near.cluster", "near.distance")
    return Clusters(written(members, "clusters"), centroids)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the clusters' inertia and a digest of its centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    inertia = found.inertia()
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    per_cluster = F.lit([inertia.get(i, 0) for i in range(len(digests))]).cast("array<bigint>")
    return found.members.select(
        "vec_id", "cluster", "distance", F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), F.get(F.lit(digests).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"))
