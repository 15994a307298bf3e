"""Clusters of embeddings around whole-number centroids.

Vectors become whole numbers, so every distance, sum and centroid is exact and does
not depend on the order in which executors add up. Distances, assignment and the new
centroids are column expressions; a round returns one row per cluster to the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import read_table, store

SCALE = 1024
CLUSTERS, ROUNDS = 8, 10


def finite(vector: Column) -> Column:
    """Whether an array of doubles is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def squared_distance(point: Column, centroid: list[int]) -> Column:
    """Squared distance of an array column to a constant centroid."""
    squares = F.zip_with(point, F.array(*[F.lit(c).cast("long") for c in centroid]), lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)


def assigned(points: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``points`` with cluster and distance of the nearest centroid; ties go to the smaller number."""
    nearest = F.array_min(F.array(*[F.struct(squared_distance(F.col("point"), centroid).alias("distance"),
                                             F.lit(k).alias("cluster")) for k, centroid in enumerate(centroids)]))
    return points.withColumn("nearest", nearest).select("*", "nearest.cluster", "nearest.distance").drop("nearest")


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floor of the mean of its points; one without points stays."""
    sums = [F.sum(F.col("point")[k]).alias(f"sum_{k}") for k in range(len(centroids[0]))]
    centroids = list(centroids)
    for row in assigned(points, centroids).groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        centroids[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return centroids


def cluster_vectors(vectors: DataFrame, dimensions: int, seed: int, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """``id_col``, point (whole numbers), cluster and distance of each vector, and the centroids.

    Vectors that are null, of another length or hold null or non-finite numbers are left
    out. The first centroids are the vectors whose seeded id has the smallest SHA-256;
    repeated ids are ordered by their vectors, and null ids come last. Repeated rows all
    count. Fewer vectors than clusters give fewer clusters, and an empty table gives no
    rows. Numbers whose squared distances exceed a long raise an overflow error.
    """
    values = F.col("values")
    points = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("values"))
              .where((F.size(values) == dimensions) & finite(values))
              .select("id", F.transform(values, lambda x: F.floor(x * SCALE)).alias("point")))
    points = store(points, "cluster-points")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [row["point"] for row in points.orderBy(rank.asc_nulls_last(), "point").limit(clusters).collect()]
    if centroids:
        for _ in range(rounds):
            centroids = moved(points, centroids)
        points = assigned(points, centroids)
    else:
        points = points.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    return points.withColumnRenamed("id", id_col), centroids


def centroid_digest(centroid: list[int]) -> str:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def with_inertia(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Distances summed over each cluster and over all, and the digest of each centroid, beside every vector."""
    clustered = store(clustered, "clusters")
    sums = {row["cluster"]: row["total"] for row in
            clustered.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # one row for each cluster

    def by_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))

    return (clustered
            .withColumn("cluster_inertia", by_cluster([sums.get(k, 0) for k in range(len(centroids))], "long"))
            .withColumn("inertia", F.lit(sum(sums.values())).cast("long"))
            .withColumn("centroid_sha256", by_cluster([centroid_digest(c) for c in centroids], "string")))


def run_embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster, distance and the inertia of the clusters for every complete embedding."""
    clustered, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"), dimensions=64, seed=3)
    return with_inertia(clustered.drop("point"), centroids)
