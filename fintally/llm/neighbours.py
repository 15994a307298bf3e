"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into partitions of equal size that
keep neighbours together. A softmax classifier learns the partition of a vector;
it places every row in one partition and sends each query to the most probable
ones, where exact cosines rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fintally.llm.common import read_table, store

SAMPLE_ROWS = 6000
GRAPH_NEIGHBOURS = 10
PARTITION_ROWS = 2000
MAX_PARTITIONS = 256
PROBED_SHARE, LEAST_PROBES = 0.7, 4
ROW_SHARE, QUERY_SHARE = 20_000, 2_000


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of each row."""
    k, near = min(k, len(unit) - 1), []
    for at in range(0, len(unit), 1000):
        cosine = unit[at:at + 1000] @ unit.T
        cosine[np.arange(len(cosine)), np.arange(at, at + len(cosine))] = -np.inf
        near.append(np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k else np.empty((len(cosine), 0), int))
    return np.concatenate(near)


def balanced_partitions(unit: np.ndarray, parts: int, graph: np.ndarray, passes: int = 8) -> np.ndarray:
    """Partition of each row: halved along main directions, then moved towards their neighbours under a size limit."""
    label, groups = np.zeros(len(unit), dtype=int), [np.arange(len(unit))]
    while len(groups) < parts:
        groups.sort(key=len)
        rows = groups.pop()
        centred = unit[rows] - unit[rows].mean(axis=0)
        order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")
        groups += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    for i, rows in enumerate(groups):
        label[rows] = i
    limit = int(1.2 * len(unit) / parts) + 1
    for _ in range(passes):
        votes = np.zeros((len(unit), parts))
        np.add.at(votes, (np.repeat(np.arange(len(unit)), graph.shape[1]), label[graph].ravel()), 1)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(len(unit)), wish] - votes[np.arange(len(unit)), label]
        sizes = np.bincount(label, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[wish[i]] < limit:
                sizes[label[i]] -= 1
                sizes[wish[i]] += 1
                label[i] = wish[i]
    return label


def fit_router(unit: np.ndarray, label: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier (with a last row for the intercept), by Adam."""
    data, target = np.c_[unit, np.ones(len(unit))], np.eye(parts)[label]
    weights = np.zeros((data.shape[1], parts))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = data @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = data.T @ (chance / chance.sum(axis=1, keepdims=True) - target) / len(data)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite parts and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    data = np.stack(vectors.to_numpy()).astype(np.float64)
    data /= np.abs(data).max(axis=1, keepdims=True)
    return data / np.sqrt((data * data).sum(axis=1, keepdims=True))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, the neighbour's id and score (cosine) of the rows for which ``queries`` holds.

    Ties go to the smaller id. Null, zero and non-finite vectors, null ids, and
    vectors of another length than most of the sample take no part; rows that
    repeat an id count once, with their best score.
    """
    spark = vectors.sparkSession
    rows = (vectors.withColumn("query", F.coalesce(queries, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), "query")
            .where(F.col("id").isNotNull() & _usable(F.col("v"))))
    sample = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    result = f"query_id long, rank int, {id_col} long, score double"
    if sample.empty:
        return spark.createDataFrame([], result)
    size = int(sample["v"].map(len).mode()[0])
    rows = rows.where(F.size("v") == size)
    parts = int(min(MAX_PARTITIONS, max(1, rows.count() // PARTITION_ROWS), max(1, len(sample) // 20)))
    probes = min(parts, max(LEAST_PROBES, round(PROBED_SHARE * parts)))
    unit = _unit(sample["v"][sample["v"].map(len) == size])
    label = balanced_partitions(unit, parts, neighbour_graph(unit, GRAPH_NEIGHBOURS))
    router = fit_router(unit, label, parts)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                chance = np.c_[_unit(batch["v"]), np.ones(len(batch))] @ router
                batch["parts"] = list(np.argsort(-chance, axis=1, kind="stable")[:, :probes].astype(np.int32))
                yield batch

    routed = store(rows.mapInPandas(route, "id long, v array<double>, query boolean, parts array<int>"), "vector-parts")
    asked = routed.where("query").select("id", "v", F.explode("parts").alias("part"))
    held = routed.select("id", "v", F.col("parts")[0].alias("part"))

    def shares(df: DataFrame, most: int) -> Column:
        counts = df.groupBy("part").count().collect()  # one row for each partition
        return F.create_map(*[F.lit(x) for r in counts for x in (r["part"], -(-r["count"] // most))] or
                            [F.lit(-1), F.lit(1)])

    row_shares, query_shares = shares(held, ROW_SHARE), shares(asked, QUERY_SHARE)

    def deal(df: DataFrame, own: str, own_map: Column, other: str, other_map: Column) -> DataFrame:
        """Each row goes to one share of its own kind and meets all shares of the other kind."""
        def number(m):
            return F.coalesce(F.try_element_at(m, F.col("part")), F.lit(1)).cast("int")

        return (df.withColumn(own, F.pmod(F.xxhash64("id"), number(own_map)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), number(other_map) - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids, data = right["id"].to_numpy(), _unit(right["v"])
            queries, wanted = left["id"].to_numpy(), _unit(left["v"])
            for at in range(0, len(queries), 100):
                for q, vector, cosine in zip(queries[at:at + 100], wanted[at:at + 100],
                                             wanted[at:at + 100] @ data.T, strict=True):
                    cosine[ids == q] = -np.inf
                    few = min(k, len(ids))
                    least = np.partition(cosine, len(ids) - few)[len(ids) - few]
                    near = np.flatnonzero((cosine >= least - 1e-12) & (cosine > -np.inf))
                    exact = (data[near] * vector).sum(axis=1)  # the same for equal vectors
                    best = np.lexsort((ids[near], -exact))[:k]
                    out += zip([q] * len(best), ids[near][best], exact[best], strict=True)
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    keys = ["part", "row_share", "query_share"]
    found = (deal(asked, "query_share", query_shares, "row_share", row_shares).groupBy(*keys)
             .cogroup(deal(held, "row_share", row_shares, "query_share", query_shares).groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def run_nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other rows of every row whose id is divisible by 50."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
