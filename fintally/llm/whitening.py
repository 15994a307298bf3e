"""Whitened embeddings by Chebyshev-filtered subspace iteration.

The covariance is never formed. Each step is one pass over the stored vectors that
multiplies it with a narrow block of directions: executors add up centred XᵀXQ, and
only the block itself reaches the driver. A Chebyshev polynomial of the covariance,
built by its recurrence from such passes, damps the unwanted part of the spectrum;
QR and Rayleigh-Ritz then turn the block into eigenvectors, until their residuals
show that they are exact to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.clusters import finite
from fintally.llm.common import read_table, store

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
BOUND_STEPS = 10
MOST_DEGREE, MOST_GROWTH = 12, 1e8
# Residuals relative to the largest eigenvalue: aimed at, and accepted once rounding stops further progress.
EXACT, CERTIFIED = 1e-14, 1e-11
MOST_CYCLES = 200


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: np.ndarray  # per dimension
    directions: np.ndarray  # one column for each component
    values: np.ndarray  # eigenvalues, falling
    trace: float
    identity_error: float  # largest entry of the whitened covariance minus the identity


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...],
            kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over blocks of the vectors: one partial result a task, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch.column(0)))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             ["place", "value"])

    found = (rows.mapInArrow(run, f"place long, value {kind}").groupBy("place")
             .agg(F.sum("value").alias("value")).toPandas().sort_values("place"))
    return found["value"].to_numpy().reshape(shape)


def _least_eigenvalue(times: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A lower bound of the spectrum from a few Lanczos steps."""
    basis, images = np.zeros((size, 0)), np.zeros((size, 0))
    vector, rest = rng.standard_normal((size, 1)), 0.0
    for _ in range(min(BOUND_STEPS, size)):
        vector = vector / np.linalg.norm(vector)
        basis, images = np.c_[basis, vector], np.c_[images, times(vector)]
        vector = images[:, -1:]
        for _ in range(2):
            vector = vector - basis @ (basis.T @ vector)
        rest = float(np.linalg.norm(vector))
        if rest <= 1e-12 * np.abs(images).max():
            break
    ritz = basis.T @ images
    return max(0.0, float(np.linalg.eigvalsh((ritz + ritz.T) / 2)[0]) - rest)


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int,
                         wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, of a positive semidefinite matrix known by its products, and their vectors."""
    rng = np.random.default_rng(7)
    wanted, width = min(wanted, size), min(size, 2 * wanted)
    least = _least_eigenvalue(times, size, rng) if width < size else 0.0
    block, last = np.linalg.qr(rng.standard_normal((size, width)))[0], np.inf
    for _ in range(MOST_CYCLES):
        image = times(block)
        ritz = block.T @ image
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        scale = max(float(values[0]), np.finfo(float).tiny)
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / scale
        if residual <= EXACT or (residual <= CERTIFIED and residual > last / 2):
            vectors = block[:, :wanted]
            signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(wanted)])
            return values[:wanted], vectors * signs
        last = residual
        centre, half = (values[-1] + least) / 2, max((values[-1] - least) / 2, 1e-12 * scale)
        # The largest eigenvalue must not grow so much that rounding hides the others.
        steps = np.log(2 * MOST_GROWTH) / np.arccosh(max((values[0] - centre) / half, 1 + 1e-9))
        before, block = block, (image - centre * block) / half
        for _ in range(int(np.clip(steps, 1, MOST_DEGREE)) - 1):
            before, block = block, 2 * (times(block) - centre * block) / half - before
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"eigenvectors are not exact after {MOST_CYCLES} cycles: relative residual {last:.1e}")


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct ``point`` arrays of whole numbers; None without rows.

    Directions in which the points do not vary are left out, so there can be fewer components.
    """
    points = store(points.select("point").distinct(), "whitening-points")
    n, size = points.agg(F.count("*"), F.max(F.size("point"))).first()
    if not n:
        return None
    sums = _summed(points, lambda x: x.sum(axis=0), (size,), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)

        return _summed(points, part, block.shape) / n

    trace = float(_summed(points, lambda x: np.square(centred(x)).sum(keepdims=True), (1,))[0]) / n
    if not trace:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), trace, 0.0)
    values, directions = leading_eigenvectors(times, size, components)
    kept = values > 1e-12 * values[0]
    values, directions = values[kept], directions[:, kept]

    def products(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ (directions / np.sqrt(values))
        return white.T @ white

    identity = np.eye(len(values))
    error = float(np.abs(_summed(points, products, identity.shape) / n - identity).max())
    return Whitening(n, sums, directions, values, trace, error)


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """id, the exact deviation (squared distance of n * point to the sums) and the whitened array of each row."""
    n, sums, scaled = model.n, model.sums, model.directions / np.sqrt(model.values)
    id_type = points.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = (n * _matrix(batch.column("point")) - sums) / n @ scaled
                offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("deviation"), pa.ListArray.from_arrays(offsets, white.ravel())],
                    ["id", "deviation", "whitened"])

    def squared(x: Column, total: Column) -> Column:
        apart = (x * F.lit(n) - total).cast("decimal(19,0)")
        return (apart * apart).cast("decimal(38,0)")

    squares = F.zip_with("point", F.array(*[F.lit(int(s)).cast("long") for s in sums]), squared)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    return (points.select("id", "point", deviation.alias("deviation"))
            .mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>"))


def fixed_points(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id and point (the numbers in steps of 1/64, shifted to be positive) of each complete vector.

    Null vectors and those with null or non-finite numbers are left out, and so are
    vectors of another length than most (of equally common lengths, the longer counts).
    """
    values = F.col("values")
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("values"))
            .where(finite(values) & (F.size(values) > 0)))
    size = rows.groupBy(F.size(values).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.where(F.size(values) == (size["size"] if size else 0))
            .select("id", F.transform(values, lambda x: F.floor(x * SCALE) + OFFSET).alias("point")))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Each complete vector's whitened values, one row a component (numbered from 1 by falling eigenvalue).

    Columns: ``id_col``, component, n (distinct vectors that were fitted), deviation,
    whitened, explained (the component's share of the variance) and identity_error (how
    far the fitted values are from being white). Repeated vectors are fitted once, but
    every row is returned, those with a null id included. Empty tables and tables in
    which all vectors are equal have no component, and so no rows.
    """
    points = store(fixed_points(vectors, id_col, vector_col), "vector-points")
    model = fit_whitening(points, components)
    kind = points.schema["id"].dataType.simpleString()
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame(
            [], f"{id_col} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
                "identity_error double")
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return (whiten(points, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"),
                    F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def run_whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every complete embedding."""
    rows = whitened_vectors(read_table(spark, sf_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
