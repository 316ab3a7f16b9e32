"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors A are factored into A = Q R with orthonormal columns in Q, and
the small matrix R then has the same singular values and components as A. Squaring
the condition of the data, as an eigenvalue search on the covariance does, is
avoided: each pass over the vectors only sums up the products of the columns of
A R^-1, and the triangular factor of that sum is multiplied into R. A small shift
keeps the first factor from failing on dependent columns; the passes after it take
its effect out again.

Tasks send their sums only. The driver holds matrices with one row and column for
each dimension.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.sinks import stage

#: Entries become whole numbers: steps of 1/1024, moved so that usual ones are positive.
STEPS, MOVED = 1024, 100_000
#: Entries from here on don't fit a long once they are whole numbers.
TOO_LARGE = 2.0**52
#: Passes for vectors whose dimensions depend on each other; others end after two or three.
MOST_PASSES = 5


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) for the rows of ``vectors`` (vec_id, embedding) that can be used.

    Left out are null and empty vectors, those with entries that are null, not
    finite or beyond 2**52, and those that don't have the most frequent length (of
    equally frequent ones the largest).
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("c"))
    usable = F.forall("c", lambda c: F.coalesce(F.abs(c) < TOO_LARGE, F.lit(False)))
    rows = rows.where(F.col("c").isNotNull() & (F.size("c") > 0) & usable)
    x = F.transform("c", lambda c: F.floor(c * STEPS).cast("long") + MOVED)
    points = stage(rows.select("vec_id", x.alias("x")), "whole-vectors")
    lengths = points.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return points.where(F.size("x") == (usual["length"] if usual else 0))


class Centre:
    """The exact mean of whole vectors: count, and sums by dimension as Python integers."""

    def __init__(self, points: DataFrame):
        def halves(frames):
            for frame in frames:
                if len(frame):
                    x = np.stack(frame["x"])
                    yield pd.DataFrame({"place": range(x.shape[1]), "n": len(x), "high": (x >> 32).sum(0), "low": (x & 0xFFFFFFFF).sum(0)})

        parts = points.select("x").mapInPandas(halves, "place int, n long, high long, low long")
        whole = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("n", "high", "low")]
        rows = sorted(parts.groupBy("place").agg(*whole).collect())
        self.n = int(rows[0]["n"]) if rows else 0
        sums = [(int(row["high"]) << 32) + int(row["low"]) for row in rows]
        self.whole = np.array([s // self.n for s in sums], np.int64)
        self.rest = np.array([s % self.n for s in sums], np.int64)

    def away(self, x: np.ndarray) -> np.ndarray:
        """How far the vectors lie from the mean."""
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum over dimensions of (n * x - sum)**2; None where that doesn't fit a long."""
        off = x - self.whole
        if (self.n * (np.abs(off).max(initial=0) + 1.0)) ** 2 * x.shape[1] < 2.0**62:
            return ((self.n * off - self.rest) ** 2).sum(1).tolist()
        exact = ((self.n * off.astype(object) - self.rest.astype(object)) ** 2).sum(1)
        return [value if value < 2**63 else None for value in exact]


def products(points: DataFrame, rows_of, width: int) -> np.ndarray:
    """The sum over all vectors of r r^T, where ``rows_of`` turns a block of vectors into its rows r."""
    upper = np.triu_indices(width)

    def multiply(frames):
        total = np.zeros((width, width))
        for frame in frames:
            if len(frame):
                rows = rows_of(np.stack(frame["x"]))
                total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    parts = points.select("x").mapInPandas(multiply, "cell int, value double")
    found = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((width, width))
    cells = found["cell"].to_numpy()
    total[upper[0][cells], upper[1][cells]] = found["value"]
    return np.triu(total) + np.triu(total, 1).T


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each triangular factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def triangular_factor(points: DataFrame, centre: Centre) -> np.ndarray:
    """R of the centred vectors."""
    width = len(centre.whole)
    factors: list[np.ndarray] = []
    while len(factors) < MOST_PASSES:
        gram = products(points, lambda x: _solved(centre.away(x), factors), width)
        if not gram.any():
            return gram
        shift = 11 * (centre.n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
        near = np.abs(gram - np.eye(width)).max() < 0.1
        factors.append(np.linalg.cholesky(gram if near else gram + shift * np.eye(width)).T)
        if near:
            break
    return functools.reduce(np.matmul, factors[::-1])


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for ``vectors`` (vec_id, embedding).

    One row for each usable vector (see ``whole_vectors``) and each of the first
    ``components`` principal components, numbered from 1 by falling variance.
    ``whitened`` is the centred vector along the component in standard deviations,
    ``explained`` the component's share of the variance, ``deviation`` the exact
    squared distance from the mean times n**2 (null if it doesn't fit a long), and
    ``identity_error`` the largest entry by which the covariance of ``whitened``
    differs from the identity. Directions without variance are no components, so
    equal vectors, a single one or an empty table give no rows. Repeated rows count
    each time.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    points = whole_vectors(vectors)
    centre = Centre(points)
    none = vectors.sparkSession.createDataFrame([], schema)
    if not centre.n:
        return none
    _, sizes, directions = np.linalg.svd(triangular_factor(points, centre))
    kept = min(components, int((sizes > sizes[0] * len(sizes) * 1e-14).sum()))
    if not kept:
        return none
    variance = sizes**2 / centre.n
    onto = (directions[:kept] / np.sqrt(variance[:kept])[:, None]).T
    moments = products(points, lambda x: np.column_stack([centre.away(x) @ onto, np.ones(len(x))]), kept + 1) / centre.n
    covariance = moments[:kept, :kept] - np.outer(moments[:kept, kept], moments[:kept, kept])
    error = float(np.abs(covariance - np.eye(kept)).max())
    explained = variance[:kept] / variance.sum()

    def project(frames):
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"])
                yield pd.DataFrame(
                    {
                        "vec_id": frame["vec_id"].astype("Int64").repeat(kept),
                        "component": np.tile(np.arange(1, kept + 1), len(x)),
                        "n": centre.n,
                        "deviation": pd.array(centre.deviation(x), "Int64").repeat(kept),
                        "whitened": (centre.away(x) @ onto).ravel(),
                        "explained": np.tile(explained, len(x)),
                        "identity_error": error,
                    }
                )

    return points.mapInPandas(project, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """``embeddings`` along their eight strongest components."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
