"""Whitening of embeddings by the principal axes of their covariance.

Spark sums the covariance over all vectors; only this matrix, whose size is
that of one vector squared, comes to the driver.  Its eigenvectors are found
in single precision and corrected by the matrix-multiplication iteration of
Ogita and Aishima in double precision.  Axes whose eigenvalues lie too close
together for that correction are turned by solving the small problem within
their cluster, scaled to the cluster's own spread.

Components are fixed-point numbers: ``floor(64 * c)`` plus a constant offset.
Sums and deviations from the mean are whole numbers and therefore exact,
however far the mean lies from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.vectors import matrix, whole_vectors

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
ROUNDS = 12


def fixed_point(column: pa.ListArray, width: int) -> np.ndarray:
    return np.floor(SCALE * matrix(column, width)).astype(np.int64) + OFFSET


def _correction(matrix: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One refinement: corrected axes, their eigenvalues, and the distance below which these count as equal."""
    skew = np.eye(len(matrix)) - axes.T @ axes
    inner = axes.T @ matrix @ axes
    values = np.diag(inner) / (1 - np.diag(skew))
    off = inner - np.diag(values)
    close = 2 * (np.linalg.norm(off) + np.linalg.norm(matrix) * np.linalg.norm(skew))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (inner + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
    return axes + axes @ change, values, close


def _turned_cluster(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray | None:
    """Axes of one cluster, turned to the eigenvectors of the matrix within their own space.

    None if their eigenvalues are equal, so that any axes of this space do.
    """
    inner = axes.T @ matrix @ axes
    inner -= np.eye(len(inner)) * np.trace(inner) / len(inner)
    spread = np.abs(inner).max()
    if spread <= len(matrix) * np.finfo(float).eps * np.linalg.norm(matrix):
        return None
    return axes @ principal_axes((inner + inner.T) / (2 * spread))[1]


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    axes = np.linalg.eigh(matrix.astype(np.float32))[1].astype(float)
    for _ in range(ROUNDS):
        refined, values, close = _correction(matrix, axes)
        order = np.argsort(-values, kind="stable")
        refined, values = refined[:, order], values[order]
        change = np.abs(refined - axes[:, order]).max(initial=0)
        cuts = np.flatnonzero(-np.diff(values) > close) + 1
        turned = False
        for cluster in np.split(np.arange(len(values)), cuts):
            if len(cluster) > 1 and (better := _turned_cluster(matrix, refined[:, cluster])) is not None:
                refined[:, cluster], turned = better, True
        axes = refined
        # Errors square from round to round, so the next change would be lost in rounding.
        if not turned and change < np.sqrt(np.finfo(float).eps):
            break
    axes = axes + axes @ (np.eye(len(matrix)) - axes.T @ axes) / 2
    values = np.einsum("ij,ij->j", axes, matrix @ axes)
    order = np.argsort(-values, kind="stable")
    return values[order], axes[:, order]


def _sums(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    count, sums = 0, np.zeros(width, np.int64)
    for batch in batches:
        count += batch.num_rows
        sums += fixed_point(batch.column(1), width).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([sums.tolist()], pa.list_(pa.int64()))], ["n", "sums"])


def _products(batches: Iterable[pa.RecordBatch], centred: Callable[[pa.ListArray], np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        rows = centred(batch.column(1))
        total += rows.T @ rows
    columns = [pa.array(range(width), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))]
    yield pa.RecordBatch.from_arrays(columns, ["line", "products"])


def second_moments(rows: DataFrame, centred: Callable[[pa.ListArray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows of each product of two entries of the centred vectors.

    A task sends one matrix, whatever its number of rows; these are added up
    entry by entry in an ordinary aggregation.
    """
    entries = rows.mapInArrow(partial(_products, centred=centred, width=width), "line int, products array<double>")
    summed = entries.select("line", F.posexplode("products")).groupBy("line", "pos").agg(F.sum("col").alias("sum"))
    total = np.zeros((width, width))
    for entry in summed.collect():  # width x width numbers
        total[entry["line"], entry["pos"]] = entry["sum"]
    return total


@dataclass(frozen=True)
class Whitening:
    """Mean and scaled principal axes of a table of vectors, bounded by the square of their length."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    trace: float

    def deviations(self, column: pa.ListArray) -> np.ndarray:
        """The vectors' differences from the mean, times n; exact."""
        return self.n * fixed_point(column, len(self.sums)) - self.sums

    def whitened(self, column: pa.ListArray) -> np.ndarray:
        return self.deviations(column) / self.n @ self.axes / np.sqrt(self.values)


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of whole vectors; None if there are none, or none with an entry."""
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    parts = rows.mapInArrow(partial(_sums, width=width), "n long, sums array<long>")
    n = parts.agg(F.sum("n")).first()[0]
    sums = np.zeros(width, np.int64)
    for entry in parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect():
        sums[entry["pos"]] = entry["sum"]
    mean_only = Whitening(n, sums, np.eye(width), np.ones(width), 0.0)
    covariance = second_moments(rows, mean_only.whitened, width) / n
    values, axes = principal_axes(covariance)
    trace = float(np.trace(covariance))
    kept = int((values > width * np.finfo(float).eps * trace).sum())
    kept = min(kept, components)
    return Whitening(n, sums, axes[:, :kept], values[:kept], trace)


_ROWS = "vec_id long, deviation long, whitened array<double>"


def _whitened(batches: Iterable[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        away = model.deviations(batch.column(1))
        if len(away) and len(model.sums) * int(np.abs(away).max()) ** 2 >= 2**63:
            raise OverflowError("a deviation from the mean does not fit into 64 bits")
        whitened = pa.array(list(model.whitened(batch.column(1))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((away * away).sum(axis=1)), whitened], ["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector along the leading axes, each scaled to variance 1.

    Returns one row per vector and component: vec_id, component (from 1, by
    falling variance), n (vectors in all), deviation (the vector's squared
    distance from the mean, times n squared), whitened, explained (the
    component's share of the variance) and identity_error (the largest
    difference between the covariance of the whitened vectors and the
    identity, measured over all of them).

    Vectors that are null or hold null or non-finite entries take no part.
    Shorter vectors count as filled up with zeros.  Rows with a null or
    repeated id are vectors like any other.  Directions without variance have
    no component, so equal vectors, a single one or an empty table give no
    rows.  Other columns are not read.
    """
    rows = whole_vectors(vectors, id_col, vector_col)
    model = fit(rows, components)
    out = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], out)
    size = len(model.values)
    error = float(np.abs(second_moments(rows, model.whitened, size) / model.n - np.eye(size)).max())
    explained = F.array(*[F.lit(float(value / model.trace)) for value in model.values])
    placed = rows.mapInArrow(partial(_whitened, model=model), _ROWS)
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
