"""Whitened embeddings: vectors turned to their main directions and scaled to unit variance in each.

The covariance is summed over all tasks. Its eigenvectors are first found in single
precision, then corrected by the matrix multiplications of Ogita and Aishima in
extended precision. Each round squares the error. Where eigenvalues lie too close
together for that, the eigenvectors of such a cluster are told apart by a small
eigenproblem of their own, shifted by the cluster's mean.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.words import map_batches
from eventfeed.streaming.workspace import checkpointed

#: Numbers are cut to steps of 1 / SCALE, so that sums over them are exact in any order.
SCALE = 256
COMPONENTS = 4
#: Rounds of correction; two or three are enough unless eigenvalues are clustered.
ROUNDS = 12
#: Directions with a smaller share of the largest variance have none: it is due to rounding.
LEAST_VARIANCE = 1e-13


class Spread(NamedTuple):
    """Number, sums and covariance of the distinct vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


class Directions(NamedTuple):
    """Eigenvalues in falling order and their eigenvectors as columns."""

    variances: np.ndarray
    vectors: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(df: DataFrame, piece: str, sum_up) -> dict[tuple[int, int], float]:
    """The sum over all rows' matrices that ``sum_up`` makes of batches; only cells on and above the diagonal."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sum_up(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            row, column = np.triu_indices(len(total)) if total.shape[0] == total.shape[1] else np.indices(total.shape).reshape(2, -1)
            yield {"row": row, "column": column, "value": total[row, column]}

    cells = map_batches(df.select("x"), task, f"row int, column int, value {piece}").groupBy("row", "column").agg(F.sum("value").alias("value"))
    return {(r.row, r.column): r.value for r in cells.collect()}


def _symmetric(cells: dict[tuple[int, int], float], size: int) -> np.ndarray:
    full = np.zeros((size, size), object)
    for (i, j), value in cells.items():
        full[i, j] = full[j, i] = value
    return full


def measure_spread(distinct: DataFrame) -> Spread:
    """Means and covariance (divisor n) of the whole-number vectors ``x``, which have one length and no copies.

    Vectors are centred at the whole number next to each mean before they are
    multiplied. The sums are then exact, and so is the correction for the rest.
    """
    n = distinct.count()
    sums = [s for _, s in sorted(_summed(distinct, "long", lambda x: x.sum(axis=0, keepdims=True)).items())]
    centre = np.array([round(s / n) for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(np.float64)
        return centred.T @ centred

    squares = _symmetric({at: int(value) for at, value in _summed(distinct, "double", products).items()}, len(sums))
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    return Spread(n, np.array(sums, np.int64), ((squares * n - np.outer(rest, rest)) / (n * n)).astype(np.float64))


def eigenvectors(matrix: np.ndarray) -> Directions:
    """All eigenvectors of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max() or 1.0
    exact = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(ROUNDS):
        vectors, change = _corrected(exact, vectors)
        if change < np.finfo(np.float64).eps / 8:
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors / np.sqrt((vectors**2).sum(axis=0))
    return Directions((values[order] * scale).astype(np.float64), vectors[:, order].astype(np.float64))


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One round of correction, and the largest change that it made."""
    size = len(matrix)
    norm = lambda m: float(np.linalg.norm(m.astype(np.float64), 2))
    uneven = np.eye(size) - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    turned = (turned + turned.T) / 2  # close values would otherwise turn rounding into skewed vectors
    values = np.diag(turned) / (1 - np.diag(uneven))
    least_gap = 2 * (norm(turned - np.diag(values)) + norm(matrix) * norm(uneven))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > least_gap
    step = np.where(apart, (turned + values[None, :] * uneven) / np.where(apart, gaps, 1), uneven / 2)
    vectors, change = vectors + vectors @ step, float(np.abs(step).max())
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > least_gap) + 1):
        if len(cluster) > 1:
            part = vectors[:, cluster]
            shifted = part.T @ (matrix @ part - values[cluster].mean() * part)
            turn = np.linalg.eigh(((shifted + shifted.T) / 2).astype(np.float64))[1]
            vectors[:, cluster] = part @ turn
            change = max(change, float(np.abs(np.abs(turn).max(axis=0) - 1).max()))
    return vectors, change


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error``, one row for each vector and component.

    Entries are cut down to whole steps of 1 / ``scale``. Directions and variances are
    those of the distinct vectors that remain, ``n`` in number, so copies don't count
    twice. Components are numbered from 1 by falling variance; ``whitened`` is a
    vector's place along one, with mean 0 and variance 1, and ``explained`` is the
    component's share of all variance. ``deviation`` is the squared distance from the
    mean in units of 1 / (``scale`` * ``n``), null where a long can't hold it.
    ``identity_error`` says how far the covariance of the result is from that of
    independent unit variances at most.

    Vectors that are null or empty or hold a null or non-finite number give no rows,
    nor do those whose length isn't the most frequent one (the greater of two). Directions
    without variance are no components, so fewer than two distinct vectors give no rows.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    steps = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.filter(usable).select(F.col(key).alias("row_key"), steps.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("x") == lengths["size"])
    distinct = checkpointed(rows.select("x").distinct())
    # Each task sends a matrix of its own, so none should have fewer vectors than that has cells.
    distinct = distinct.coalesce(distinct.count() // lengths["size"] ** 2 + 1)
    spread = measure_spread(distinct)
    found = eigenvectors(spread.covariance)
    count = min(components, int((found.variances > LEAST_VARIANCE * max(found.variances[0], 0)).sum()))
    mean, turn = spread.sums / spread.n, found.vectors[:, :count] / np.sqrt(found.variances[:count])
    explained = found.variances[:count] / np.trace(spread.covariance) if count else np.zeros(0)

    def products(x: np.ndarray) -> np.ndarray:
        placed = (x - mean) @ turn
        return placed.T @ placed

    result = _symmetric(_summed(distinct, "double", products), count).astype(np.float64) / spread.n if count else np.zeros((0, 0))
    error = float(np.abs(result - np.eye(count)).max(initial=0))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch.column("x"))
            away = x * spread.n - spread.sums  # whole numbers wrap around, so the sum below is right whenever it fits
            fits = ((x.astype(np.float64) * spread.n - spread.sums) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), count)
            yield {key: batch.column("row_key").take(pa.array(each)), "component": np.tile(np.arange(1, count + 1), len(x)),
                   "n": np.full(len(each), spread.n), "deviation": deviation.take(pa.array(each)), "whitened": ((x - mean) @ turn).ravel(),
                   "explained": np.tile(explained, len(x)), "identity_error": np.full(len(each), error)}

    return map_batches(rows, task, schema)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` along the four main directions."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
