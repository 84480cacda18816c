"""Whitening of vectors: uncorrelated components of equal variance.

The covariance is summed by Spark; only this one matrix reaches the driver.
Its eigenvectors are first found in single precision and then corrected by
matrix products in extended precision (the iteration of Ogita and Aishima),
which roughly doubles the right digits each time.  Directions with nearly
equal eigenvalues are not told apart that way; each such cluster is solved as
a small problem of its own, shifted so that the differences count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.common import stored, without

COMPONENTS = 16
MAX_ROUNDS = 20
EXTENDED = np.longdouble
# Eigenvalues closer than this part of the matrix's norm form a cluster.
CLOSE = 1e-9


def _norm(m: np.ndarray) -> np.ndarray:
    return np.sqrt((m * m).sum())


def _clusters(values: np.ndarray, apart: float) -> list[np.ndarray]:
    """Positions of values that are linked by steps of at most ``apart``."""
    order = np.argsort(-values, kind="stable")
    cuts = np.flatnonzero(-np.diff(values[order]) > apart) + 1
    return [part for part in np.split(order, cuts) if len(part) > 1]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix."""
    a = a.astype(EXTENDED)
    one, size = np.eye(len(a), dtype=EXTENDED), _norm(a)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    x = np.linalg.eigh((a / size).astype(np.float32))[1].astype(EXTENDED)
    for _ in range(MAX_ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        apart = 2 * (_norm(s - np.diag(values)) + size * _norm(r)) + CLOSE * size
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= apart
        step = np.where(near, r / 2, (s + values * r) / np.where(near, 1, gap))
        x = x + x @ step
        for part in _clusters(values, apart):
            inner = x[:, part].T @ a @ x[:, part]
            inner = inner - np.trace(inner) / len(part) * np.eye(len(part), dtype=EXTENDED)
            scale = _norm(inner)
            if scale:
                turn = np.linalg.eigh((inner / scale).astype(float))[1].astype(EXTENDED)
                x[:, part] = x[:, part] @ turn
        # The next error is about the square of this step.
        if _norm(step) < 1e-12:
            break
    values = np.diag(x.T @ a @ x) / (x * x).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), (x / np.sqrt((x * x).sum(0)))[:, order].astype(float)


@dataclass
class Whitening:
    """What whitens a vector: subtract ``centre`` and ``rest``, then project.

    ``sums`` are the totals per dimension of the ``n`` distinct vectors,
    ``explained`` the share of the variance on each component, and
    ``identity_error`` the largest entry by which the covariance of the
    whitened distinct vectors differs from the identity.
    """

    n: int
    sums: list
    centre: np.ndarray
    rest: np.ndarray
    projection: np.ndarray
    explained: list[float]
    identity_error: float


def _valid(vector: Column) -> Column:
    good = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, good), F.lit(False))


def _centred(vectors: pd.Series, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    # Integers lose the large common part exactly before they become doubles.
    return (np.array(vectors.tolist(), centre.dtype) - centre).astype(float) - rest


def _moments(vectors: DataFrame, centre: np.ndarray, rest: np.ndarray,
             projection: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the centred (and projected) vectors.

    Each task sends one matrix, and Spark adds them up entry by entry.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            d = _centred(batch["v"], centre, rest)
            d = d if projection is None else d @ projection
            total = total + np.vstack([d.sum(0), d.T @ d])
        if not np.isscalar(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})

    width = len(centre) if projection is None else projection.shape[1]
    out = np.zeros((width + 1, width))
    for row in vectors.mapInPandas(partial, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        out[row["i"], row["j"]] = row["x"]
    return out[0], out[1:]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct vector once; None if no two vectors differ.

    * Vectors that are null, empty or hold null, NaN or infinite entries take
      no part, nor do those of another length than most vectors have.
    * Integer vectors are summed exactly.
    * Directions without any variance are no components.
    """
    v = F.col(vector_col)
    whole = vectors.where(_valid(v)).select(v.alias("v")).distinct()
    rows = stored(whole, "distinct-vectors")
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None or lengths["count"] < 2:
        return None
    rows, n = rows.where(F.size("v") == lengths["d"]), lengths["count"]
    integral = rows.schema["v"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    start, none = np.array(rows.first()["v"], np.int64 if integral else float), np.zeros(lengths["d"])
    moved, _ = _moments(rows, start, none)
    sums = [n * a + (int(b) if integral else b) for a, b in zip(start.tolist(), moved.tolist())]
    centre = start + np.round(moved / n).astype(start.dtype) if integral else start + moved / n
    rest = np.array([(s - n * c) / n for s, c in zip(sums, centre.tolist())]) if integral else none
    left, products = _moments(rows, centre, rest)
    mean = left.astype(EXTENDED) / n
    covariance = products.astype(EXTENDED) / n - np.outer(mean, mean)
    values, directions = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = np.flatnonzero(values > 1e-12 * trace)[:components]
    if not len(kept):
        return None
    projection = directions[:, kept] / np.sqrt(values[kept])
    mean, products = (x / n for x in _moments(rows, centre, rest, projection))
    error = np.abs(products - np.outer(mean, mean) - np.eye(len(kept))).max()
    return Whitening(n, sums, centre, rest, projection, (values[kept] / trace).tolist(), float(error))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with the column ``whitened``, an array of one double per component.

    Vectors that could take no part in the fit have a null; a column of the
    user's with this name is replaced.
    """

    def project(batch: pd.Series) -> pd.Series:
        out = [None] * len(batch)
        at = np.flatnonzero(batch.notna())
        if len(at):
            for k, row in zip(at, _centred(batch.iloc[at], model.centre, model.rest) @ model.projection):
                out[k] = row
        return pd.Series(out, dtype=object)

    v = F.col(vector_col)
    fits = F.when(_valid(v) & (F.size(v) == len(model.centre)), v)
    return without(vectors, "whitened").withColumn("whitened", F.pandas_udf(project, "array<double>")(fits))
