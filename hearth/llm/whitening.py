"""Whitening embeddings by shifted CholeskyQR.

The covariance's eigenvectors come from the centred rows' triangular factor R, not from their Gram matrix
alone, whose rounding errors would drown the small components.  Each pass over the rows sums a Gram matrix, whose
Cholesky factor orthogonalises the rows by a triangular solve.  A shift keeps the first factor positive however badly
conditioned the rows are, and the next passes undo it.  The product of the factors is R, and its singular value
decomposition gives the components.  Only sums with one entry for each pair of dimensions leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes that orthogonalise the rows.  One is shifted, two undo the shift, and one more serves rank-deficient rows.
PASSES = 4
#: Components that vary less than this, as a share of the largest's deviation, are rounding errors.
NOISE = 1e-9


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found in ``n`` vectors: exact ``sums`` per dimension if entries are integers, one unit
    component a row by falling variance, the variances, and the variance of all dimensions together."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums], float)

    @property
    def projection(self) -> np.ndarray:
        return (self.components / np.sqrt(self.variances)[:, None]).T


def is_usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and has only finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def gram_matrix(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the products of each two columns, over all rows as ``prepare`` returns them.  ``vectors`` has one array column."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                entries = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                rows = prepare(entries.reshape(batch.num_rows, -1))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    sums = vectors.mapInArrow(part, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    found = np.zeros((sums["i"].max() + 1,) * 2)
    found[sums["i"], sums["j"]] = found[sums["j"], sums["i"]] = sums["value"]
    return found


def upper_factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix of ``n`` rows, shifted on demand or if the matrix has none."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * (np.linalg.norm(gram, 2) or 1)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_whitening(vectors: DataFrame, column: str, *, components: int | None = None) -> Whitening | None:
    """Fit to the usable vectors in ``column``, by default with all components that vary.

    Copies count as often as they occur.  The table is read six times, so store it first if it is costly.  Where
    vectors differ in length, those of the most common length count (the longer among equals).  None if no vector is usable.
    """
    usable = vectors.where(is_usable(F.col(column))).select(column)
    sizes = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size, n = sizes
    usable = usable.where(F.size(column) == size)
    sums = usable.select(F.posexplode(column).alias("i", "value")).groupBy("i").agg(F.sum("value").alias("total")).orderBy("i").collect()
    mean = np.array([row["total"] / n for row in sums])
    factors: list[np.ndarray] = []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        centred = (rows - mean).T
        for factor in factors:
            centred = np.linalg.solve(factor.T, centred)
        return centred.T

    for turn in range(PASSES):
        gram = gram_matrix(usable, orthogonal)
        if turn == 0:
            total = float(np.trace(gram)) / n
        factors.append(upper_factor(gram, n, shifted=turn == 0))
        if turn and np.abs(gram - np.eye(size)).max() < 1e-9:
            break
    whole = np.eye(size)
    for factor in factors:
        whole = factor @ whole
    _, deviations, directions = np.linalg.svd(whole)
    kept = int((deviations > NOISE * deviations[0]).sum()) if total else 0
    kept = min(kept, components or size)
    return Whitening(n, [row["total"] for row in sums], directions[:kept], deviations[:kept] ** 2 / n, total)


def whitened(vector: Column, fit: Whitening) -> Column:
    """The vector's centred projections on the components, each of variance 1 over the fitted vectors.

    Null for vectors that are not usable or have another length than the fitted ones.
    """
    mean, projection = fit.mean, fit.projection

    def project(vectors: pd.Series) -> pd.Series:
        known = vectors.dropna()
        if known.empty:
            return vectors
        found = iter((np.stack(known.to_list()) - mean) @ projection)
        return pd.Series([None if v is None else next(found) for v in vectors], dtype=object)

    fits = is_usable(vector) & (F.size(vector) == len(mean))
    return F.pandas_udf(project, "array<double>")(F.when(fits, vector))


def identity_error(vectors: DataFrame, column: str, fit: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity matrix, at most.  All vectors must be fitted ones."""
    mean, projection = fit.mean, fit.projection
    if not len(fit.components):
        return 0.0
    return float(np.abs(gram_matrix(vectors.select(column), lambda rows: (rows - mean) @ projection) / fit.n - np.eye(len(fit.components))).max())
