"""Whitened leading components of embedding vectors.

The covariance matrix is as wide as a vector, so its eigenvalues are found on
the driver; everything that grows with the table runs in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import run_dir


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: by the law of
    inertia, as many as the LDLᵀ factors of the shifted matrix have positive pivots."""
    size = max(np.abs(matrix).max(), np.finfo(float).tiny)
    while True:
        rest, count = matrix - shift * np.eye(len(matrix)), 0
        while len(rest):
            at = int(np.abs(rest.diagonal()).argmax())
            pivot, column = rest[at, at], np.delete(rest[:, at], at)
            if abs(pivot) <= 1e-14 * size:
                break
            count += pivot > 0
            rest = np.delete(np.delete(rest, at, 0), at, 1) - np.outer(column, column) / pivot
        if not len(rest) or np.abs(rest).max() <= 1e-14 * size:  # what remains equals the shift
            return count
        shift += 1e-13 * size


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of a covariance matrix, falling,
    and their unit eigenvectors as columns.

    Counting the eigenvalues above a shift halves an interval until it holds one of
    them alone (or several that are equal).  Inverse iteration from its middle, then
    Rayleigh quotient iteration, finds the vector, kept at right angles to those
    before it.  Counts on both sides of the result certify its number.
    """
    d = len(matrix)
    size = float(np.abs(matrix).sum(axis=1).max()) if d else 0.0
    rng, values, vectors = np.random.default_rng(7), [], np.zeros((d, 0))
    for number in range(1, min(most, d) + 1):
        low, high = 1e-12 * size, 1.001 * size
        if size == 0 or eigenvalues_above(matrix, low) < number:
            break
        over_low, over_high, found = d, 0, None
        while found is None:
            middle = (low + high) / 2
            over = eigenvalues_above(matrix, middle)
            low, over_low, high, over_high = (middle, over, high, over_high) if over >= number else (low, over_low, middle, over)
            if over_low - over_high == 1 or high - low < 1e-13 * size:
                found = _iterate(matrix, low, high, vectors, rng.standard_normal(d), size)
        value, vector = found
        near = 1e-11 * size
        if not eigenvalues_above(matrix, value + near) < number <= eigenvalues_above(matrix, value - near):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _iterate(matrix, low, high, known, vector, size):
    """The eigenpair between ``low`` and ``high``, or None where the interval is still too wide."""
    shift = (low + high) / 2
    for step in range(40):
        moved = matrix - shift * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(moved, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            vector = np.linalg.solve(moved + 1e-15 * size * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4e-15 * size * len(matrix) ** 0.5 and step > 5:
            return (value, vector) if low - 1e-12 * size <= value <= high + 1e-12 * size else None
        if step >= 4:  # by now nearest to the interval's own eigenvalue
            shift = value
    return (value, vector) if high - low < 1e-13 * size else None


def _table(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of centred vectors times ``basis``; each task sends one matrix."""
    width = basis.shape[1]

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (_table(batch["x"], len(mean)) - mean) @ basis
            total += centred.T @ centred
        yield pd.DataFrame({"i": range(width), "line": list(total)})

    lines = fit.mapInPandas(squares, "i int, line array<double>").groupBy("i").agg(
        F.array(*(F.sum(F.col("line")[j]) for j in range(width))).alias("line"))
    return np.array([r["line"] for r in lines.orderBy("i").collect()]).reshape(width, width) / n


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        components: int = 4, steps: int = 256) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance 1.

    Entries are rounded down to ``steps`` steps a unit.  Components are fitted on the
    distinct rounded vectors, so repeated ones don't pull them.

    Returns, for each vector and component (int, from 1): id_col, component, n (distinct
    vectors), deviation (long: the squared distance to the mean times n², exact, null
    beyond a long), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened values is from the identity).

    Vectors that are null or hold null, NaN or infinite entries are left out.  Shorter
    vectors count as if zeros followed.  Repeated rows stay.  There are fewer components
    where vectors vary in fewer directions; equal or no vectors give an empty result.
    """
    e = F.col(vector_col)
    finite = F.forall(e, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = vectors.where(e.isNotNull() & finite).select(
        F.col(id_col), F.transform(e, lambda c: F.floor(c.cast("double") * steps)).alias("x"))
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    whole.select("x").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    n, width = fit.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((_table(b["x"], width).sum(axis=0) for b in batches), np.zeros(width, np.int64))
        yield pd.DataFrame({"i": range(width), "total": total})

    sums = np.zeros(width, np.int64)
    for i, total in fit.mapInPandas(add_up, "i int, total long").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = total
    mean = sums / max(n, 1)
    variance = _covariance(fit, max(n, 1), mean, np.eye(width)) if width else np.zeros((0, 0))
    values, axes = leading_eigenpairs(variance, components)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(_covariance(fit, n, mean, scaled) - np.eye(len(values))).max()) if len(values) else 0.0

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        rows = _table(x, width)
        largest = max(n * int(np.abs(rows).max(initial=0)) + int(np.abs(sums).max(initial=0)), 1)
        exact = rows if largest**2 * width < 2**63 else rows.astype(object)
        deviation = [int(v) if v < 2**63 else None for v in ((n * exact - sums) ** 2).sum(axis=1)]
        return pd.DataFrame({"deviation": pd.array(deviation, "Int64"), "whitened": list((rows - mean) @ scaled)})

    share = _doubles(values / variance.trace() if len(values) else values)
    found = whole.select(id_col, project("x").alias("p")).select(id_col, "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return found.select(id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def _doubles(values: np.ndarray) -> Column:
    return F.array(*(F.lit(float(v)) for v in values)).cast("array<double>")
