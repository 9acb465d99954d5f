"""Whiten embedding vectors: uncorrelated components of equal variance, the strongest first.

The covariance is added up by Spark tasks. Its eigenvectors are found in single
precision and then corrected by the iteration of Ogita and Aishima: matrix
products in extended precision, each round about doubling the correct digits.
Eigenvalues too close for that are separated by small solves within their cluster.

Vectors that are null or empty, or hold null or non-finite entries, are left out.
The others must have one common length. Repeated vectors count once in the
covariance, and each of their rows is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

SCALE, OFFSET = 64, 1_000_000  # entries become whole numbers: floor(SCALE * entry) + OFFSET
ROUNDS = 30
SCHEMA = ("vec_id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def eigenvectors(matrix: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(matrix).max(initial=0) or 1
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(rounds):
        r, s = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2  # a rounding difference, over a small gap, would tilt two vectors
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values)
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        off = s - np.diag(values)
        close = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        np.fill_diagonal(step, np.diag(r) / 2)
        x = x + x @ step
        # Runs of neighbouring values closer than what is still wrong are solved on their own.
        for run in np.split(np.arange(len(a)), 1 + np.flatnonzero(-np.diff(values) > close)):
            if len(run) > 1:
                part = x[:, run]
                inner = part.T @ (a @ part) - values[run].mean() * (part.T @ part)
                top = np.abs(inner).max()
                if top > 0:
                    x[:, run] = part @ np.linalg.eigh((inner / top).astype(float))[1][:, ::-1]
        if np.abs(step).max(initial=0) < 1e-17:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values)
    return (values[order] * size).astype(float), x[:, order].astype(float)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``(1, v)`` times its transpose, over ``v = values(x)`` of all rows of column ``x``.

    Each task sends one matrix, row by row, so that no place has to hold them all.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                found = values(_rows(batch.column(0)))
                found = np.c_[np.ones(len(found)), found]
                total = total + found.T @ found
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array([row.tobytes() for row in total], pa.binary())], ["row", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": group["row"][:1], "sums": [sum(map(np.frombuffer, group["sums"])).tobytes()]})

    rows = (vectors.select("x").mapInArrow(products, "row int, sums binary")
            .groupBy("row").applyInPandas(add, "row int, sums binary").collect())
    return np.array([np.frombuffer(r.sums) for r in sorted(rows)])


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Each vector's first ``components`` whitened components, one row for each.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``n`` is the number of different vectors and ``deviation`` the squared
    distance from their mean times n squared, an exact whole number. ``explained``
    is the component's share of the whole variance. ``identity_error`` is the
    largest difference between the covariance of all components returned and the
    identity. A component without variance has a null ``whitened``.
    """
    spark, schema = embeddings.sparkSession, SCHEMA.format(embeddings.schema["vec_id"].dataType.simpleString())
    entry = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entry, lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    vectors = embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))
    fit = materialize(vectors.select("x").distinct(), "distinct-vectors")

    sums = sorted(fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).collect())  # one row for each dimension
    if not sums:
        return spark.createDataFrame([], schema)
    if len({r.n for r in sums}) > 1:
        raise ValueError("the vectors differ in length")
    n = sums[0].n
    # Whole numbers next to the mean: products of what is left are exact.
    middle = np.array([round(r.total / n) for r in sums])
    left = np.array([r.total - n * int(m) for r, m in zip(sums, middle)], np.int64)
    mean = left.astype(np.longdouble) / n
    covariance = moments(fit, lambda rows: (rows - middle).astype(float))[1:, 1:].astype(np.longdouble) / n - np.outer(mean, mean)
    values, axes = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    k = min(components, len(values))
    varied = values[:k] > 1e-13 * max(trace, 1e-300)
    basis = axes[:, :k][:, varied] / np.sqrt(values[:k][varied])
    shift = mean.astype(float)

    def project(rows: np.ndarray) -> np.ndarray:
        return ((rows - middle) - shift) @ basis

    error = None
    if varied.any():
        seen = moments(fit, project) / n
        error = float(np.abs(seen[1:, 1:] - np.outer(seen[0, 1:], seen[0, 1:]) - np.eye(varied.sum())).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch.column(1))
                near, white = rows - middle, np.full((len(rows), k), np.nan)
                white[:, varied] = project(rows)
                flat = pa.array(white.ravel(), pa.float64(), from_pandas=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array((near * near).sum(axis=1)), pa.array(near @ left),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * k, pa.int32()), flat)],
                    ["vec_id", "squares", "along", "white"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    projected = vectors.mapInArrow(run, f"vec_id {kind}, squares long, along long, white array<double>")
    wide = "decimal(38,0)"
    count = F.lit(n).cast(wide)
    deviation = (count * count * F.col("squares").cast(wide) - 2 * count * F.col("along").cast(wide)
                 + F.lit(sum(int(v) ** 2 for v in left)).cast(wide)).cast(wide)
    explained = F.array(*[F.lit(float(v) / trace if trace else None).cast("double") for v in values[:k]])
    return (projected.select("vec_id", deviation.alias("deviation"), F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
