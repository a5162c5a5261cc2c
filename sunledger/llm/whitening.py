"""Whitening of embeddings by a weighted covariance over their distinct vectors.

Coordinates are put on a grid, where near copies of a vector become equal.
Equal vectors are grouped first: their number is the weight of the one vector
that takes part in the matrix products, and it is whitened once for all of
them. Only sums over all vectors reach the driver, as many as the square of the
dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.frequent import join_values
from sunledger.session import shared_dir

# Grid steps per unit, and the place of 0, which keeps grid coordinates positive.
STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 32

# Larger coordinates count as infinite: their sums would not fit 64 bits.
_LARGEST = 2.0**30


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists of one length as a matrix, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _covariance(vectors: DataFrame, column: str, centre: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Covariance of the lists in column, each as often as its weight says.

    centre: the mean as a whole part and the rest, subtracted one after the
    other so that no digits are lost. Every task adds up one matrix.
    """
    size = len(centre[0])
    first, second = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = _matrix(batch.column(column), size) - centre[0] - centre[1]
            total += (values * batch.column("weight").to_numpy()[:, None]).T @ values
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(total[first, second])], ["i", "j", "value"])

    parts = vectors.select(column, "weight").mapInArrow(products, "i bigint, j bigint, value double")
    out = np.zeros((size, size))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value / n
    return out


def _deviations(x: np.ndarray, sums: list[int], n: int) -> list[int | None]:
    """Sum over dimensions of (n * x - sums)**2 for each row of x, exactly; None beyond 64 bits."""
    whole = [s // n for s in sums]
    rest = [s - n * w for s, w in zip(sums, whole)]
    near = x - np.array(whole)
    most = int(np.abs(near).max(initial=0))
    if most * max(most, n) * len(sums) >= 2**62:
        near = near.astype(object)
    squares, products = (near * near).sum(axis=1), near @ np.array(rest, near.dtype)
    fixed = sum(r * r for r in rest)
    exact = (n * n * int(s) - 2 * n * int(p) + fixed for s, p in zip(squares, products))
    return [value if value < 2**63 else None for value in exact]


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows of vectors as row (all their columns) and x, their grid coordinates.

    Rows whose vector is NULL, has NULL or non-finite entries, or has another
    length than most vectors are left out.
    """
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.forall(column, lambda c: F.abs(c.cast("double")) < _LARGEST)
    x = F.transform(column, lambda c: F.floor(STEPS * c.cast("double")) + ORIGIN)
    kept = vectors.where((F.size(column) == (usual["length"] if usual else 0)) & (F.size(column) > 0) & whole)
    return kept.select(F.struct("*").alias("row"), x.alias("x"))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, by_copies: bool = True) -> DataFrame:
    """vectors with n, deviation, whitened, explained and identity_error, for the rows that on_grid keeps.

    by_copies: equal vectors count as often as they occur; otherwise once.
    n: number of vectors fitted. deviation: squared distance from the mean,
    times n squared, exact, or NULL if it needs more than 64 bits. whitened: an
    array of uncorrelated values of variance 1, from the component with most
    variance on; NULL for components in which the vectors do not differ.
    explained: each component's share of the variance. identity_error: how far
    the covariance of all whitened values is from the identity at most. An
    empty table gives an empty one; columns named like the results are replaced.
    """
    shared_dir(vectors.sparkSession)
    made = ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = on_grid(vectors.drop(*made), column)
    weight = F.col("copies") if by_copies else F.lit(1).cast("bigint")
    distinct = rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight).checkpoint()
    sums = distinct.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("weight") * F.col("col")), F.sum("weight")).orderBy("pos").collect()
    n = sums[0][2] if sums else 1
    totals = [row[1] for row in sums]
    size = len(totals)
    mean = np.array([s // n for s in totals], float), np.array([s % n / n for s in totals])
    covariance = _covariance(distinct, "x", mean, n)
    total = float(np.trace(covariance))
    spread, directions = np.linalg.eigh(covariance)
    spread, directions = spread[::-1][:components], directions[:, ::-1][:, :components]
    varied = int((spread > spread.max(initial=0) * size * np.finfo(float).eps).sum())
    scaled = directions[:, :varied] / np.sqrt(spread[:varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            values = (x - mean[0] - mean[1]) @ scaled
            offsets = np.arange(len(x) + 1, dtype=np.int32) * varied
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            arrays = [batch.column("x"), batch.column("copies"), batch.column("weight"), pa.array(_deviations(x, totals, n), pa.int64()), whitened]
            yield pa.RecordBatch.from_arrays(arrays, ["x", "copies", "weight", "deviation", "whitened"])

    schema = "x array<bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>"
    projected = distinct.mapInArrow(project, schema).checkpoint()
    origin = np.zeros(varied)
    error = float(np.abs(_covariance(projected, "whitened", (origin, origin), n) - np.eye(varied)).max(initial=0)) if varied else 0.0
    missing = F.array_repeat(F.lit(None).cast("double"), len(spread) - varied)
    explained = F.array(*(F.lit(float(e) / total if total else None).cast("double") for e in spread)).cast("array<double>")
    return join_values(rows, projected.drop("weight"), "x").select(
        "row.*",
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        F.concat("whitened", missing).alias("whitened"),
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
