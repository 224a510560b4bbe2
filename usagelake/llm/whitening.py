"""Whitening of embedding vectors: uncorrelated components of variance one.

Vectors are rounded to integers, and identical ones are grouped: each distinct
vector is fitted once, with a weight, and whitened once, and its rows get the
result by a join. Tasks multiply their centred vectors to partial covariances,
so only matrices of the vectors' dimensions are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.staging import stage
from usagelake.sources.tables import read_table

#: Steps per unit to which vectors are rounded down.
STEPS = 256
COMPONENTS = 4

#: A component with a smaller share of the variance is rounding noise.
LEAST_SHARE = 1e-12


def integer_vectors(table: DataFrame, vector: str, steps: int = STEPS) -> DataFrame:
    """The rows whose vector is whole and finite, with ``x``, its integers."""
    numbers = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return table.filter(F.coalesce(finite, F.lit(False))).withColumn("x", F.transform(numbers, lambda c: F.floor(c * steps)))


def _matrix(batch: pa.RecordBatch | pa.Table, dims: int) -> np.ndarray:
    """The vectors of a batch as rows; missing last entries are 0."""
    column = batch.column("x")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _totals(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """The total weight and the weighted sum of each dimension, exactly."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(dims + 1, np.int64)
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            sums += np.append(weight @ _matrix(batch, dims), weight.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims + 1)), pa.array(sums)], ["i", "part"])

    rows = vectors.mapInArrow(add, "i long, part long").groupBy("i").agg(F.sum("part").alias("total")).collect()
    total = np.zeros(dims + 1, np.int64)
    for row in rows:
        total[row.i] = row.total
    return int(total[-1]), total[:-1]


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance of the vectors, centred before multiplying."""
    dims, mean = len(sums), sums / n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros((dims, dims))
        for batch in batches:
            centred = _matrix(batch, dims) - mean
            part += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array(list(part), pa.list_(pa.float64()))], ["i", "part"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum(rows.column("part").to_pylist(), axis=0)
        return pa.table({"i": rows.column("i")[:1], "part": pa.array([total], pa.list_(pa.float64()))})

    rows = vectors.mapInArrow(multiply, "i long, part array<double>").groupBy("i").applyInArrow(add, "i long, part array<double>")
    return np.array([row.part for row in sorted(rows.collect(), key=lambda r: r.i)]) / n


def principal_axes(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as
    columns; each one's largest entry is positive, so that reruns agree."""
    values, axes = np.linalg.eigh(matrix)
    values, axes = np.maximum(values[::-1][:components], 0), axes[:, ::-1][:, :components]
    largest = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return values, axes * np.sign(largest)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of squares of n * x - sums, exactly; NULL beyond 64 bits."""
    off = x * n - sums
    if off.size and float(np.abs(off).max()) ** 2 * x.shape[1] >= 2.0**63:
        exact = (off.astype(object) ** 2).sum(axis=1)
        return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())
    return pa.array((off**2).sum(axis=1), pa.int64())


def _whitened_once(vectors: DataFrame, n: int, sums: np.ndarray, matrix: np.ndarray, components: int) -> DataFrame:
    """Each distinct vector with its deviation and whitened coordinates."""
    values, axes = principal_axes(matrix, components)
    clear = values > LEAST_SHARE * np.trace(matrix)
    axes = axes * np.where(clear, 1 / np.sqrt(np.where(clear, values, 1)), 0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, len(sums))
            found = pa.array(list((x - sums / n) @ axes), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("weight"), _deviations(x, n, sums), found],
                                             ["x", "weight", "deviation", "whitened"])

    return stage(vectors.mapInArrow(apply, "x array<long>, weight long, deviation long, whitened array<double>"), "whitened-vectors")


def identity_error(vectors: DataFrame, components: int) -> float:
    """Largest entry, either sign, of the weighted covariance of ``whitened``
    minus the identity."""
    w = [F.col("whitened")[i] for i in range(components)]
    total = F.sum("weight")
    means = vectors.agg(*[F.sum(F.col("weight") * c) / total for c in w]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = vectors.agg(*[F.sum(F.col("weight") * (w[i] - means[i]) * (w[j] - means[j])) / total for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened(table: DataFrame, vector: str = "embedding", components: int = COMPONENTS, by_rows: bool = False) -> DataFrame:
    """Whiten the vectors of a table.

    The fit counts each distinct vector once, or with ``by_rows`` as often as
    it occurs. Returns the table's columns in a struct ``source``, and ``n``
    (fitted vectors), ``deviation`` (exact sum over the dimensions of
    (n * x - sum of all x)^2), ``whitened`` and ``explained`` (by component:
    coordinate, and share of the variance) and ``identity_error``, the largest
    difference between the result's covariance and the identity.

    Rows whose vector is NULL or holds a NULL, NaN or infinity are left out.
    Shorter vectors count as filled up with zeros. Components without variance,
    as in a table of equal vectors, are 0. An empty table stays empty.
    """
    rows = integer_vectors(table.select(F.struct(*table.columns).alias("source"), F.col(vector).alias("_vector")), "_vector")
    rows = rows.select("source", "x")
    distinct = rows.groupBy("x").agg(F.count("*").alias("weight"))
    distinct = stage(distinct if by_rows else distinct.withColumn("weight", F.lit(1).cast("long")), "distinct-vectors")
    dims = distinct.agg(F.max(F.size("x"))).first()[0] or 0
    k = min(components, dims)
    if not k:
        n, error, shares, done = 0, 0.0, [], distinct.select("x", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    else:
        n, sums = _totals(distinct, dims)
        matrix = covariance(distinct, n, sums)
        done = _whitened_once(distinct, n, sums, matrix, k)
        error, trace = identity_error(done, k), np.trace(matrix)
        shares = [float(v / trace) if trace > 0 else 0.0 for v in principal_axes(matrix, k)[0]]
    return rows.join(done.drop("weight"), "x").select(
        "source", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every embedding, a row for each."""
    found = whitened(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    by_component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return (found.select("source.vec_id", "n", "deviation", "identity_error", by_component)
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"))
