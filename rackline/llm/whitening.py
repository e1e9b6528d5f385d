"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays in Spark.  From a
random block of directions V, products X V and X'U alternate; what is new in
each gives the next blocks of orthonormal bases U and V, between which X is
a small block bidiagonal matrix.  Its singular values and vectors give the
deviations and components of X.

U has as many rows as there are vectors and is never stored.  As U = X C for
a small C, one pass over the vectors yields X'X P for the next directions P,
and from it X'U and all inner products that full reorthogonalisation needs.
A block as wide as the components asked for finds repeated eigenvalues too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackline.session import cut_lineage

# Shares of the largest singular value: below the first a direction holds
# nothing but rounding; at the second a component is exact to the last digits.
NOTHING = 1e-7
SETTLED = 1e-15


def fixed_point(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """A vector's entries as whole numbers: ``floor(scale * c) + offset``; null if one is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + offset))


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the sum of each dimension."""

    n: int
    sums: np.ndarray

    def rows(self, batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
        """``n`` times each vector minus the sums, in whole numbers."""
        return batch.column(column).flatten().to_numpy().reshape(-1, len(self.sums)) * self.n - self.sums


def _summed(vectors: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(batch)``, a small matrix, over all batches; tasks and Spark add up, the driver gets one matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"line": range(len(total)), "entries": list(total)}, schema)

    schema = pa.schema([("line", pa.int32()), ("entries", pa.list_(pa.float64() if kind == "double" else pa.int64()))])
    sums = (
        vectors.mapInArrow(run, f"line int, entries array<{kind}>")
        .select("line", F.posexplode("entries")).groupBy("line", "pos").agg(F.sum("col").alias("entry")).collect()
    )
    matrix = np.zeros((1 + max(r["line"] for r in sums), 1 + max(r["pos"] for r in sums)), float if kind == "double" else np.int64)
    for r in sums:
        matrix[r["line"], r["pos"]] = r["entry"]
    return matrix


def _block(matrix: np.ndarray, against: list[np.ndarray], least: float) -> np.ndarray:
    """Orthonormal columns that span ``matrix`` beyond the columns of ``against``; directions below ``least`` are dropped."""
    for _ in range(2):
        for known in against:
            matrix = matrix - known @ (known.T @ matrix)
    left, lengths, _ = np.linalg.svd(matrix, full_matrices=False)
    left = left[:, lengths > least]
    for known in against:
        left = left - known @ (known.T @ left)
    return np.linalg.qr(left)[0]


def principal_axes(vectors: DataFrame, centre: Centre, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) of the covariance of ``x`` and its eigenvalues, falling.

    There are at most ``components``, and fewer if the vectors vary in fewer directions.
    """
    size = len(centre.sums)

    def squared(directions: np.ndarray) -> np.ndarray:
        """X'X P for the columns P."""
        def part(batch: pa.RecordBatch) -> np.ndarray:
            rows = centre.rows(batch) / centre.n
            return rows.T @ (rows @ directions)

        return _summed(vectors, part)

    width = min(components, size)
    start = np.random.default_rng(0).standard_normal((size, width))
    right, maps, across = [np.linalg.qr(start)[0]], [], []  # V, C with U = X C, and X'U
    longest = 0.0
    while True:
        # X V without what lies in the earlier blocks of U.
        ahead = right[-1]
        for _ in range(2):
            for c, xu in zip(maps, across, strict=True):
                ahead = ahead - c @ (xu.T @ ahead)
        image = squared(ahead)
        inner = ahead.T @ image
        squares, turn = np.linalg.eigh((inner + inner.T) / 2)
        longest = max(longest, float(np.sqrt(max(squares[-1], 0))))
        real = squares > (NOTHING * longest) ** 2
        maps.append(ahead @ turn[:, real] / np.sqrt(squares[real]))
        across.append(image @ turn[:, real] / np.sqrt(squares[real]))
        basis = np.hstack(right)
        left, deviations, turned = np.linalg.svd(np.hstack(across).T @ basis)
        new = _block(across[-1], right, NOTHING * longest)[:, :size - basis.shape[1]]
        # How far X'u of each found component still points out of V.
        outside = (new.T @ across[-1]) @ left[len(left) - across[-1].shape[1]:, :components]
        if not new.shape[1] or (np.abs(outside) <= SETTLED * longest).all():
            keep = deviations[:components] > NOTHING * longest
            return (basis @ turned[:len(deviations)].T)[:, :components][:, keep], deviations[:components][keep] ** 2 / centre.n
        right.append(new)


def whiten(table: DataFrame, vector: Column, components: int = 8, id_column: str = "vec_id") -> DataFrame:
    """Every vector's coordinates along the main components, each with deviation 1.

    ``vector`` gives arrays of whole numbers (see ``fixed_point``).  Rows in
    which it is null are left out, as are those whose length is not the most
    frequent one.  A row stands for each vector and component:
    ``n`` vectors in all; ``deviation``, the sum of squares of n times the
    vector minus the sums (null if beyond a long); ``whitened``; ``explained``,
    the component's share of all variance; and ``identity_error``, how far the
    covariance of the result is from the identity.

    Repeated rows count as often as they stand there; vectors that vary in
    fewer directions have fewer components; an empty table, or one of equal
    vectors, gives no rows.
    """
    schema = T.StructType([
        table.schema[id_column], T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType()),
    ])
    nothing = table.sparkSession.createDataFrame([], schema)
    found = cut_lineage(table.select(F.col(id_column).alias("id"), vector.alias("x")).where("x is not null"), "vectors")
    length = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None or not length["size"]:
        return nothing
    found = found.where(F.size("x") == length["size"])
    vectors = found.select("x")
    size = length["size"]
    sums = _summed(vectors, lambda b: b.column("x").flatten().to_numpy().reshape(-1, size).sum(axis=0)[None], "bigint")[0]
    centre = Centre(length["count"], sums)
    axes, variances = principal_axes(vectors, centre, components)
    if not len(variances):
        return nothing
    total = _summed(vectors, lambda b: np.square(centre.rows(b) / centre.n).sum(keepdims=True))[0, 0] / centre.n
    scaled = axes / np.sqrt(variances)

    def coordinates(batch: pa.RecordBatch) -> np.ndarray:
        return centre.rows(batch) / centre.n @ scaled

    mean = _summed(vectors, lambda b: coordinates(b).sum(axis=0)[None])[0] / centre.n

    def products(batch: pa.RecordBatch) -> np.ndarray:
        rows = coordinates(batch) - mean
        return rows.T @ rows

    error = float(np.abs(_summed(vectors, products) / centre.n - np.eye(len(variances))).max())
    shares = variances / total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, each = batch.num_rows, len(variances)
            whole = centre.rows(batch)
            too_long = np.square(whole.astype(float)).sum(axis=1) > 2.0**63 * (1 - 1e-12)
            deviation = pa.array(np.square(whole).sum(axis=1), mask=too_long)
            of_row = pa.array(np.repeat(np.arange(rows), each))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(of_row), pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), rows)),
                pa.repeat(pa.scalar(centre.n, pa.int64()), rows * each), deviation.take(of_row),
                pa.array(coordinates(batch).ravel()), pa.array(np.tile(shares, rows)),
                pa.repeat(pa.scalar(error), rows * each),
            ], names=schema.names)

    return found.mapInArrow(run, schema)
