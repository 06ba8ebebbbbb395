"""Whitening embeddings by principal components that are exact up to the last rounding.

Vectors are rounded down to steps of ``1 / STEPS``, so their scatter matrix is one of whole
numbers and adds up exactly in any order. Its characteristic polynomial is found modulo many
primes, each in a Spark task, by reduction to Hessenberg form, and put together by Chinese
remaindering. All roots of that polynomial are real, so changes of sign among the
coefficients of a shifted copy count the roots above any point. That isolates the largest
ones, and inverse iteration with many digits gives their components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, gcd, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table

STEPS = 64
COMPONENTS = 16
ROOT_BITS = 160  # the trace is at least two to this power in units of a root's error
DIGITS = 80
_EXACT = 2.0**53  # doubles hold all whole numbers up to there


def whole_steps(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and the ``vector`` in whole steps, without rows whose vector is missing or has an
    entry that is missing or not finite. Shorter vectors get zeros at the end."""
    values = F.col(vector_column)
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform(values, lambda x: F.floor(x.cast("double") * STEPS).cast("bigint"))
    whole = vectors.where(values.isNotNull() & ~F.coalesce(bad, F.lit(True))).select(F.col(id_column).alias("id"), steps.alias("vector"))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    return whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def _product(rows: np.ndarray) -> np.ndarray:
    """The sums of all products of two columns, without rounding if the rows are whole numbers."""
    if rows.dtype == np.int64:
        if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) >= _EXACT:
            return rows.astype(object).T @ rows.astype(object)
        return (rows.astype(float).T @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T @ rows


def _moments(blocks: Iterable[np.ndarray], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The products' sums of a partition's rows, numbered; a column of ones gives count and sums."""
    total = 0
    for rows in filter(len, blocks):
        total = total + _product(np.hstack([np.ones((len(rows), 1), rows.dtype), rows]))
    if not np.isscalar(total):
        values = total[np.triu_indices(len(total))]
        values = pa.array([Decimal(int(v)) for v in values], kind) if pa.types.is_decimal(kind) else pa.array(values, kind)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), values], ["place", "value"])


def _symmetric(sums: DataFrame) -> np.ndarray:
    """The matrix of all partitions' sums; its size depends on the vectors' length only."""
    values = [r["total"] for r in sums.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()]
    size = int((2 * len(values)) ** 0.5)
    out = np.zeros((size, size), object)
    out[np.triu_indices(size)] = [int(v) if isinstance(v, Decimal) else v for v in values]
    return np.where(np.tri(size, dtype=bool), out.T, out)


def _is_prime(n: int) -> bool:
    """Exact for odd numbers below 2**32."""
    odd = (n - 1) // (twos := (n - 1) & (1 - n))
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x != 1 and all(pow(x, 1 << k, n) != n - 1 for k in range(twos.bit_length() - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial modulo a prime below 2**31, lowest power first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        pivot = m + int(np.argmax(h[m:, m - 1] != 0))
        if not h[pivot, m - 1]:
            continue
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # of each leading part of the matrix
    found[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        found[k + 1] = (np.append(0, found[k, :-1]) - (weights[:, None] * found[:k + 1] % p).sum(0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, lowest power first, of a matrix of whole numbers that has no
    negative eigenvalue. Each task finds them modulo some primes."""
    size, trace = len(matrix), int(np.trace(matrix))
    bound = 2 * max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1)) + 1
    primes, n = [], 2**31 - 1
    while prod(primes) <= bound:
        primes += [n] * _is_prime(n)
        n -= 2

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "rests"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(tasks).mapInArrow(solve, "prime bigint, rests array<bigint>").collect()
    whole = prod(primes)
    weights = [whole // r["prime"] * pow(whole // r["prime"], -1, r["prime"]) for r in rows]
    sums = [sum(w * r["rests"][k] for w, r in zip(weights, rows)) % whole for k in range(size + 1)]
    return [s - whole if 2 * s > whole else s for s in sums]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only lie above a point."""
    shifted = list(coefficients)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], most: int) -> list[Decimal]:
    """The largest positive roots, repeated ones as often as they occur, to at least
    ``ROOT_BITS`` binary digits below their sum. All roots must be real, none negative."""
    size = len(coefficients) - 1
    zeros = next(k for k, c in enumerate(coefficients) if c)
    trace = -coefficients[size - 1] if size else 0
    scale = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << scale * (size - k) for k, c in enumerate(coefficients)]
    above = {0: size - zeros, (trace << scale) + 1: 0}
    roots = []
    for k in range(1, min(most, size - zeros) + 1):
        low = max(p for p, n in above.items() if n >= k)
        high = min(p for p, n in above.items() if n < k)
        while high - low > 1:
            middle = (low + high) // 2
            if above.get(low) == k and above.get(high) == k - 1:  # one root: the sign tells its side
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                count = k if value and (value < 0) == (k % 2 == 1) else k - 1
            else:
                count = roots_above(scaled, middle)
            above[middle] = count
            low, high = (middle, high) if count >= k else (low, middle)
        roots.append(Decimal(high) / (1 << scale))
    return roots


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of a system of equations that may be singular but for rounding."""
    rows = np.hstack([matrix, right[:, None]])
    size, least = len(rows), max(abs(matrix).max(), Decimal(1)).scaleb(10 - DIGITS)
    for k in range(size):
        pivot = k + int(np.argmax(abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        if abs(rows[k, k]) < least:
            rows[k, k] = least
        rows[k + 1:, k:] = rows[k + 1:, k:] - (rows[k + 1:, k] / rows[k, k])[:, None] * rows[k, k:]
    out = rows[:, size].copy()
    for k in range(size - 1, -1, -1):
        out[k] = (out[k] - (rows[k, k + 1:size] * out[k + 1:]).sum()) / rows[k, k]
    return out


def unit_components(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector of a symmetric matrix for each of its eigenvalues, as columns; those
    of equal eigenvalues are orthogonal too. Each one's largest entry is positive."""
    exact, found = np.vectorize(Decimal, otypes=[object])(matrix), []

    def unit(v: np.ndarray) -> np.ndarray:
        for other in found:
            v = v - (v * other).sum() * other
        return v / (v * v).sum().sqrt()

    for number, root in enumerate(roots):
        vector = unit(np.array([Decimal((k + 1) * 7919 * (number + 3) % 10007 + 1) for k in range(len(matrix))], object))
        for _ in range(2):
            vector = unit(_solved(exact - np.diag([root] * len(matrix)), vector))
        found.append(vector * (1 if vector[int(np.argmax(abs(vector)))] > 0 else -1))
    return np.array(found, float).reshape(len(roots), len(matrix)).T


@dataclass(frozen=True)
class Whitening:
    """What centres, turns and scales a vector: the number of vectors it was fitted on, their
    sums, and each component with its deviation and share of the whole variance."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Differences from the mean, times the count; without rounding."""
        fits = self.count * (float(np.abs(rows).max(initial=0)) + 1) * 2 < 2.0**62
        return rows * self.count - np.array(self.sums, np.int64) if fits else rows.astype(object) * self.count - np.array(self.sums, object)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(float) / self.count @ self.components / self.deviations


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Fit on the ``vector`` of all rows, which have equal lengths. Components without any
    variance are left out, so there may be fewer than ``most``, or none."""
    kind = pa.decimal128(38, 0)
    blocks = vectors.select("vector").mapInArrow(lambda batches: _moments((_matrix(b.column(0)) for b in batches), kind), "place int, value decimal(38,0)")
    moments = _symmetric(blocks)
    count, sums = (int(moments[0, 0]), moments[0, 1:]) if len(moments) else (0, np.zeros(0, object))
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)  # the covariance times count**2
    if not scatter.any():
        return Whitening(count, tuple(sums), np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    unit = gcd(*scatter.flat)
    scatter = scatter // unit
    with localcontext(prec=DIGITS):
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), most)
        deviations = [float((root * unit).sqrt() / count) for root in roots]
        explained = [float(root / int(np.trace(scatter))) for root in roots]
        return Whitening(count, tuple(sums), unit_components(scatter, roots), np.array(deviations), np.array(explained))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each row's ``id``, its ``whitened`` vector, and the ``deviation``: the sum of its squared
    differences from the mean, times the squared count, exactly."""

    def turned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(_matrix(batch.column(1)))
            exact = float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2.0**62
            squares = (centred * centred if exact else centred.astype(object) ** 2).sum(1)
            deviation = pa.array([Decimal(int(s)) for s in squares], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(model.whitened(centred)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(turned, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """The largest difference between the whitened rows' covariance and the identity."""
    if not len(model.deviations):
        return None
    rows = whiten(vectors.select(F.lit(0).alias("id"), "vector"), model).select("whitened")
    moments = _symmetric(rows.mapInArrow(lambda batches: _moments((_matrix(b.column(0)) for b in batches), pa.float64()), "place int, value double")).astype(float)
    mean = moments[0, 1:] / model.count
    return float(np.abs(moments[1:, 1:] / model.count - np.outer(mean, mean) - np.eye(len(mean))).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the leading principal components of the distinct ones, each with unit
    variance: a row for each embedding and component."""
    vectors = whole_steps(table(spark, folder, "embeddings"), "vec_id", "embedding")
    distinct = kept(vectors.select("vector").distinct(), "distinct-vectors")
    model = fit_whitening(distinct)
    explained = F.get(F.array(*[F.lit(float(e)) for e in model.explained]), F.col("place")) if len(model.explained) else F.lit(None).cast("double")
    return whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"), "whitened", explained.alias("explained"),
        F.lit(identity_error(distinct, model)).cast("double").alias("identity_error"))
