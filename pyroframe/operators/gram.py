"""Distributed sums of cross products (Gram matrices) over numeric columns.

Each partition turns its rows into a NumPy block and emits its partial sums as long
rows ``(i, j, ...)``; a grouped sum merges the partials. The result is p x p numbers
whatever the row count, so it is the only thing that reaches the driver. Columns are
shifted by a per-column constant (normally their mean) before squaring, which keeps
the sums well conditioned for large offsets such as temperatures in kelvin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import present_double_sql
from pyroframe.operators.melt import moments

LISTWISE_SCHEMA = "i int, j int, n long, sxy double"
MERGE_TASKS = 16


def _numeric_block(df: DataFrame, cols: list[str]) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(*[f"{present_double_sql(c, fields[c])} AS `_c{k}`" for k, c in enumerate(cols)])


def listwise_cross_products(df: DataFrame, cols: list[str], shift: list[float]) -> tuple[int, np.ndarray]:
    """(n, S) over rows where every column is present; S[i, j] = sum (x_i - s_i)(x_j - s_j)."""
    p = len(cols)
    block = _numeric_block(df, cols).dropna(how="any")
    shift_arr = np.asarray(shift, dtype=float)
    iu, ju = np.triu_indices(p)

    def partial(batches):
        acc = np.zeros((p, p))
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf.to_numpy(dtype=float) - shift_arr
            acc += x.T @ x
            n += len(pdf)
        if n:
            yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"),
                                "n": np.full(len(iu), n, dtype="int64"), "sxy": acc[iu, ju]})

    sums = (block.mapInPandas(partial, LISTWISE_SCHEMA)
            .groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum("sxy").alias("sxy")).collect())
    s = np.zeros((p, p))
    n = 0
    for r in sums:
        s[r["i"], r["j"]] = s[r["j"], r["i"]] = r["sxy"]
        n = r["n"]
    return n, s


def summarized_by(block: DataFrame, group: str, summarize: Callable[[np.ndarray], np.ndarray],
                  merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each whole number in ``group``, one array that sums up its rows of a numeric block.

    ``summarize`` turns a matrix of rows into an array, ``merge`` two such arrays into one.
    Partitions are merged on the executors into ``MERGE_TASKS`` arrays for each group, the
    driver merges those.
    """

    def folded(arrays: Iterable[tuple[int, np.ndarray]]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for key, array in arrays:
            totals[key] = merge(totals[key], array) if key in totals else array
        for key, total in totals.items():
            yield pd.DataFrame({"group": [key], "shape": [list(total.shape)], "numbers": [total.ravel()]})

    def summed(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
        return ((int(key), summarize(rows.drop(columns=group).to_numpy(dtype=float))) for pdf in batches for key, rows in pdf.groupby(group))

    def restored(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
        return ((int(key), np.asarray(numbers, dtype=float).reshape(tuple(shape))) for pdf in batches
                for key, shape, numbers in zip(pdf["group"], pdf["shape"], pdf["numbers"]))

    schema = "group bigint, shape array<int>, numbers array<double>"
    parts = block.mapInPandas(lambda batches: folded(summed(batches)), schema)
    rows = parts.repartition(MERGE_TASKS).mapInPandas(lambda batches: folded(restored(batches)), schema).toPandas()
    out: dict[int, np.ndarray] = {}
    for key, array in restored([rows]):
        out[key] = merge(out[key], array) if key in out else array
    return out


def summarized(block: DataFrame, summarize: Callable[[np.ndarray], np.ndarray],
               merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """One array that sums up all rows of a numeric block (None without rows)."""
    return summarized_by(block.withColumn("_all", F.lit(0)), "_all", summarize, merge).get(0)


def pairwise_moments(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """Per ordered pair (i, j), over the rows where both are present: ``n``, and of column i
    the ``mean``, the smallest and largest value and the sum of squares around the mean
    (``square``); ``product`` is the sum of products around both means. Parts are centred on
    their own means before they merge, so large offsets cost no precision."""

    def summarize(x: np.ndarray) -> np.ndarray:
        p = x.shape[1]
        present = ~np.isnan(x)
        out = np.zeros((6, p, p))
        patterns, which = np.unique(present, axis=1, return_inverse=True)
        for k in range(patterns.shape[1]):  # columns present on the same rows go together
            group, rows = np.flatnonzero(which.ravel() == k), patterns[:, k]
            if not rows.any():
                continue
            here, there = present[rows], x[rows]
            n = here.sum(0)
            mean = np.where(here, there, 0.0).sum(0) / np.maximum(n, 1)
            centred = np.where(here, there - mean, 0.0)
            out[0][:, group], out[1][:, group] = n[:, None], mean[:, None]
            out[2][:, group] = (centred ** 2).sum(0)[:, None]
            out[3][:, group] = centred.T @ (there[:, group] - mean[group])
            out[4][:, group] = np.where(here, there, np.inf).min(0)[:, None]
            out[5][:, group] = np.where(here, there, -np.inf).max(0)[:, None]
        absent = out[0] == 0
        out[4][absent], out[5][absent] = np.inf, -np.inf
        return out

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = a[0] + b[0]
        share = b[0] / np.maximum(n, 1)
        apart = b[1] - a[1]
        both = a[0] * share
        return np.stack([n, a[1] + apart * share, a[2] + b[2] + apart ** 2 * both, a[3] + b[3] + apart * apart.T * both,
                         np.minimum(a[4], b[4]), np.maximum(a[5], b[5])])

    total = summarized(_numeric_block(df, cols), summarize, merge)
    if total is None:
        total = np.zeros((6, len(cols), len(cols)))
    return dict(zip(("n", "mean", "square", "product", "low", "high"), total))


def triangular_factor(df: DataFrame, cols: list[str], shift: list[float]) -> np.ndarray | None:
    """The triangular factor of the matrix of a column of ones and the shifted columns, over
    the rows where all are present: as good as the rows themselves for least squares."""
    moved = np.asarray(shift, dtype=float)
    factor = lambda x: np.linalg.qr(x, mode="r")
    return summarized(_numeric_block(df, cols).dropna(how="any"), lambda x: factor(np.column_stack([np.ones(len(x)), x - moved])),
                      lambda a, b: factor(np.vstack([a, b])))


def column_means(df: DataFrame, cols: list[str], complete_only: bool = False) -> tuple[list, list, list, int]:
    """Means, minima and maxima of each column's present values (or over the rows where
    all are present), plus the row count used, from one grouped aggregate."""
    src = df
    names = list(cols)
    if complete_only:
        src = _numeric_block(df, cols).dropna(how="any")
        names = [f"_c{k}" for k in range(len(cols))]
    stats = moments(src, names)
    p = len(cols)
    rows = max([st["rows"] for st in stats.values()] or [0])
    return ([stats.get(k, {}).get("mean") for k in range(p)], [stats.get(k, {}).get("min") for k in range(p)],
            [stats.get(k, {}).get("max") for k in range(p)], rows)


def shift_of(means: list) -> list[float]:
    return [0.0 if m is None or not np.isfinite(m) else float(m) for m in means]

