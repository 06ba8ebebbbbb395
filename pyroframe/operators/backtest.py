"""Least squares tested on a later year than it was fitted on, year after year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import ident, q
from pyroframe.operators.gram import column_means, shift_of, summarized_by
from pyroframe.operators.scaling import Scaler


class YearSums:
    """What least squares needs to know of some years' rows: how many there are, each column's
    smallest and largest value, and the triangular factor of a column of ones and the others.
    The factor is as good as the rows themselves, for fitting on them and for scoring them."""

    def __init__(self, array: np.ndarray):
        self.rows, self.low, self.high, self.factor = int(array[0, 0]), array[1, 1:], array[2, 1:], array[3:]

    @staticmethod
    def of(rows: np.ndarray) -> np.ndarray:
        ones = np.column_stack([np.ones(len(rows)), rows])
        return np.vstack([[len(rows), *[0.0] * rows.shape[1]], [0.0, *rows.min(0)], [0.0, *rows.max(0)], np.linalg.qr(ones, mode="r")])

    @staticmethod
    def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.vstack([a[:1] + b[:1], np.minimum(a[1:2], b[1:2]), np.maximum(a[2:3], b[2:3]), np.linalg.qr(np.vstack([a[3:], b[3:]]), mode="r")])

    def scaling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each column's mean, its population deviation, 1 for a constant column, and which are
        constant."""
        flat = self.low == self.high
        mean = np.where(flat, self.low, self.factor[0, 1:] / self.factor[0, 0])
        spread = np.sqrt((self.factor[1:, 1:] ** 2).sum(0) / self.rows)
        return mean, np.where(flat | (spread == 0), 1.0, spread), flat

    def fitted(self) -> np.ndarray:
        """Intercept and coefficients for the last column, of the smallest norm for standardized
        features where several fit as well."""
        mean, deviation, flat = self.scaling()
        scaled = np.where(flat[:-1], 0.0, self.factor[1:, 1:-1] / deviation[:-1])
        weights = np.linalg.lstsq(scaled, self.factor[1:, -1], rcond=None)[0] if len(scaled) else np.zeros(len(flat) - 1)
        weights = weights / deviation[:-1]
        return np.append(mean[-1] - weights @ mean[:-1], weights)

    def errors(self, model: np.ndarray) -> tuple[float, float | None]:
        """The root mean squared error of a model on these rows and its R2, None if all targets
        are equal."""
        squares = ((self.factor @ np.append(-model, 1.0)) ** 2).sum()
        total = (self.factor[1:, -1] ** 2).sum()
        return float(np.sqrt(squares / self.rows)), None if self.low[-1] == self.high[-1] else float(1 - squares / total)


def linear_backtest(data: DataFrame, features: list[str], target: str, year: str) -> dict[int, tuple]:
    """For each year but the first: the least-squares model of all earlier years' rows, as their
    number, their scaling and the number, errors and R2 of the year's own rows. One scan of
    the data serves all years."""
    cols = [*features, target]
    shift = np.asarray(shift_of(column_means(data, cols)[0]))
    block = data.select(F.col(ident(year)).alias("_year"), *[(q(c) - float(s)).alias(f"_c{k}") for k, (c, s) in enumerate(zip(cols, shift))])
    sums = summarized_by(block, "_year", YearSums.of, YearSums.merged)
    out, before = {}, None
    for number in sorted(sums):
        if before is not None:
            past, now = YearSums(before), YearSums(sums[number])
            mean, deviation, flat = past.scaling()
            scaler = Scaler(tuple(features), tuple((mean + shift)[:-1].tolist()), tuple(deviation[:-1].tolist()), tuple(flat[:-1].tolist()))
            out[number] = (past.rows, now.rows, scaler, *now.errors(past.fitted()))
        before = sums[number] if before is None else YearSums.merged(before, sums[number])
    return out
