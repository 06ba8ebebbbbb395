"""Cleaning operators: column selection, missing rows and interquartile outliers."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyroframe.functions.columns import any_missing, is_numeric, present_double, q
from pyroframe.operators.quantiles import column_stats, exact_quantiles


def drop_columns(df: DataFrame, cols, strict: bool = False) -> DataFrame:
    """Remove the named columns. With ``strict`` an absent name is an error."""
    names = set(df.columns)
    if strict:
        absent = [c for c in cols if c not in names]
        if absent:
            raise ValueError(f"columns not found: {absent}")
    return df.drop(*[c for c in cols if c in names])


def select_existing(df: DataFrame, cols) -> DataFrame:
    """Keep the requested columns that exist, in the requested order."""
    names = set(df.columns)
    return df.select(*[q(c) for c in cols if c in names])


def select_by_type(df: DataFrame, types=(T.NumericType,)) -> DataFrame:
    """Keep the columns whose type is one of ``types`` (numeric by default)."""
    return df.select(*[q(f.name) for f in df.schema.fields if isinstance(f.dataType, tuple(types))])


def drop_incomplete_rows(df: DataFrame, subset=None) -> DataFrame:
    """Remove rows holding a missing value (NULL, or NaN in a floating column)."""
    return df.where(~any_missing(df, subset))


@dataclass(frozen=True)
class Fences:
    n: int
    q1: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    def bounds(self, k: float = 1.5) -> tuple[float | None, float | None]:
        if self.q1 is None:
            return None, None
        return self.q1 - k * self.iqr, self.q3 + k * self.iqr


def iqr_fences(df: DataFrame, col: str, relative_error: float | None = 0.05) -> Fences:
    """Quartiles of a column's non-missing values.

    ``relative_error=None`` gives exact quartiles interpolated at position p(n - 1);
    otherwise one approximate pass whose ranks are within ``relative_error * n``.
    """
    if relative_error is None:
        stats = column_stats(df, [col])
        n = stats[0][0]
        if not n:
            return Fences(0, None, None)
        q1, q3 = exact_quantiles(df, [col], [0.25, 0.75], stats=stats)[col]
        return Fences(n, q1, q3)
    dt = df.schema[col].dataType
    accuracy = int(math.ceil(1.0 / relative_error))
    row = df.agg(F.count(present_double(col, dt)).alias("n"),
                 F.percentile_approx(present_double(col, dt), [0.25, 0.75], accuracy).alias("qs")).first()
    if not row["n"]:
        return Fences(0, None, None)
    return Fences(row["n"], row["qs"][0], row["qs"][1])


def within_fences(df: DataFrame, col: str, fences: Fences, k: float = 1.5) -> DataFrame:
    """Rows whose value lies between the fences, ends included; missing values drop out."""
    lo, hi = fences.bounds(k)
    if lo is None:
        return df.where(F.lit(False))
    x = present_double(col, df.schema[col].dataType)
    return df.where(x.between(F.lit(lo), F.lit(hi)))


def remove_outliers_iqr(df: DataFrame, cols, k: float = 1.5,
                        relative_error: float | None = 0.05) -> DataFrame:
    """Filter interquartile outliers column after column.

    Each column's fences come from the rows that survived the previous columns, so the
    order of ``cols`` matters. Fences are resolved to literals per column, which keeps
    the final plan a chain of simple filters instead of nested subqueries.
    """
    out = df
    for c in cols:
        if not is_numeric(out.schema[c].dataType):
            raise TypeError(f"{c} is not numeric")
        out = within_fences(out, c, iqr_fences(out, c, relative_error), k)
    return out
