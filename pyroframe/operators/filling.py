"""Filling missing values with each column's median."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import double_sql, ident, missing_sql, present_double_sql
from pyroframe.operators.quantiles import exact_quantiles


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """The exact median of each numeric column's values, the mean of the middle two where their
    number is even, 0 without any."""
    return {c: m or 0.0 for c, (m,) in exact_quantiles(df, cols, [0.5]).items()} if cols else {}


def filled(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """The rows with the columns of ``values`` as doubles, missing ones (NULL or NaN) replaced."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.expr(f"coalesce({present_double_sql(c, types[c])}, {double_sql(v)})") for c, v in values.items()})


def missing_cells(df: DataFrame, cols: list[str]) -> int:
    """How many values of the columns are missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(f"sum({' + '.join(f'int({missing_sql(c, types[c])})' for c in cols) or '0'})").first()[0] or 0
