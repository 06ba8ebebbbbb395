"""Feature scaling fitted by one aggregate and applied as a projection.

Fitting collects one (mean, deviation) pair per column (schema-sized). Applying is a
plain ``select`` of arithmetic expressions, so it stays inside whole-stage code
generation and can be fitted on one DataFrame (the training rows) and applied to another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import double_sql, ident, present_double_sql
from pyroframe.operators.melt import moments


@dataclass(frozen=True)
class Scaler:
    """Per-column centre and scale; ``constant`` columns map every present value to 0."""

    cols: tuple
    centre: tuple
    scale: tuple
    constant: tuple

    def expr(self, i: int, source_dtype) -> str:
        x = present_double_sql(self.cols[i], source_dtype)
        if self.constant[i]:
            return f"CASE WHEN ({x}) IS NOT NULL THEN 0.0D END"
        return f"(({x}) - {double_sql(self.centre[i])}) / {double_sql(self.scale[i])}"

    def transform(self, df: DataFrame, keep=(), suffix: str = "") -> DataFrame:
        """``keep`` columns unchanged, then each scaled column (same name + ``suffix``)."""
        fields = {f.name: f.dataType for f in df.schema.fields}
        exprs = [ident(c) for c in keep]
        exprs += [f"{self.expr(i, fields[c])} AS {ident(c + suffix)}" for i, c in enumerate(self.cols)]
        return df.selectExpr(*exprs)


def _fit(df: DataFrame, cols, centred: bool, deviation: str) -> Scaler:
    stats = moments(df, list(cols))
    centre, scale, constant = [], [], []
    for i in range(len(cols)):
        st = stats.get(i, {})
        s = st.get("std_pop" if deviation == "stddev_pop" else "std")
        lo, hi = st.get("min"), st.get("max")
        flat = lo is None or lo == hi or not s
        centre.append(st.get("mean") if centred else 0.0)
        scale.append(1.0 if flat else s)
        constant.append(flat and (not centred or lo is None or lo == hi))
    return Scaler(tuple(cols), tuple(centre), tuple(scale), tuple(constant))


def fit_standardizer(df: DataFrame, cols) -> Scaler:
    """(x - mean) / population deviation over present values; deviation 0 counts as 1,
    so a constant column becomes 0."""
    return _fit(df, list(cols), centred=True, deviation="stddev_pop")


def fit_unit_variance(df: DataFrame, cols) -> Scaler:
    """x / sample deviation, not centred; where the deviation is 0 or undefined every
    present value becomes 0."""
    return _fit(df, list(cols), centred=False, deviation="stddev_samp")


def to_long(df: DataFrame, key: str, cols, value: str = "scaled", name: str = "feature") -> DataFrame:
    """Unpivot wide feature columns into ``key, feature, value`` rows."""
    parts = ", ".join(f"named_struct('{name}', '{c}', '{value}', {ident(c)})" for c in cols)
    return df.selectExpr(ident(key), f"inline(array({parts}))")


def standardize_columns(df: DataFrame, cols, keep=()) -> DataFrame:
    """Convenience: fit a standardizer on ``df`` and apply it to ``df``."""
    return fit_standardizer(df, cols).transform(df, keep=keep)


def as_double(df: DataFrame, cols) -> list:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return [F.expr(present_double_sql(c, fields[c])).alias(c) for c in cols]
