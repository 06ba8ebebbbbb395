"""Per-column statistics of wide tables through an unpivot ("melt").

A single aggregate with several expressions per column becomes enormous for wide
tables: past ``spark.sql.codegen.maxFields`` it loses whole-stage code generation, and
its one final task holds every buffer. Melting each row into ``(c, m, v)`` triples
(column index, missing flag, value as double) and grouping by ``c`` keeps the plan
narrow and generated, combines partially on the map side, and spreads the final
aggregation over columns. The triples are produced and consumed in the same stage and
never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import double_sql, is_numeric, missing_sql, present_double_sql

FIRST_ROWS = 100


def nearby(df: DataFrame, cols: list[str]) -> list[float]:
    """One finite value of each numeric column, 0 where there is none.

    Measured from a value of their own, numbers with a large offset (record ids) keep their
    whole precision in means and deviations, however the rows are dealt out. The first rows
    give most of the values; only columns that are empty there are read as a whole.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    finite = {c: f"CASE WHEN abs({x}) < double('inf') THEN {x} END" for c in cols if is_numeric(fields[c]) for x in [f"({present_double_sql(c, fields[c])})"]}
    found: dict[str, float] = {}
    if finite:
        for row in df.selectExpr(*finite.values()).head(FIRST_ROWS):
            found |= {c: v for c, v in zip(finite, row) if v is not None and c not in found}
    if rest := [c for c in finite if c not in found]:
        found |= {c: v for c, v in zip(rest, df.selectExpr(*[f"min({finite[c]})" for c in rest]).first()) if v is not None}
    return [found.get(c, 0.0) for c in cols]


def melt(df: DataFrame, cols: list[str] | None = None, values: bool = True, near: list[float] | None = None) -> DataFrame:
    """``c`` (index into ``cols``), ``m`` (value missing: NULL or NaN) and ``v`` (the
    value as double for numeric columns, else NULL) for every row and column; with
    ``near``, also ``d``, the value's difference from its column's number there."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(cols) if cols is not None else list(df.columns)
    parts = []
    for i, n in enumerate(names):
        dt = fields[n]
        v = present_double_sql(n, dt) if (values and is_numeric(dt)) else "CAST(NULL AS DOUBLE)"
        apart = f", 'd', ({v}) - {double_sql(near[i])}" if near else ""
        parts.append(f"named_struct('c', {i}, 'm', {missing_sql(n, dt)}, 'v', {v}{apart})")
    return df.selectExpr(f"inline(array({', '.join(parts)}))")


def per_column(df: DataFrame, aggs: list[Column], cols: list[str] | None = None,
               values: bool = True, near: list[float] | None = None) -> DataFrame:
    """Grouped statistics per column index ``c`` of the melted table."""
    return melt(df, cols, values, near).groupBy("c").agg(*aggs)


def moments(df: DataFrame, cols: list[str] | None = None) -> dict[int, dict]:
    """Per column index: rows, missing, n (present values), mean, sample and population
    deviation, min and max, from one grouped aggregate. Schema-sized result."""
    rows = per_column(df, [
        F.count(F.lit(1)).alias("rows"), F.count_if("m").alias("missing"), F.count("v").alias("n"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.stddev_pop("v").alias("std_pop"),
        F.min("v").alias("min"), F.max("v").alias("max")], cols).collect()
    return {r["c"]: r.asDict() for r in rows}
