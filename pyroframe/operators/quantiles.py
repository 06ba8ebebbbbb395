"""Exact and approximate order statistics that scale with the data.

``percentile`` keeps every distinct value of a group in one aggregation buffer, so an
exact global quartile over a very large table would funnel all values into one task.
Instead, :func:`select_ranks` finds the values at given 0-based ranks by narrowing
intervals over a few passes: each pass is a partial-then-final aggregate that returns
at most ``bins`` (count, min, max) rows per open interval. Only these bounded bin rows
reach the driver; the values themselves never do.

Each bin's [min, max] holds exactly that bin's rows (the bin index is a monotone
function of the value), so the interval of the target rank shrinks every pass. A bin
whose min equals its max resolves the rank at once, which makes heavily repeated
values (a skewed key) cheap. When an interval holds at most ``bins`` rows, the next
pass groups by the value itself and finishes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyroframe.functions.columns import present_double, present_double_sql, q

MAX_COLLECTED_BINS = 262_144


@dataclass
class _Target:
    col: int
    rank: int
    lo: object
    hi: object
    offset: int  # number of values below ``lo``
    size: int  # number of values in [lo, hi]
    value: object = None
    done: bool = False


def _long_values(df: DataFrame, cols: list[str], value_type: str) -> DataFrame:
    """Unpivot ``cols`` into (c, x) rows of non-missing values."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if value_type == "double" and len(cols) > 1:
        exprs = []
    elif value_type == "double":
        exprs = [present_double(c, fields[c]) for c in cols]
    else:
        exprs = [q(c).cast(value_type) for c in cols]
    if len(cols) == 1:
        out = df.select(F.lit(0).alias("c"), exprs[0].alias("x"))
    elif value_type == "double":
        parts = ", ".join(f"named_struct('c', {i}, 'x', {present_double_sql(c, fields[c])})"
                          for i, c in enumerate(cols))
        out = df.selectExpr(f"inline(array({parts}))")
    else:
        out = df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("c"), e.alias("x")) for i, e in enumerate(exprs)])))
    return out.where(F.col("x").isNotNull())


def column_stats(df: DataFrame, cols: list[str], value_type: str = "double") -> list[tuple]:
    """(count, min, max) of the non-missing values of each column, in one aggregate."""
    if value_type == "double" and len(cols) > 1:
        rows = {r["c"]: r for r in _long_values(df, cols, value_type).groupBy("c").agg(
            F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
        return [(rows[i]["n"], rows[i]["lo"], rows[i]["hi"]) if i in rows else (0, None, None)
                for i in range(len(cols))]
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in cols:
        v = present_double(c, fields[c]) if value_type == "double" else q(c).cast(value_type)
        aggs += [F.count(v), F.min(v), F.max(v)]
    row = df.agg(*aggs).first()
    return [(row[3 * i], row[3 * i + 1], row[3 * i + 2]) for i in range(len(cols))]


def _bucket(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Monotone bin index of ``x`` within [lo, hi].

    Halving before subtracting keeps the span finite for extreme ranges. Infinite
    endpoints split the interval into -inf, finite and +inf first.
    """
    xd, lod, hid = x.cast("double"), lo.cast("double"), hi.cast("double")
    span = hid * 0.5 - lod * 0.5
    scaled = F.floor((xd * 0.5 - lod * 0.5) / span * F.lit(float(bins)))
    finite = F.least(F.greatest(scaled, F.lit(0)), F.lit(bins - 1))
    infinite_ends = F.isnan(span) | (F.abs(lod) == float("inf")) | (F.abs(hid) == float("inf"))
    three_way = (F.when(xd == float("-inf"), F.lit(0))
                 .when(xd == float("inf"), F.lit(2)).otherwise(F.lit(1)))
    return F.when(infinite_ends, three_way).otherwise(finite).cast("bigint")


def select_ranks(df: DataFrame, cols: list[str], ranks: dict[str, list[int]],
                 value_type: str = "double", bins: int = 65536,
                 max_passes: int = 200, stats: list[tuple] | None = None,
                 detail: dict | None = None) -> dict[str, dict[int, object]]:
    """Values at the given 0-based ranks of each column's sorted non-missing values.

    ``ranks`` maps a column name to the ranks wanted; ranks outside [0, n) give None.
    ``value_type`` is the type the values are compared in (``double`` ignores NaN;
    ``bigint`` keeps integer keys exact). When ``detail`` is given it receives, per
    (column, rank), the number of values below the found value and, once resolved by a
    pass, how many values equal it.
    """
    stats = stats if stats is not None else column_stats(df, cols, value_type)
    targets: list[_Target] = []
    for i, c in enumerate(cols):
        n, lo, hi = stats[i]
        for k in sorted(set(ranks.get(c, []))):
            if n and 0 <= k < n:
                t = _Target(i, k, lo, hi, 0, n)
                if lo == hi:
                    t.value, t.done = lo, True
                targets.append(t)
    values = _long_values(df, cols, value_type) if any(not t.done for t in targets) else None

    passes = 0
    while any(not t.done for t in targets):
        passes += 1
        if passes > max_passes:
            raise RuntimeError("rank selection did not converge")
        open_targets = [t for t in targets if not t.done]
        probes: dict[tuple, int] = {}
        for t in open_targets:
            probes.setdefault((t.col, t.lo, t.hi, t.size), len(probes))
        per_probe = max(64, min(bins, MAX_COLLECTED_BINS // max(1, len(probes))))
        vt = T.DoubleType() if value_type == "double" else T.LongType()
        schema = T.StructType([
            T.StructField("pid", T.IntegerType()), T.StructField("c", T.IntegerType()),
            T.StructField("lo", vt), T.StructField("hi", vt), T.StructField("exact", T.BooleanType())])
        probe_rows = [(pid, key[0], key[1], key[2], key[3] <= per_probe) for key, pid in probes.items()]
        probe_df = df.sparkSession.createDataFrame(probe_rows, schema)
        # The probe table is bounded by (columns x ranks), never by the data.
        joined = values.join(F.broadcast(probe_df), "c").where(
            (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
        key = F.when(F.col("exact"), F.lit(None).cast("bigint")).otherwise(
            _bucket(F.col("x"), F.col("lo"), F.col("hi"), per_probe))
        grouped = (joined.groupBy("pid", key.alias("b"),
                                  F.when(F.col("exact"), F.col("x")).alias("v"))
                   .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx")))
        by_probe: dict[int, list] = {}
        for r in grouped.collect():
            by_probe.setdefault(r["pid"], []).append(r)
        for t in open_targets:
            rows = by_probe.get(probes[(t.col, t.lo, t.hi, t.size)], [])
            rows.sort(key=lambda r: (r["mn"], r["mx"]))
            seen = t.offset
            for r in rows:
                if seen + r["n"] > t.rank:
                    t.lo, t.hi, t.offset, t.size = r["mn"], r["mx"], seen, r["n"]
                    if r["mn"] == r["mx"]:
                        t.value, t.done = r["mn"], True
                    break
                seen += r["n"]
            else:
                raise RuntimeError("rank outside the counted values; the input changed between passes")
    out: dict[str, dict[int, object]] = {c: {} for c in cols}
    for c in cols:
        for k in ranks.get(c, []):
            out[c][k] = None
    for t in targets:
        out[cols[t.col]][t.rank] = t.value
    if detail is not None:
        for t in targets:
            detail[(cols[t.col], t.rank)] = (t.offset, t.size)
    return out


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Ranks and weight for linear interpolation at zero-based position p(n - 1)."""
    pos = p * (n - 1)
    k0 = int(math.floor(pos))
    k1 = min(k0 + 1, n - 1)
    return k0, k1, pos - k0


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], bins: int = 65536,
                    stats: list[tuple] | None = None) -> dict[str, list[float | None]]:
    """Exact quantiles of each column's non-missing values, interpolated linearly at
    zero-based position p(n - 1) of the sorted values (the usual continuous rule).

    Returns column -> one value per probability (None for a column without values).
    """
    stats = stats if stats is not None else column_stats(df, cols)
    wanted: dict[str, list[int]] = {}
    plan: dict[str, list] = {}
    for (n, _, _), c in zip(stats, cols):
        plan[c] = []
        if not n:
            continue
        for p in probs:
            k0, k1, w = interpolation_ranks(n, p)
            wanted.setdefault(c, []).extend([k0, k1])
            plan[c].append((k0, k1, w))
    found = select_ranks(df, cols, wanted, "double", bins=bins, stats=stats)
    out = {}
    for c in cols:
        if not plan[c]:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for k0, k1, w in plan[c]:
            v0, v1 = found[c][k0], found[c][k1]
            vals.append(v0 if (w == 0 or v0 == v1) else v0 + (v1 - v0) * w)
        out[c] = vals
    return out


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     relative_error: float) -> dict[str, list[float | None]]:
    """Quantiles whose rank is within ``relative_error * n`` of p*n, in one pass
    (Greenwald-Khanna summaries merged across partitions)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    accuracy = int(math.ceil(1.0 / relative_error))
    row = df.agg(*[F.percentile_approx(present_double(c, fields[c]), list(probs), accuracy)
                   for c in cols]).first()
    return {c: (list(row[i]) if row[i] is not None else [None] * len(probs)) for i, c in enumerate(cols)}


def smallest_keys_cutoff(df: DataFrame, order_col: str, key_col: str, k: int) -> tuple | None:
    """The (order value, key) pair at rank k-1 when rows are sorted by (order, key).

    Rows with (order, key) <= the cut-off are exactly the k smallest. ``order_col``
    must be a bigint; keys must be unique. Returns None when k <= 0.
    """
    if k <= 0:
        return None
    info: dict = {}
    first = select_ranks(df, [order_col], {order_col: [k - 1]}, "bigint", detail=info)
    h = first[order_col][k - 1]
    if h is None:
        raise ValueError("k exceeds the number of rows")
    below, equal = info[(order_col, k - 1)]
    need = k - below
    if need == equal:
        # Every row at the cut-off value is taken; no key tie-break is needed.
        return h, None
    ties = df.where(F.col(order_col) == h)
    second = select_ranks(ties, [key_col], {key_col: [need - 1]}, "bigint")
    return h, second[key_col][need - 1]
