"""How far the distributions of two tables' columns lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.operators.melt import melt
from pyroframe.operators.ranges import running_totals, sorted_ranges


def distribution_drift(base: DataFrame, new: DataFrame, cols: list[str]) -> DataFrame:
    """For each numeric column of both tables: the share of missing values and the mean on
    either side, and ``ks``, the largest difference between the two shares of values up to
    any one value (the Kolmogorov-Smirnov distance).

    A missing share is NULL for a table without rows, a mean or distance where a side that
    it needs has no values. Equal values are counted before they are sorted, so a hot value
    is one row, and each task compares one range of the sorted values.
    """
    rows = {"base": base.count(), "new": new.count()}
    sides = [melt(df, cols).where("v IS NOT NULL").select("c", "v", F.lit(int(side == "base")).alias("base"), F.lit(int(side == "new")).alias("new"))
             for side, df in (("base", base), ("new", new))]
    counts = sides[0].unionByName(sides[1]).groupBy("c", "v").agg(F.sum("base").alias("base"), F.sum("new").alias("new"))
    ranged = sorted_ranges(counts, ["c", "v"])
    totals = ranged.groupBy("c").agg(*[F.sum(s).alias(f"{s}_values") for s in rows],
                                     *[F.sum(F.expr(f"CASE WHEN {s} > 0 THEN v * {s} END")).alias(f"{s}_sum") for s in rows])
    gap = F.abs(F.try_divide("base", "base_values") - F.try_divide("new", "new_values"))
    gaps = running_totals(ranged, ["v"], ["base", "new"], by="c").join(F.broadcast(totals), "c").groupBy("c").agg(F.max(gap).alias("ks"))
    names = base.sparkSession.createDataFrame(list(enumerate(cols)), "c int, column_name string")
    missing = [f"CASE WHEN {n} > 0 THEN ({n} - coalesce({s}_values, 0)) / {n} END AS {s}_missing" for s, n in rows.items()]
    means = [f"try_divide({s}_sum, {s}_values) AS {s}_mean" for s in rows]
    return names.join(totals, "c", "left").join(gaps, "c", "left").selectExpr("column_name", *missing, *means, "ks")
