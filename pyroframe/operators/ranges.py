"""Running totals and positions in a sorted order, without sorting in one task.

The rows are cut into sorted ranges. Each range's totals carry on to the ranges behind it, so
a task only ever sees its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyroframe.session import fresh_dir


def sorted_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows with the number of the ``_range`` that they are in: all rows of a smaller
    number come before. They are written once, as numbers must not change between reads."""
    path = fresh_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_totals(ranged: DataFrame, order: list[str], sums: list[str], by: str | None = None) -> DataFrame:
    """Replace the columns ``sums`` by their totals up to each row, that row included, for
    each value of ``by`` on its own. The order must have no ties within a value of ``by``."""
    groups = [by] if by else []
    whole = ranged.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_all_{c}") for c in sums])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    before = whole.select(*groups, "_range", *[F.coalesce(F.sum(f"_all_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    here = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(before, [*groups, "_range"])
            .withColumns({c: F.col(f"_before_{c}") + F.sum(c).over(here) for c in sums})
            .drop(*[f"_before_{c}" for c in sums]))


def with_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """The rows with their places in the sorted order, from 0. The order must have no ties."""
    counted = running_totals(sorted_ranges(df.withColumn(name, F.lit(1).cast("bigint")), order), order, [name])
    return counted.withColumn(name, F.col(name) - 1).drop("_range")
