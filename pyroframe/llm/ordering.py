"""Rows in the order of a column, without bringing them together in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_slice(df: DataFrame, column: str, points: list[float], name: str = "slice") -> DataFrame:
    """The rows with the number of the range of ``column`` that they fall into: all rows of
    a smaller number come first. Missing values have the last range for themselves."""
    if not points:
        return df.withColumn(name, F.col(column).isNull().cast("int"))
    number = name + "_of"
    marked = df.withColumn(number, F.col(column).cast("double"))
    splits = [-float("inf"), *points, float("inf")]
    return (Bucketizer(splits=splits, inputCol=number, outputCol=name, handleInvalid="keep").transform(marked)
            .drop(number).withColumn(name, F.coalesce(F.col(name).cast("int"), F.lit(len(points) + 1))))


def split_points(df: DataFrame, column: str, slices: int | None = None) -> list[float]:
    """Values that cut ``column`` into about equally full ranges, as many as the session has
    shuffle partitions."""
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = df.select(F.col(column).cast("double").alias("value"))
    return sorted(set(numbers.approxQuantile("value", [i / slices for i in range(1, slices)], 0.1 / slices)))
