"""Where jobs over a corpus read tables and keep intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyroframe.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """The rows written to a new folder below the shared checkpoint folder and read again,
    so that later steps neither repeat the work nor depend on the executors that did it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
