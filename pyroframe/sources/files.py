"""Readers and writers for named datasets, reports and delimited exports."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyroframe.functions.columns import ident, q

# CSV settings shared by export and read-back: every field quoted, quotes doubled,
# empty text written as "" and NULL as the token \N, so the two stay distinct.
NULL_TOKEN = "\\N"
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def scan_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named Parquet dataset below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def sink_dataset(df: DataFrame, path: str, single_file: bool = False, partition_by=None) -> str:
    """Overwrite a Parquet dataset. Writes in parallel unless ``single_file`` is asked for."""
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@F.pandas_udf(T.StringType())
def _fixed(numbers: pd.Series, decimals: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(n) else f"{n:.{d}f}" for n, d in zip(numbers, decimals)], dtype=object)


def sink_report(df: DataFrame, path: str, order_by=(), header: bool = True, quote_all: bool = False,
                decimals: int | None = None, columns: list[str] | None = None) -> str:
    """Write a small report (bounded by the schema, not the data) as one ordered CSV, with
    all ``columns`` or those named.

    With ``decimals`` its floating numbers have that many decimals and no exponent, rounded
    from their exact value with halves to even. With ``quote_all`` every field is quoted,
    the header's too, and NULL is an empty one.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out = out.select(*[q(c) for c in columns or df.columns])
    if decimals is not None:
        out = out.withColumns({n: _fixed(q(n), F.lit(decimals)) for n, kind in out.dtypes if kind in ("float", "double")})
    if quote_all:
        out = out.select(*[F.coalesce(q(n).cast("string"), F.lit("")).alias(n) for n in out.columns])
    (out.write.mode("overwrite").option("header", str(header).lower()).option("quoteAll", str(quote_all).lower())
     .option("escape", '"').option("nullValue", "").csv(path))
    return path


def _with_text(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """The rows with text that matches the pattern changed."""
    return df.select(*[F.when(q(name).rlike(pattern), change(q(name))).otherwise(q(name)).alias(name) if kind == "string" else q(name)
                       for name, kind in df.dtypes])


def sink_csv(df: DataFrame, path: str) -> str:
    """Export a whole table as CSV with a header and every field quoted, in parallel.

    Text that looks like the NULL token gets one more backslash in front."""
    writer = _with_text(df, r"^\\+N\z", lambda c: F.concat(F.lit("\\"), c)).write.mode("overwrite")
    for k, v in CSV_EXPORT_OPTIONS.items():
        if k not in ("multiLine",):
            writer = writer.option(k, v)
    writer.csv(path)
    return path


def scan_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a :func:`sink_csv` export with the given schema."""
    reader = spark.read.schema(schema)
    for k, v in CSV_EXPORT_OPTIONS.items():
        if k != "quoteAll":
            reader = reader.option(k, v)
    return _with_text(reader.option("mode", "FAILFAST").csv(path), r"^\\{2,}N\z", lambda c: F.regexp_replace(c, r"^\\", ""))


def sink_json_object(spark: SparkSession, pairs: DataFrame, key: str, value: str, path: str) -> str:
    """Write a two-column report as one JSON object ``{key: value, ...}`` in one file.

    The pairs are schema-sized (one per column), so they are folded into a single map.
    """
    obj = pairs.agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct(q(key).cast("string"), q(value).cast("string"))))).alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)
    return path


PANDAS_TYPES = {"int64": "bigint", "float64": "double", "float32": "float", "object": "string"}


def scan_csv_typed(spark: SparkSession, path: str, manifest: dict[str, str], sep: str = ",") -> DataFrame:
    """Read delimited files with each column's type from ``manifest`` (column name ->
    ``int64``, ``float64``, ``float32`` or ``object``), matched by header name.

    Spark binds a given schema by position, so files are read together only if their
    headers are equal, each group with a schema in its own order. Names the manifest lacks
    are text, manifest names the files lack are ignored, and a column that only some files
    have is NULL for the others.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("row"), "value")
    headers = (lines.where("at = 0").groupBy("file").agg(F.min_by("value", "row").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect())
    parts = []
    for header, files in headers:
        names = [n.strip('"') for n in header.removesuffix("\r").split(sep)]
        schema = ", ".join(f"{ident(n)} {PANDAS_TYPES.get(manifest.get(n, 'object'), 'string')}" for n in names)
        parts.append(spark.read.option("header", "true").option("sep", sep).option("escape", '"').schema(schema).csv(files))
    if not parts:
        return spark.createDataFrame([], T.StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_report_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` for every file below ``path`` (whole text per file), ready for
    ``pyroframe.sources.reports.parse_reports``; files are read in parallel."""
    return (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
