"""Folders of tab-separated text files, bound by header name and typed by their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyroframe.functions.columns import DECIMAL_TOKEN, parse_iso_date_sql
from pyroframe.sources.deliveries import classified_lines, file_headers, normalized_lines, parse_records
from pyroframe.sources.files import sink_dataset

INFERRED = ("int", "bigint", "double", "date", "string")


def write_text_files(lines: DataFrame, folder: str) -> str:
    """One text file for each ``file_name``, with its ``line`` texts in the order of ``line_no``.

    Every file has a folder of its own below ``folder``, named for it.
    """
    name = F.coalesce("file_name", F.lit("")).alias("file_name")  # never NULL, so that the writer keeps the order
    (lines.select(name, "line_no", "line").repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").option("lineSep", "\n").text(folder))
    return folder


def scan_text_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All lines of the files below a folder, and each file's first line, both with the path as
    ``file_name`` and the time of the last change as ``received_at``. Large files are read in
    several parts, so only first lines have a ``line_no``."""
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("received_at"),
                    F.col("_metadata.file_block_start").alias("at"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))
    first = text.where("at = 0").groupBy("file_name").agg(F.lit(1).alias("line_no"), F.min("received_at").alias("received_at"), F.min_by("line", "row").alias("line"))
    return text.select("file_name", F.lit(None).cast("int").alias("line_no"), "received_at", "line"), first


def inferred_types(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """For each column name in any header: ``data_type``, the first of ``INFERRED`` that fits all
    its non-empty fields in all files, and ``filled``, how many those are.

    Blank lines, repeated headers and lines with another number of fields than their header
    don't count. Fields aren't trimmed, so a number with a space is text. Each field is
    summed up by its narrowest type, which merges in any order.
    """
    names = file_headers(normalized_lines(lines if first_lines is None else first_lines)).select(F.explode("names").alias("column_name")).distinct()
    number, whole = (p.replace("\\", "\\\\") for p in (DECIMAL_TOKEN, r"^[+-]?[0-9]+\z"))
    kind = F.expr(f"""CASE WHEN field = '' THEN NULL
        WHEN field RLIKE '{whole}' AND try_cast(field AS int) IS NOT NULL THEN 0
        WHEN field RLIKE '{whole}' AND try_cast(field AS bigint) IS NOT NULL THEN 1
        WHEN field = 'NaN' OR field RLIKE '{number}' THEN 2
        WHEN ({parse_iso_date_sql("field")}) IS NOT NULL THEN 3 ELSE 4 END""")
    fields = classified_lines(lines, first_lines=first_lines).where("kind = 'data'").select(
        F.inline(F.arrays_zip(F.col("names").alias("column_name"), F.col("fields").alias("field"))))
    found = fields.withColumn("kind", kind).groupBy("column_name").agg(F.count("kind").alias("filled"), F.min("kind").alias("low"), F.max("kind").alias("high"))
    types = ", ".join(f"'{t}'" for t in INFERRED)
    return names.join(found, "column_name", "left").selectExpr(
        "column_name", f"CASE WHEN high < 3 OR low = 3 THEN array({types})[high] ELSE 'string' END AS data_type", "coalesce(filled, 0L) AS filled")


def build_original(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Read all tab-separated files below a folder, write their records as one typed Parquet
    dataset with the ``file_name`` of each, and return the :func:`inferred_types`.

    Columns are bound by name, so files may order them differently or lack some.
    """
    lines, first = scan_text_files(spark, folder)
    types = [tuple(r) for r in inferred_types(lines, first).orderBy("column_name").collect()]  # one for each column
    schema = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind, _ in types if name])
    lineage = () if "file_name" in {f.name.lower() for f in schema} else ("file_name",)
    sink_dataset(parse_records(lines, schema, lineage, first_lines=first)[0], out_path)
    return spark.createDataFrame(types, "column_name string, data_type string, filled bigint")
