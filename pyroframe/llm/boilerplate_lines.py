"""Removing lines that stand on many different sites, such as licences and menus.

A HyperLogLog sketch for each line gathers the sites that it is on; sketches merge in the
aggregation, whatever the number of sites. Where the estimate is too near to the threshold
to decide, the line's sites are counted exactly. The first place of such a line stays, so
that text copied to many sites is still there once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table

LEAST_SITES = 10
SKETCH_BITS = 8  # 2**8 registers: a standard error of about 6.5 percent
MARGIN = 0.3  # share of the threshold on either side that is counted exactly


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def site_lines(docs: DataFrame, id_column: str, text_column: str, site_column: str) -> DataFrame:
    """A row for every line that is not blank: its hash, without white space around it, the
    site, and its place."""
    lines = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(site_column).alias("site"),
                        F.posexplode(_lines(F.col(text_column))).alias("number", "text"))
    text = F.regexp_replace("text", r"^\s+|\s+$", "")
    return (lines.where(text != "")
            .select(F.xxhash64(text).alias("line"), "site", F.struct("id", "version", "number").alias("place")))


def widespread_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The lines on at least ``least_sites`` different sites, with the first place of each."""
    spread = lines.groupBy("line").agg(F.count("site").alias("rows"), F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min("place").alias("first"))
    spread = kept(spread.where(F.col("rows") >= least_sites)
                  .select("line", "first", F.hll_sketch_estimate("sites").alias("estimate"))
                  .where(F.col("estimate") >= least_sites * (1 - MARGIN)), "line-spread")
    clear = F.col("estimate") > least_sites * (1 + MARGIN)
    counted = (lines.join(spread.where(~clear).select("line"), "line", "left_semi").select("line", "site").distinct()
               .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= least_sites))
    return spread.where(clear).select("line", "first").union(spread.join(counted, "line").select("line", "first"))


def without_widespread_lines(docs: DataFrame, least_sites: int = LEAST_SITES, id_column: str = "doc_id",
                             text_column: str = "text", site_column: str = "source") -> DataFrame:
    """All rows and columns, with lines that many sites have taken out of the text, and the
    number of ``removed_lines`` behind the other columns.

    Lines part at line feeds. The first place of a line is that with the smallest id. Rows
    without a site lose such lines too but count for none. Equal rows count as one document,
    and missing texts stay missing.
    """
    lines = kept(site_lines(docs, id_column, text_column, site_column), "site-lines")
    found = kept(widespread_lines(lines, least_sites), "widespread-lines")
    marks = (lines.join(found, "line").where(~F.col("place").eqNullSafe(F.col("first")))
             .groupBy(F.col("place.id").alias("of_id"), F.col("place.version").alias("of_version"))
             .agg(F.collect_set("place.number").alias("gone")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text_column).alias("version"))
    joined = rows.join(marks, F.col("row")[id_column].eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left")
    text = F.col("row")[text_column]
    left = F.filter(_lines(text), lambda line, number: ~F.array_contains("gone", number))
    cleaned = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(left, "\n"))
    return joined.select(*[(cleaned if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many sources have."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return without_widespread_lines(docs).drop("source")
