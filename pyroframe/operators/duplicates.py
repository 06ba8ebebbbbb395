"""Repeated-content detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import ident, is_floating


def content_digest(df: DataFrame, cols) -> F.Column:
    """SHA-256 of a row's values in ``cols``; equal content gives equal digests.

    The JSON form keeps NULL apart from empty text and writes NaN literally, so NULL
    matches NULL and NaN matches NaN while all other values compare exactly. Adding zero
    turns -0.0 into 0.0, which equals it.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    body = ", ".join(f"{ident(c)} + CAST(0 AS {kinds[c].simpleString()}) AS {ident(c)}" if is_floating(kinds[c]) else ident(c) for c in cols)
    return F.expr(f"sha2(to_json(struct({body}), map('ignoreNullFields', 'false')), 256)")


def flag_duplicates(df: DataFrame, key: str, subset=None) -> DataFrame:
    """``key, is_repeat``: true for every row whose content (all columns but ``key``, or
    ``subset``) equals that of a row with a smaller key. Nothing is removed.

    The smallest key per content digest comes from a grouped aggregate (combined on the
    map side, so a heavily repeated row costs one partial row per task), then joins
    back by digest; AQE splits the join if one digest holds many rows.
    """
    cols = [c for c in (subset or df.columns) if c != key]
    tagged = df.select(F.col(ident(key)).alias("_key"), content_digest(df, cols).alias("_digest"))
    firsts = tagged.groupBy("_digest").agg(F.min("_key").alias("_first"))
    return (tagged.join(firsts, "_digest")
            .select(F.col("_key").alias(key), (F.col("_key") != F.col("_first")).alias("is_repeat")))
