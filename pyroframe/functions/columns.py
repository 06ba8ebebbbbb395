"""Column expressions used across the operators.

Everything here builds a ``Column`` that stays inside the JVM (no Python UDF), so the
expressions take part in whole-stage code generation and predicate placement.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional point (or a leading point),
# optional exponent.
DECIMAL_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

# Seasons by month: spring 3-5, summer 6-8, fall 9-11, winter 12, 1, 2.
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
    "winter": (12, 1, 2),
}


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING_TYPES)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Numeric columns (tinyint to decimal) in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def q(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col(ident(name))


def missing_sql(name: str, dt: T.DataType, nan_is_null: bool = True) -> str:
    c = ident(name)
    if nan_is_null and is_floating(dt):
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def missing(name: str, dt: T.DataType, nan_is_null: bool = True) -> Column:
    """True where the value is missing: NULL, or NaN in a floating column."""
    return F.expr(missing_sql(name, dt, nan_is_null))


def present_double_sql(name: str, dt: T.DataType) -> str:
    c = ident(name)
    if is_floating(dt):
        return f"CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END"
    return f"CAST({c} AS DOUBLE)"


def present_double(name: str, dt: T.DataType) -> Column:
    """The value as double, NULL where it is missing (so aggregates skip it)."""
    return F.expr(present_double_sql(name, dt))


def any_missing_sql(df: DataFrame, cols=None) -> str:
    wanted = None if cols is None else set(cols)
    parts = [missing_sql(f.name, f.dataType) for f in df.schema.fields
             if wanted is None or f.name in wanted]
    return " OR ".join(parts) if parts else "false"


def any_missing(df: DataFrame, cols=None) -> Column:
    """True where any of ``cols`` (default: all) is missing.

    Built as SQL text so a wide table costs one expression parse, not one gateway
    call per column.
    """
    return F.expr(any_missing_sql(df, cols))


def list_tokens_sql(name: str) -> str:
    return f"transform(split(CAST({ident(name)} AS STRING), ',', -1), t -> trim(t))"


def list_mean_sql(name: str) -> str:
    c = ident(name)
    toks = list_tokens_sql(name)
    pattern = DECIMAL_TOKEN.replace("\\", "\\\\")
    return (f"CASE WHEN {c} IS NOT NULL AND forall({toks}, t -> t RLIKE '{pattern}') "
            f"THEN CAST(aggregate({toks}, CAST(0 AS DOUBLE), (acc, t) -> acc + try_cast(t AS DOUBLE)) "
            f"/ size({toks}) AS FLOAT) END")


def list_mean(name: str) -> Column:
    """Mean of a comma-separated list of decimal numbers, as float.

    Tokens are split on commas and trimmed of spaces. A NULL cell, an empty cell, an
    empty token or an unreadable token gives NULL. Tokens are averaged as doubles and
    the mean is rounded to float.
    """
    return F.expr(list_mean_sql(name))


def list_cell_problem(name: str) -> Column:
    """Why a non-NULL list cell has no mean: ``empty_cell``, ``empty_token`` or
    ``bad_token``; NULL for a NULL cell or a readable list."""
    c = ident(name)
    toks = list_tokens_sql(name)
    pattern = DECIMAL_TOKEN.replace("\\", "\\\\")
    return F.expr(
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN trim(CAST({c} AS STRING)) = '' THEN 'empty_cell' "
        f"WHEN exists({toks}, t -> t = '') THEN 'empty_token' "
        f"WHEN NOT forall({toks}, t -> t RLIKE '{pattern}') THEN 'bad_token' END")


def parse_iso_date_sql(name: str) -> str:
    c = f"CAST({ident(name)} AS STRING)"
    return (f"CASE WHEN {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' "
            f"THEN try_to_date({c}, 'yyyy-MM-dd') END")


def parse_iso_date(name: str) -> Column:
    """A date only when the text is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.expr(parse_iso_date_sql(name))


def calendar_columns(date_sql: str, prefix: str = "acq") -> dict[str, Column]:
    """Year, month, day, weekday (1 = Sunday .. 7 = Saturday), day of month and the
    four season flags (0/1 ints; all 0 for a NULL date) of a date given as SQL text."""
    d = f"({date_sql})"
    cols = {
        f"{prefix}_year": F.expr(f"year({d})"),
        f"{prefix}_month": F.expr(f"month({d})"),
        f"{prefix}_day": F.expr(f"dayofmonth({d})"),
        f"{prefix}_day_of_the_week": F.expr(f"dayofweek({d})"),
        f"{prefix}_day_of_the_month": F.expr(f"dayofmonth({d})"),
    }
    for season, months in SEASON_MONTHS.items():
        listed = ", ".join(str(m) for m in months)
        cols[f"{prefix}_{season}"] = F.expr(
            f"CAST(CASE WHEN month({d}) IN ({listed}) THEN 1 ELSE 0 END AS INT)")
    return cols


def key_hash(key: Column, seed: int = 42) -> Column:
    """Portable hash of a key in [0, 1): the first 8 hex digits of
    ``md5('<seed>:' || key)`` read as an unsigned 32-bit integer, over 2^32."""
    return key_hash32(key, seed) / F.lit(4294967296.0)


def key_hash32(key: Column, seed: int = 42) -> Column:
    """The unsigned 32-bit integer behind :func:`key_hash`, as bigint."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_sql(v) -> str:
    """A Python float as a SQL double literal (NULL, NaN and infinities included)."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return repr(v) + "D"


def sql_type_name(dt: T.DataType) -> str:
    """The SQL type name (``bigint``, ``decimal(12,4)``, ``string``...)."""
    return dt.simpleString()
