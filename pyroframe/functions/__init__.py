"""Column expressions: missing values, list means, calendar parts, key hashes."""

from pyroframe.functions.columns import (
    DECIMAL_TOKEN,
    SEASON_MONTHS,
    any_missing,
    calendar_columns,
    is_floating,
    is_numeric,
    key_hash,
    key_hash32,
    list_cell_problem,
    list_mean,
    ident,
    double_sql,
    sql_string,
    missing_sql,
    list_mean_sql,
    any_missing_sql,
    parse_iso_date_sql,
    present_double_sql,
    missing,
    numeric_columns,
    parse_iso_date,
    present_double,
    q,
    sql_type_name,
)

__all__ = [
    "DECIMAL_TOKEN", "SEASON_MONTHS", "any_missing", "calendar_columns",
    "is_floating", "is_numeric", "key_hash", "key_hash32", "list_cell_problem", "list_mean",
    "ident", "double_sql", "sql_string", "missing_sql", "list_mean_sql", "any_missing_sql", "parse_iso_date_sql", "present_double_sql", "missing", "numeric_columns", "parse_iso_date", "present_double", "q",
    "sql_type_name",
]
