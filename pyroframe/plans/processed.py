"""The two cleaning pipelines that turn raw observations into modelling datasets.

``build_processed`` (the main path): drop unused columns, average the list cells, add
calendar and season features, remove target outliers, drop incomplete rows. Quartiles
are taken before incomplete rows go, which changes which rows survive.

``build_complete`` (completeness cleaning): drop the mostly-empty columns first, then every
row that still holds a missing value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import (
    any_missing,
    any_missing_sql,
    ident,
    calendar_columns,
    list_mean,
    parse_iso_date_sql,
)
from pyroframe.operators.clean import Fences, iqr_fences, within_fences


@dataclass(frozen=True)
class ObservationSpec:
    """Column roles of the raw observation table."""

    key: str = "obs_id"
    group: str = "Polygon_ID"
    target: str = "frp"
    date: str = "acq_date"
    date_prefix: str = "acq"
    list_columns: tuple = ("frp", "acq_time", "Neighbour_frp", "Neighbour_acq_time")
    unused_columns: tuple = ("TEMP_ave", "Shape", "Neighbour_Shape")
    sparse_columns: tuple = ("Neighbour", "Neighbour_frp", "Neighbour_c_longitude",
                             "WCOMP", "WDIR_ave", "TEMP_ave")
    calendar: tuple = field(default=(
        "acq_year", "acq_month", "acq_day", "acq_day_of_the_week", "acq_day_of_the_month",
        "acq_spring", "acq_summer", "acq_fall", "acq_winter"))


FIRE = ObservationSpec()


def average_lists(df: DataFrame, spec: ObservationSpec = FIRE) -> DataFrame:
    """Replace each list column by its float mean, keeping column positions."""
    present = [c for c in spec.list_columns if c in df.columns]
    return df.withColumns({c: list_mean(c) for c in present})


def add_calendar(df: DataFrame, spec: ObservationSpec = FIRE, drop_date: bool = True) -> DataFrame:
    """Append date parts and season flags derived from the date text."""
    out = df.withColumns(calendar_columns(parse_iso_date_sql(spec.date), spec.date_prefix))
    return out.drop(spec.date) if drop_date else out


def features_stage(df: DataFrame, spec: ObservationSpec = FIRE) -> DataFrame:
    """Steps before outlier removal: unused columns out, list means, calendar features."""
    out = df.drop(*[c for c in spec.unused_columns if c in df.columns])
    return add_calendar(average_lists(out, spec), spec)


@dataclass
class Processed:
    """A cleaning result: the lazy dataset plus the fences used to filter it."""

    data: DataFrame
    featured: DataFrame
    after_outliers: DataFrame
    fences: Fences


def build_processed(df: DataFrame, spec: ObservationSpec = FIRE,
                    relative_error: float | None = 0.05, k: float = 1.5) -> Processed:
    """Clean raw observations into the modelling dataset.

    ``relative_error=None`` takes exact quartiles of the target (interpolated at
    p(n - 1)); otherwise one approximate pass with that rank error. The fences are
    resolved to two literals, so the returned plan is a single scan with filters.
    """
    featured = features_stage(df, spec)
    target = featured.select(spec.target).persist(StorageLevel.MEMORY_AND_DISK)  # exact quartiles take several passes
    fences = iqr_fences(target, spec.target, relative_error)
    target.unpersist()
    kept = within_fences(featured, spec.target, fences, k)
    # Delivered columns come first: most rows drop out before any list or date is parsed.
    delivered = [c for c in featured.columns if c in df.columns and c not in spec.list_columns]
    present = featured.where(~any_missing(featured, delivered))
    complete = within_fences(present, spec.target, fences, k).where(~any_missing(featured))
    return Processed(complete, featured, kept, fences)


def row_audit(raw: DataFrame, processed: Processed, spec: ObservationSpec = FIRE) -> DataFrame:
    """Rows kept by each cleaning step, from one aggregate over the raw table."""
    featured = processed.featured
    lo, hi = processed.fences.bounds()
    x = F.col(spec.target).cast("double")
    in_fences = (x.between(F.lit(lo), F.lit(hi)) & ~F.isnan(x)) if lo is not None else F.lit(False)
    counts = featured.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(in_fences).alias("after_outliers"),
        F.count_if(in_fences & ~any_missing(featured)).alias("after_incomplete"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit(0).alias("position"), F.lit("raw").alias("stage"), F.col("raw").alias("rows")),
        F.struct(F.lit(1).alias("position"), F.lit("after_outliers").alias("stage"),
                 F.col("after_outliers").alias("rows")),
        F.struct(F.lit(2).alias("position"), F.lit("after_incomplete").alias("stage"),
                 F.col("after_incomplete").alias("rows")))))


def drop_sparse(df: DataFrame, spec: ObservationSpec = FIRE) -> DataFrame:
    return df.drop(*[c for c in spec.sparse_columns if c in df.columns])


def missing_or_empty_sql(df: DataFrame) -> str:
    """Missing as a delimited export reads it: NULL, NaN, or empty text."""
    parts = [any_missing_sql(df)]
    parts += [f"{ident(f.name)} = ''" for f in df.schema.fields if f.dataType.typeName() == "string"]
    return " OR ".join(parts)


def missing_or_empty(df: DataFrame) -> F.Column:
    return F.expr(missing_or_empty_sql(df))


def build_complete(df: DataFrame, spec: ObservationSpec = FIRE) -> tuple[DataFrame, DataFrame]:
    """Completeness cleaning: drop the mostly-empty columns, then rows with a missing value.

    Returns (complete rows, the table after the column drop) so callers can report
    incomplete-row statistics over the latter.
    """
    narrowed = drop_sparse(df, spec)
    return narrowed.where(~missing_or_empty(narrowed)), narrowed


# Weather, fuel and terrain variables, each delivered as five per-polygon statistics.
WEATHER_VARIABLES = ("t2m", "d2m", "rh", "wspd", "u10", "v10", "tp", "ssr", "swvl1", "lai", "ndvi", "evi",
                     "elev", "slope", "ffmc", "dmc", "dc", "isi", "bui", "fwi")
WEATHER_STATISTICS = ("min", "max", "mean", "std", "med")

# Named columns of a raw observation, in delivery order, with their SQL types.
BASE_COLUMNS = (
    ("obs_id", "bigint"), ("Polygon_ID", "bigint"), ("acq_date", "string"), ("acq_time", "string"),
    ("frp", "string"), ("Shape", "string"), ("area_km2", "decimal(12,4)"), ("lc_class", "smallint"),
    ("is_protected", "tinyint"), ("CH_mean", "double"), ("TEMP_ave", "string"), ("WCOMP", "double"),
    ("WDIR_ave", "double"), ("Neighbour", "bigint"), ("Neighbour_frp", "string"),
    ("Neighbour_acq_time", "string"), ("Neighbour_Shape", "string"), ("Neighbour_c_longitude", "double"),
    ("Neighbour_CH_mean", "double"),
)


def observation_schema():
    """The raw observation schema: the named columns, then every variable's statistics."""
    from pyspark.sql import types as T
    fields = [T.StructField(n, T._parse_datatype_string(t), True) for n, t in BASE_COLUMNS]
    fields += [T.StructField(f"{v}_{s}", T.DoubleType(), True)
               for v in WEATHER_VARIABLES for s in WEATHER_STATISTICS]
    return T.StructType(fields)
