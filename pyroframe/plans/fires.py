"""Jobs that follow fires through space and time: whole fires, nearest neighbours and how
strongly a fire burns next.

Like the jobs of :mod:`pyroframe.plans.jobs`, each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyroframe.functions.columns import list_mean, parse_iso_date, q
from pyroframe.operators.dbscan import connected_components
from pyroframe.operators.nearest import nearest_other
from pyroframe.operators.regression import fit_scaled_linear, regression_metrics
from pyroframe.plans.jobs import observations, processed_exact
from pyroframe.plans.models import model_features
from pyroframe.plans.processed import FIRE
from pyroframe.plans.validation import forest_errors
from pyroframe.session import fresh_dir, output_path
from pyroframe.sources.files import sink_dataset

EARTH_KM = 6371.0


def burning_days(rows: DataFrame) -> DataFrame:
    """Each ``polygon`` and ``day`` on which it burns, with the first day of the unbroken run of
    days it belongs to as ``since``. ``rows`` has ``polygon``, ``neighbour`` and ``day``; a
    neighbour burns too."""
    days = rows.select("polygon", "day").union(rows.where("neighbour IS NOT NULL").select("neighbour", "day")).distinct()
    order = Window.partitionBy("polygon").orderBy("day")  # a row for each day
    starts = F.when(F.coalesce(F.datediff("day", F.lag("day").over(order)) > 1, F.lit(True)), F.col("day"))
    return days.withColumn("start", starts).select("polygon", "day", F.last("start", ignorenulls=True).over(order).alias("since"))


def joined_fires(rows: DataFrame) -> DataFrame:
    """For each ``polygon`` and ``day`` that burns: the ``fire`` it is part of, named by the
    fire's first day and the smallest polygon that burns in it then.

    Runs of days are the nodes of a graph, and rows with a neighbour its edges, so that a
    polygon that burns for years is one node.
    """
    days = burning_days(rows).checkpoint()
    runs = days.select("polygon", "day", F.struct(F.col("since").alias("first_day"), F.col("polygon").alias("first_polygon")).alias("run"))
    links = rows.where("neighbour IS NOT NULL").select("polygon", "neighbour", "day").distinct()
    edges = (links.join(runs.withColumnRenamed("run", "u"), ["polygon", "day"])
             .join(runs.select(F.col("polygon").alias("neighbour"), "day", F.col("run").alias("v")), ["neighbour", "day"]).select("u", "v"))
    fires = connected_components(edges)
    return runs.join(fires, runs["run"] == fires["node"], "left").select("polygon", "day", F.coalesce("label", "run").alias("fire"))


def fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole fires with their duration, polygons, observations and power; which fire each
    observation belongs to is written as a dataset."""
    rows = observations(spark, data_dir).select(FIRE.key, F.col(FIRE.group).alias("polygon"), F.col("Neighbour").alias("neighbour"),
                                                parse_iso_date(FIRE.date).alias("day"), list_mean(FIRE.target).cast("double").alias("frp"))
    rows = rows.where("polygon IS NOT NULL AND day IS NOT NULL")
    fires = joined_fires(rows).checkpoint()
    path = output_path(spark, "datasets", "observation_fires")
    sink_dataset(rows.join(fires, ["polygon", "day"]).select(FIRE.key, "fire.*", "frp"), path)
    extent = fires.groupBy("fire.first_day", "fire.first_polygon").agg(F.max("day").alias("last_day"), F.count_distinct("polygon").alias("polygons"))
    power = spark.read.parquet(path).groupBy("first_day", "first_polygon").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("frp").alias("mean_frp"), F.max("frp").alias("peak_frp"))
    return extent.join(power, ["first_day", "first_polygon"])


def with_centre(df: DataFrame, shape: str) -> DataFrame:
    """The rows with ``longitude`` and ``latitude`` midway between the extremes of a WKT
    polygon's outline; NULL for other text."""
    outline = F.regexp_extract(q(shape), r"(?i)^\s*polygon\s*\(\s*\(([^()]*)\)\s*(?:,\s*\([^()]*\)\s*)*\)\s*\z", 1)
    corners = F.transform(F.split(F.trim(F.regexp_replace(outline, r"\s+", " ")), " ?, ?"), lambda c: F.split(c, " "))
    known = df.withColumn("_corners", F.transform(corners, lambda c: F.transform(c, lambda n: n.try_cast("double"))))
    whole = F.forall("_corners", lambda c: F.get(c, F.lit(0)).isNotNull() & F.get(c, F.lit(1)).isNotNull())

    def middle(number: int) -> F.Column:
        along = F.transform("_corners", lambda c: F.get(c, F.lit(number)))
        return F.when(whole, (F.array_min(along) + F.array_max(along)) / 2)

    return known.withColumns({"longitude": middle(0), "latitude": middle(1)}).drop("_corners")


NEIGHBOUR_VALUES = ("frp", "acq_time", "CH_mean", "Shape")


def neighbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other fire burning on each observation's day, and the observation table with
    its Neighbour columns taken from there."""
    raw = observations(spark, data_dir)
    placed = with_centre(raw.select(FIRE.key, FIRE.group, "Shape", parse_iso_date(FIRE.date).alias("group")), "Shape")
    points = placed.where(f"`group` IS NOT NULL AND longitude IS NOT NULL AND {FIRE.group} IS NOT NULL").select(
        F.col(FIRE.key).alias("id"), "group", F.col(FIRE.group).alias("owner"), "longitude", "latitude").checkpoint()
    found = nearest_other(points)
    values = raw.select(F.col(FIRE.key).alias("neighbour_obs_id"), F.col(FIRE.group).alias("Neighbour"), *[F.col(c).alias(f"Neighbour_{c}") for c in NEIGHBOUR_VALUES])
    near = (found.join(points.select(F.col("id").alias("other_id"), F.col("longitude").alias("Neighbour_c_longitude")).hint("merge"), "other_id")
            .select(F.col("id").alias(FIRE.key), F.col("other_id").alias("neighbour_obs_id"), (F.col("angle") * EARTH_KM).alias("distance_km"), "Neighbour_c_longitude")
            .join(values.hint("merge"), "neighbour_obs_id"))  # outlines are long: no side goes whole to every executor
    path = output_path(spark, "datasets", "observations_with_neighbours")
    own = raw.drop(*[c for c in raw.columns if c in near.columns and c != FIRE.key])
    sink_dataset(own.join(near.hint("merge"), FIRE.key, "left"), path)
    return spark.read.parquet(path).select(FIRE.key, "neighbour_obs_id", "Neighbour", "distance_km", "Neighbour_frp", "Neighbour_acq_time", "Neighbour_CH_mean", "Neighbour_c_longitude")


def with_next_day(kept: DataFrame, rows: DataFrame) -> DataFrame:
    """Those ``rows`` whose polygon burns again, with the ``next_day`` on which it has ``kept``
    rows, the ``days`` until then and the mean ``next_frp`` of that day."""
    day = F.make_date("acq_year", "acq_month", "acq_day")
    daily = kept.where(F.col(FIRE.group).isNotNull()).groupBy(FIRE.group, day.alias("_day")).agg(F.avg(q(FIRE.target).cast("double")).alias("_mean")).where("_day IS NOT NULL")
    order = Window.partitionBy(FIRE.group).orderBy("_day")  # a row for each day
    following = daily.select(FIRE.group, "_day", F.lead("_day").over(order).alias("next_day"), F.lead("_mean").over(order).alias("next_frp")).where("next_day IS NOT NULL")
    return rows.withColumn("_day", day).join(following, [FIRE.group, "_day"]).withColumn("days", F.datediff("next_day", "_day")).drop("_day")


def next_burn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error of forecasting a fire's power on its next day: as unchanged, by least squares
    and by a forest. Examples of the latest year are the test."""
    cleaned = processed_exact(spark, data_dir)
    features = [*model_features(cleaned.data), FIRE.target, "days"]
    path = fresh_dir(spark, "forecast-input")
    with_next_day(cleaned.after_outliers, cleaned.data).select("next_day", *[q(c).cast("double").alias(c) for c in [*features, "next_frp"]]).write.parquet(path)
    examples = spark.read.parquet(path)
    latest = examples.agg(F.max(F.year("next_day"))).first()[0]
    year = F.year("next_day") == F.lit(latest)
    train, test = examples.where(~year), examples.where(year)
    rows, errors = (train.count(), test.count()), [None, None, None]
    if rows[1]:
        errors[0] = regression_metrics(test.withColumn("prediction", q(FIRE.target)), "next_frp").first()["rmse"]
    if all(rows):
        model = fit_scaled_linear(train, features, "next_frp")
        model.save(spark, output_path(spark, "models", "next_burn"))  # its scaling serves the forest too
        errors[1] = regression_metrics(model.predict(test, ["next_frp"]), "next_frp").first()["rmse"]
        forest, metrics = forest_errors(train, test, features, model.scaler, target="next_frp")
        forest.save(output_path(spark, "models", "next_burn_forest"))
        errors[2] = metrics["rmse"]
    return spark.createDataFrame([(*rows, *errors)], "train_rows bigint, test_rows bigint, unchanged_rmse double, lr_rmse double, rf_rmse double")
