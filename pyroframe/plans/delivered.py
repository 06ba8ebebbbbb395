"""Jobs on newly delivered records: reading them from files, comparing them with the
observation table and scoring them with the saved model.

Like the jobs of :mod:`pyroframe.plans.jobs`, each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.functions.columns import ident, numeric_columns, q
from pyroframe.operators.drift import distribution_drift
from pyroframe.operators.regression import ScaledLinearModel, fit_scaled_linear
from pyroframe.plans.jobs import observations, processed_exact, read_table
from pyroframe.plans.models import model_features
from pyroframe.plans.processed import FIRE, average_lists, features_stage
from pyroframe.session import fresh_dir, output_path
from pyroframe.sources.deliveries import parse_records
from pyroframe.sources.delimited import build_original, write_text_files
from pyroframe.sources.files import sink_dataset
from pyroframe.sources.tables import latest_by_key


def original_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivery as a real text file, build the original dataset from the folder of
    files, and return the type found for each column."""
    folder = write_text_files(read_table(spark, data_dir, "fire_obs_lines"), fresh_dir(spark, "delivery-files"))
    return build_original(spark, folder, output_path(spark, "datasets", "original_from_files"))


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived deliveries' records with their ``file_name``, each ``obs_id`` as it arrived
    last. Lines that cannot become records go to a dataset of their own."""
    records, quarantine = parse_records(read_table(spark, data_dir, "fire_archive_lines"), observations(spark, data_dir).schema)
    sink_dataset(quarantine, output_path(spark, "datasets", "archive_quarantine"))
    path = fresh_dir(spark, "archived-records")
    latest_by_key(records, FIRE.key, ["received_at", "file_name", "line_no"]).write.parquet(path)
    return spark.read.parquet(path)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares, means and the distance of the distributions of every feature, between
    the observation table and the archived deliveries."""
    base = observations(spark, data_dir)
    cols = [*numeric_columns(base, exclude=(FIRE.key, FIRE.group, "Neighbour")), *FIRE.list_columns]
    return distribution_drift(*[average_lists(df).select(*[q(c).cast("double").alias(c) for c in cols])
                                for df in (base, archived_records(spark, data_dir))], cols)


def score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on all cleaned observations, save it with its scaling, and score
    the archived deliveries with the model read back."""
    train = processed_exact(spark, data_dir).data
    features = model_features(train)
    staged = fresh_dir(spark, "model-input")
    train.select(*[q(c).cast("double").alias(c) for c in [*features, FIRE.target]]).write.parquet(staged)
    path = output_path(spark, "models", "fire_power")
    fit_scaled_linear(spark.read.parquet(staged), features, FIRE.target).save(spark, path)
    delivered = features_stage(archived_records(spark, data_dir))
    scored = ScaledLinearModel.load(spark, path).predict(delivered, keep=[FIRE.key, "file_name", FIRE.target])
    return scored.select(FIRE.key, "file_name", F.col(ident(FIRE.target)).cast("double").alias(FIRE.target), "missing_features", "prediction")
