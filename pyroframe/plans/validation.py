"""Jobs that test how well the fire power models hold up, beyond one random split.

Like the jobs of :mod:`pyroframe.plans.jobs`, each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.functions.columns import key_hash32, q
from pyroframe.operators import regression as R
from pyroframe.operators.backtest import linear_backtest
from pyroframe.operators.filling import column_medians, filled, missing_cells
from pyroframe.operators.ranges import with_position
from pyroframe.operators.sampling import split_exact
from pyroframe.operators.scaling import Scaler, fit_standardizer
from pyroframe.plans.jobs import processed_exact
from pyroframe.plans.models import model_features
from pyroframe.plans.processed import FIRE
from pyroframe.session import fresh_dir, output_path, side_by_side
from pyroframe.sources.files import sink_dataset

TREES, SEED, FOLDS = 10, 42, 3


def _model_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The cleaned dataset's key, features and target as doubles, written once."""
    data = processed_exact(spark, data_dir).data
    features = model_features(data)
    path = fresh_dir(spark, "model-input")
    data.select(FIRE.key, *[q(c).cast("double").alias(c) for c in [*features, FIRE.target]]).write.parquet(path)
    return spark.read.parquet(path), features


def forest_errors(train: DataFrame, test: DataFrame, features: list[str], scaler: Scaler, depth: int = 30, subset: str = "all",
                  target: str = FIRE.target):
    """A forest fitted on the scaled train rows, and its metrics on the test rows."""
    rows, held = (R.assemble(scaler.transform(df.withColumn("_target", q(target)), keep=("_target",)), features, keep=("_target",)) for df in (train, test))
    rows = R.persisted(rows)
    forest = R.fit_forest(rows, features, "_target", trees=TREES, max_depth=depth, seed=SEED, subset=subset)
    rows.unpersist()
    return forest, R.regression_metrics(forest.transform(held), "_target").first()


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares and a forest, trained on all years before each year and scored on it."""
    data, features = _model_rows(spark, data_dir)

    def tested(year: int, found: tuple) -> tuple:
        train_rows, test_rows, scaler, rmse, r2 = found
        _, forest = forest_errors(data.where(F.col("acq_year") < year), data.where(F.col("acq_year") == year), features, scaler)
        return year, train_rows, test_rows, rmse, r2, forest["rmse"], None if r2 is None else forest["r2"]

    rows = side_by_side(spark, tested, list(linear_backtest(data, features, FIRE.target, "acq_year").items()))
    return spark.createDataFrame(rows, "acq_year int, train_rows bigint, test_rows bigint, lr_rmse double, lr_r2 double, rf_rmse double, rf_r2 double")


FOREST_SETTINGS = [(depth, subset) for depth in (20, 30) for subset in ("third", "all")]  # in order of preference
SUBSETS = {"third": "onethird", "all": "all"}


def choose_forest(train: DataFrame, features: list[str]) -> list[tuple[int, str, float | None]]:
    """Each setting with its mean RMSE over the folds, the best first. Every row's place in the
    order of the key's hash deals it to a fold. Without two rows all errors are None."""
    placed = with_position(train.withColumn("_hash", key_hash32(q(FIRE.key), SEED)), ["_hash", FIRE.key]).drop("_hash")
    path = fresh_dir(train.sparkSession, "folds")
    placed.withColumn("_fold", F.col("position") % FOLDS).write.parquet(path)
    dealt = train.sparkSession.read.parquet(path)
    rows = dealt.count()
    folds = range(min(rows, FOLDS) if rows > 1 else 0)
    scalers = [fit_standardizer(dealt.where(F.col("_fold") != fold), features) for fold in folds]

    def error(fold: int, depth: int, subset: str) -> float:
        rest, held = dealt.where(F.col("_fold") != fold), dealt.where(F.col("_fold") == fold)
        return forest_errors(rest, held, features, scalers[fold], depth, SUBSETS[subset])[1]["rmse"]

    errors = side_by_side(train.sparkSession, error, [(fold, *setting) for setting in FOREST_SETTINGS for fold in folds])
    found = [errors[k * len(folds):(k + 1) * len(folds)] for k in range(len(FOREST_SETTINGS))]
    means = [(*setting, sum(own) / len(own) if own else None) for setting, own in zip(FOREST_SETTINGS, found)]
    return sorted(means, key=lambda m: m[2] or 0.0)  # stable: ties keep the order of preference


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose depth and features per split by cross-validation on the train rows, save the
    chosen forest, fitted on all of them, and score it once on the test rows."""
    data, features = _model_rows(spark, data_dir)
    split = split_exact(data, FIRE.key, 0.1, SEED)
    train, test = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    tried = choose_forest(train, features)
    chosen, error = tried[0][2] is not None, None
    if chosen:
        forest, metrics = forest_errors(train, test, features, fit_standardizer(train, features), tried[0][0], SUBSETS[tried[0][1]])
        forest.save(output_path(spark, "models", "tuned_forest"))
        error = metrics["rmse"]
    rows = [(*setting, chosen and k == 0, error if k == 0 else None) for k, setting in enumerate(tried)]
    return spark.createDataFrame(rows, "max_depth int, split_features string, cv_rmse double, chosen boolean, test_rmse double")


def gap_filling_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares trained on complete observations only, and on all with missing features
    filled by their medians, both scored on the same test rows."""
    cleaned = processed_exact(spark, data_dir)
    features, cols = model_features(cleaned.data), [FIRE.key, FIRE.target]
    paths = [fresh_dir(spark, name) for name in ("complete-rows", "kept-rows")]
    for df, path in zip((cleaned.data, cleaned.after_outliers), paths):
        df.select(FIRE.key, *[q(c).cast("double").alias(c) for c in [*features, FIRE.target]]).write.parquet(path)
    split = split_exact(spark.read.parquet(paths[0]), FIRE.key, 0.1, SEED)
    test, complete = (split.where(F.col("split") == side).drop("split") for side in ("test", "train"))
    gaps = spark.read.parquet(paths[1]).join(test.select(FIRE.key), FIRE.key, "left_anti").select(*cols, *features)
    medians = column_medians(gaps, features)
    report = [(c, medians[c]) for c in features]
    sink_dataset(spark.createDataFrame(report, "feature string, median double"), output_path(spark, "models", "feature_medians"))
    path = output_path(spark, "datasets", "filled_training")
    sink_dataset(filled(gaps, medians), path)
    rows, test_rows = [], test.count()
    for name, train, cells in (("complete", complete, 0), ("filled", spark.read.parquet(path), missing_cells(gaps, features))):
        found = R.regression_metrics(R.fit_scaled_linear(train, features, FIRE.target).predict(test, [FIRE.target]), FIRE.target).first()
        rows.append((name, train.count(), cells, test_rows, found["rmse"], found["mae"], found["r2"]))
    return spark.createDataFrame(rows, "training string, train_rows bigint, filled_cells bigint, test_rows bigint, rmse double, mae double, r2 double")
