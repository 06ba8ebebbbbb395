"""Model training and evaluation on the cleaned observations.

All models share one protocol: split the rows by key hash (exact test share), fit the
feature scaling on the training rows only, fit the model on the training rows, score
the test rows, and compute the metrics in one aggregate. Each model's metrics are also
written as a small text report (``Name: 1,234.56`` lines).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import ident
from pyroframe.operators import regression as R
from pyroframe.operators.mlp import fit_mlp
from pyroframe.operators.sampling import split_exact, split_weighted
from pyroframe.operators.scaling import fit_standardizer
from pyroframe.sources.reports import metrics_lines

ID_COLUMNS = ("obs_id", "Polygon_ID")
MODEL_NAMES = ("lr", "dt", "rf", "xgb", "nn")


@dataclass
class Prepared:
    train: DataFrame
    test: DataFrame
    features: list
    target: str
    key: str
    train_rows: int
    test_rows: int


def model_features(df: DataFrame, target: str = "frp", exclude=ID_COLUMNS) -> list[str]:
    skip = set(exclude) | {target}
    return [c for c in df.columns if c not in skip]


def prepare(processed: DataFrame, key: str = "obs_id", target: str = "frp", test_size: float = 0.1,
            seed: int = 42, standardize: bool = True) -> Prepared:
    """Split by exact-size key hash, standardize with train statistics, persist both sides."""
    features = model_features(processed, target)
    base = processed.select(F.col(ident(key)), F.col(ident(target)).cast("double").alias(target),
                            *[F.col(ident(c)).cast("double").alias(c) for c in features])
    split = split_exact(base, key, test_size, seed).persist()
    train = split.where("split = 'train'").drop("split")
    test = split.where("split = 'test'").drop("split")
    if standardize:
        scaler = fit_standardizer(train, features)
        train = scaler.transform(train, keep=(key, target))
        test = scaler.transform(test, keep=(key, target))
    train, test = R.persisted(train), R.persisted(test)
    prepared = Prepared(train, test, features, target, key, train.count(), test.count())
    split.unpersist()
    return prepared


def score_report(prep: Prepared, scored: DataFrame) -> DataFrame:
    m = R.regression_metrics(scored, prep.target)
    return m.selectExpr(f"{prep.train_rows}L AS train_rows", f"{prep.test_rows}L AS test_rows",
                        "zero_labels", "mse", "rmse", "mae", "mape", "r2")


def _score_ml(model, prep: Prepared) -> DataFrame:
    test = R.assemble(prep.test, prep.features, keep=(prep.key, prep.target))
    return model.transform(test).select(prep.key, prep.target, "prediction")


def evaluate(prep: Prepared, name: str, validation_fraction: float = 0.1,
             epochs: int = 2000, patience: int = 10) -> tuple[DataFrame, float, DataFrame | None]:
    """Fit model ``name`` (lr, dt, rf, xgb or nn), score the test rows.

    Returns (metrics row, elapsed seconds, per-epoch history for nn else None).
    """
    start = time.time()
    history = None
    if prep.train_rows == 0:
        # Nothing to fit on: the metrics stay NULL (and the row counts say why).
        scored = prep.test.selectExpr(ident(prep.key), ident(prep.target), "CAST(NULL AS DOUBLE) AS prediction")
    elif name == "lr":
        model = R.fit_linear(prep.train, prep.features, prep.target)
        scored = model.predict(prep.test, keep=[prep.key, prep.target])
    elif name in ("dt", "rf", "xgb"):
        train = R.persisted(R.assemble(prep.train, prep.features, keep=(prep.target,)))
        if name == "dt":
            model = R.fit_tree(train, prep.features, prep.target, max_depth=30, seed=42)
        elif name == "rf":
            model = R.fit_forest(train, prep.features, prep.target, trees=10, max_depth=30, seed=42)
        else:
            model = R.fit_boosted(train, prep.features, prep.target, rounds=10, max_depth=30,
                                  subsample=0.5, step=0.3, seed=42)
        scored = _score_ml(model, prep)
        train.unpersist()
    elif name == "nn":
        net, history = fit_mlp(prep.train, prep.features, prep.target, prep.key,
                               validation_fraction=validation_fraction, epochs=epochs, patience=patience)
        scored = net.predict(prep.test, keep=[prep.key, prep.target])
    else:
        raise ValueError(f"unknown model {name}")
    report = score_report(prep, scored).persist()
    report.count()
    return report, time.time() - start, history


def metrics_long(report: DataFrame, model: str, seconds: float | None = None) -> DataFrame:
    """``model, position, metric, value`` rows for MSE, RMSE, MAE, MAPE, R2 (and the
    elapsed time when given)."""
    parts = ["named_struct('position', 0, 'metric', 'MSE', 'value', mse)",
             "named_struct('position', 1, 'metric', 'RMSE', 'value', rmse)",
             "named_struct('position', 2, 'metric', 'MAE', 'value', mae)",
             "named_struct('position', 3, 'metric', 'MAPE', 'value', mape)",
             "named_struct('position', 4, 'metric', 'R2', 'value', r2)"]
    if seconds is not None:
        parts.append(f"named_struct('position', 5, 'metric', 'Execution time', 'value', {float(seconds)!r}D)")
    return report.selectExpr(f"'{model}' AS model", f"inline(array({', '.join(parts)}))")


def write_metric_report(long_metrics: DataFrame, path: str) -> str:
    """One text report per model below ``path`` (``model=<name>`` folders), lines in
    metric order."""
    lines = metrics_lines(long_metrics)
    (lines.repartition(1, "model").sortWithinPartitions("model", "position")
     .select("model", "line").write.mode("overwrite").partitionBy("model").text(path))
    return path


def hash_split_prepare(processed: DataFrame, key: str = "obs_id", target: str = "frp",
                       test_weight: float = 0.1, seed: int = 42) -> Prepared:
    """Approximate split by per-row hash (weights 0.9 and 0.1), unscaled."""
    features = model_features(processed, target)
    base = processed.select(F.col(ident(key)), F.col(ident(target)).cast("double").alias(target),
                            *[F.col(ident(c)).cast("double").alias(c) for c in features])
    split = split_weighted(base, key, test_weight, seed)
    train = R.persisted(split.where("split = 'train'").drop("split"))
    test = R.persisted(split.where("split = 'test'").drop("split"))
    return Prepared(train, test, features, target, key, train.count(), test.count())


def error_fit_metrics(prep: Prepared, scored: DataFrame) -> DataFrame:
    m = R.regression_metrics(scored, prep.target)
    return m.selectExpr(f"{prep.train_rows}L AS train_rows", f"{prep.test_rows}L AS test_rows",
                        "mse", "rmse", "r2")


def importance_report(model, features: list[str]) -> list[tuple]:
    """(rank, feature, importance) by importance descending, ties by feature position."""
    imp = model.featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-imp[i], i))
    return [(r, features[i], float(imp[i])) for r, i in enumerate(order)]

