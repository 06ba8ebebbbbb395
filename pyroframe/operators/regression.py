"""Regression models of a numeric target and their evaluation.

* Least squares: the executors reduce their rows to triangular factors (QR), which keep
  the precision of the rows; the driver solves the last one (p x p). Where coefficients
  are not unique (two identical day columns, four season flags that sum to one) they are
  the ones of minimum norm. Prediction is one SQL expression, so scoring stays in
  generated code.
* Trees, forests and boosting: see :mod:`pyroframe.operators.trees`. Boosting fits trees to
  what the trees before leave, from the mean on, and every tree carries the learning rate.
* Metrics: MSE, RMSE, MAE, MAPE and R^2 from one aggregate over the scored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.functions.columns import double_sql, ident, missing_sql
from pyroframe.operators.gram import column_means, shift_of, triangular_factor
from pyroframe.operators.scaling import Scaler, fit_standardizer, fit_unit_variance
from pyroframe.operators.trees import Trees, fit_bagged, fit_boosted_trees

MAX_TREE_DEPTH = 30


def check_depth(depth: int) -> int:
    """Trees have a depth of up to 30; deeper settings are refused, not clipped."""
    if depth > MAX_TREE_DEPTH:
        raise ValueError(f"maximum tree depth is {MAX_TREE_DEPTH}; {depth} was requested")
    return depth


@dataclass(frozen=True)
class LinearModel:
    features: tuple
    intercept: float
    coefficients: tuple

    def prediction_sql(self) -> str:
        terms = " + ".join(f"{double_sql(b)} * CAST({ident(c)} AS DOUBLE)"
                           for c, b in zip(self.features, self.coefficients) if b != 0.0)
        return f"{double_sql(self.intercept)}" + (f" + {terms}" if terms else "")

    def predict(self, df: DataFrame, keep=None) -> DataFrame:
        cols = [ident(c) for c in (keep if keep is not None else df.columns)]
        return df.selectExpr(*cols, f"{self.prediction_sql()} AS prediction")


def fit_linear(train: DataFrame, features: list[str], target: str) -> LinearModel:
    """Ordinary least squares with an intercept; minimum-norm where not unique."""
    cols = list(features) + [target]
    means, _, _, n = column_means(train, cols, complete_only=True)
    if n == 0:
        raise ValueError("no complete training rows")
    p, shift = len(features), np.asarray(shift_of(means))
    r = triangular_factor(train, cols, shift.tolist())
    centre = r[0, 1:] / r[0, 0]  # the means of the shifted columns
    beta = np.linalg.lstsq(r[1:, 1:p + 1], r[1:, p + 1], rcond=None)[0] if p and len(r) > 1 else np.zeros(p)
    intercept = float(shift[p] + centre[p] - beta @ (shift[:p] + centre[:p]))
    return LinearModel(tuple(features), intercept, tuple(float(b) for b in beta))


@dataclass(frozen=True)
class ScaledLinearModel:
    """A linear model of standardized features together with their scaling, as saved.

    ``model`` is None where there were no rows to fit it on.
    """

    scaler: Scaler
    model: LinearModel | None

    def save(self, spark: SparkSession, path: str) -> str:
        """Write a row for each feature, and one without a name for the intercept."""
        model = self.model
        rows = [(k, c, *part, model.coefficients[k] if model else None)
                for k, (c, *part) in enumerate(zip(self.scaler.cols, self.scaler.centre, self.scaler.scale, self.scaler.constant))]
        rows.append((len(rows), None, None, None, None, model.intercept if model else None))
        table = spark.createDataFrame(rows, "position int, feature string, centre double, scale double, constant boolean, coefficient double")
        table.coalesce(1).write.mode("overwrite").parquet(path)
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> ScaledLinearModel:
        *features, last = spark.read.parquet(path).orderBy("position").collect()
        cols, centre, scale, constant = (tuple(r[c] for r in features) for c in ("feature", "centre", "scale", "constant"))
        model = None if last["coefficient"] is None else LinearModel(cols, last["coefficient"], tuple(r["coefficient"] for r in features))
        return ScaledLinearModel(Scaler(cols, centre, scale, constant), model)

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep``, how many features are missing, and the prediction, which is
        NULL if any is."""
        types = {f.name: f.dataType for f in df.schema.fields}
        missing = " + ".join(f"int({missing_sql(c, types[c])})" for c in self.scaler.cols) or "0"
        names = [f"_f{k}" for k in range(len(self.scaler.cols))]
        scaled = df.selectExpr(*[ident(c) for c in keep], f"{missing} AS missing_features",
                               *[f"{self.scaler.expr(k, types[c])} AS {name}" for k, (c, name) in enumerate(zip(self.scaler.cols, names))])
        value = LinearModel(tuple(names), self.model.intercept, self.model.coefficients).prediction_sql() if self.model else "CAST(NULL AS DOUBLE)"
        return scaled.selectExpr(*[ident(c) for c in keep], "missing_features", f"CASE WHEN missing_features = 0 THEN {value} END AS prediction")


def fit_scaled_linear(train: DataFrame, features: list[str], target: str) -> ScaledLinearModel:
    """Standardize the features and fit least squares, on all rows."""
    scaler = fit_standardizer(train, features)
    if train.isEmpty():
        return ScaledLinearModel(scaler, None)
    return ScaledLinearModel(scaler, fit_linear(scaler.transform(train, keep=(target,)), features, target))


def assemble(df: DataFrame, features: list[str], keep=(), out: str = "features",
             handle_invalid: str = "skip") -> DataFrame:
    base = df.select(*[F.col(ident(c)) for c in keep],
                     *[F.col(ident(c)).cast("double").alias(c) for c in features])
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid=handle_invalid).transform(base)


def fit_tree(train: DataFrame, features, target, max_depth=30, seed=42, max_bins=32) -> Trees:
    return fit_bagged(train, features, target, 1, check_depth(max_depth), seed, bootstrap=False, max_bins=max_bins)


def fit_forest(train: DataFrame, features, target, trees=10, max_depth=30, seed=42,
               subset="all", max_bins=32) -> Trees:
    """``subset`` is the share of the features tried at each split: "all" or "onethird"."""
    return fit_bagged(train, features, target, trees, check_depth(max_depth), seed, {"all": 1.0, "onethird": 1 / 3}[subset], max_bins=max_bins)


def fit_boosted(train: DataFrame, features, target, rounds=10, max_depth=30, subsample=0.5,
                step=0.3, seed=42, max_bins=32) -> Trees:
    """The target's mean plus ``step`` times the sum of the trees' predictions."""
    start = float(train.agg(F.avg(ident(target))).first()[0])
    return fit_boosted_trees(train, features, target, [step] * rounds, check_depth(max_depth), seed, start, subsample, max_bins)


@dataclass(frozen=True)
class ScaledTrees:
    """Boosted trees together with the scaling of their features."""

    scaler: Scaler
    trees: Trees

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c not in self.scaler.cols]
        return self.trees.transform(assemble(self.scaler.transform(df, keep=keep), list(self.scaler.cols), keep=keep, handle_invalid="error"))


def fit_gbt_pipeline(train: DataFrame, features: list[str], target: str, rounds=100, max_depth=30,
                     step=0.1, seed=42, max_bins=32) -> ScaledTrees:
    """Divide by sample deviation (no centring) and boost, as one model. The first tree counts
    whole; each later one follows the gradient of the squared error, twice what is left."""
    scaler = fit_unit_variance(train, features)
    rows = assemble(scaler.transform(train, keep=(target,)), features, keep=(target,), handle_invalid="error")
    return ScaledTrees(scaler, fit_boosted_trees(rows, features, target, [1.0] + [2 * step] * (rounds - 1), check_depth(max_depth), seed, 0.0, max_bins=max_bins))


def persisted(df: DataFrame) -> DataFrame:
    """Keep iterative training input in memory, spilling to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: rows, zero_labels, mse, rmse, mae, mape and r2 over the scored rows.

    MAPE = 100 * mean |(y - p) / y| over rows with y != 0 (NULL if none remain);
    R^2 = 1 - SSE / SST around the mean of y.
    """
    y, p = f"CAST({ident(label)} AS DOUBLE)", f"CAST({ident(prediction)} AS DOUBLE)"
    return df.selectExpr(
        "count(1) AS rows", f"count_if({y} = 0) AS zero_labels",
        f"avg(POW({y} - {p}, 2)) AS mse", f"avg(abs({y} - {p})) AS mae",
        f"100.0D * avg(CASE WHEN {y} <> 0 THEN abs(({y} - {p}) / {y}) END) AS mape",
        f"var_pop({y}) AS vy").selectExpr(
        "rows", "zero_labels", "mse", "sqrt(mse) AS rmse", "mae", "mape",
        "1.0D - try_divide(mse, vy) AS r2")
