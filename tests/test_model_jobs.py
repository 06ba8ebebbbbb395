"""The model jobs obey their laws on the observation tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyroframe.operators.regression import regression_metrics
from pyroframe.plans import jobs, processed
from pyroframe.session import output_path


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return jobs.processed_exact(spark, sf001).data.toPandas().set_index("obs_id").sort_index()


def test_incomplete_rows_drop_out_before_lists_are_parsed(spark):
    schema = processed.observation_schema()
    rows = spark.createDataFrame([tuple("1.5" if f.name == "frp" else None for f in schema)], schema)
    plan = processed.build_processed(rows, relative_error=None).data._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert 0 < condition.index("t2m_min") < condition.index("split(")


def test_benchmark_has_all_models_on_one_split(spark, sf001):
    found = {(r["model"], r["metric"]): r["value"] for r in jobs.benchmark_models(spark, sf001, models=("lr", "dt", "nn")).collect()}
    alone = jobs.linear_regression_eval(spark, sf001).first()
    assert len(found) == 15 and all(found[m, "RMSE"] == pytest.approx(math.sqrt(found[m, "MSE"])) and found[m, "MAE"] <= found[m, "RMSE"] for m in ("lr", "dt", "nn"))
    assert [found["lr", m] for m in ("MSE", "MAE", "MAPE", "R2")] == pytest.approx([alone[m] for m in ("mse", "mae", "mape", "r2")], rel=1e-6)


def test_tree_importances_are_shares(spark, sf001, cleaned):
    rows = jobs.tree_importance(spark, sf001, rounds=3).orderBy("rank").collect()
    shares = [r["importance"] for r in rows]
    assert sorted(r["feature"] for r in rows) == sorted(c for c in cleaned.columns if c not in ("Polygon_ID", "frp"))
    assert sum(shares) == pytest.approx(1) and shares == sorted(shares, reverse=True) and min(shares) >= 0


def test_scaled_boosting_is_scored_on_the_hash_split(spark, sf001, cleaned):
    row = jobs.gbt_scaled_eval(spark, sf001, rounds=3).first()
    split = {r["obs_id"]: r["split"] for r in jobs.weighted_split(spark, sf001).collect()}
    test = cleaned.frp[[split[i] == "test" for i in cleaned.index]].astype(float)
    assert (row["train_rows"], row["test_rows"]) == (len(cleaned) - len(test), len(test))
    assert row["rmse"] == pytest.approx(math.sqrt(row["mse"])) and row["r2"] == pytest.approx(1 - row["mse"] / test.var(ddof=0))
    with pytest.raises(ValueError, match="30"):
        jobs.gbt_scaled_eval(spark, sf001, max_depth=60)


def test_standardized_components_equal_an_eigenprojection(spark, sf001, cleaned):
    found = jobs.pca_standardized(spark, sf001).toPandas().set_index("obs_id").sort_index()
    x = cleaned.drop(columns=["Polygon_ID", "acq_time", "CH_mean", "Neighbour_CH_mean", "frp"]).to_numpy(float)
    spread = x.std(0)
    x = (x - x.mean(0)) / np.where(spread > 0, spread, 1)
    vectors = np.linalg.eigh(x.T @ x)[1][:, [-1, -2]]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), [0, 1]])
    assert (found.index == cleaned.index).all() and np.allclose(found[["PC1", "PC2"]], x @ vectors, atol=1e-6) and np.allclose(found.frp, cleaned.frp)
    assert len(spark.read.parquet(output_path(spark, "datasets", "pca_standardized_25")).columns) == 26


def test_processed_dataset_keeps_rows_within_approximate_fences(spark, sf001):
    found = jobs.build_processed_job(spark, sf001)
    written = spark.read.parquet(output_path(spark, "datasets", "processed"))
    assert found.columns == jobs.PROCESSED_COLUMNS and len(written.columns) == 124 and found.count() == written.count()
    complete = jobs.build_processed(jobs.observations(spark, sf001), relative_error=None, k=1e9).data  # no outliers removed
    values = sorted(r["frp"] for r in complete.select("frp").collect())
    kept = sorted(r["frp"] for r in found.collect())
    start = values.index(kept[0])
    assert kept == values[start:start + len(kept)] and len(kept) > 0.8 * len(values)
    assert found.where(F.col("acq_spring") + F.col("acq_summer") + F.col("acq_fall") + F.col("acq_winter") != 1).count() == 0
    audit = spark.read.option("header", "true").csv(output_path(spark, "reports", "processed_row_audit")).collect()
    assert int(audit[-1]["rows"]) == len(kept)


def test_models_read_cleaned_rows_that_were_written_once(spark, sf001, monkeypatch):
    seen, features = [], jobs.M.model_features
    monkeypatch.setattr(jobs.M, "model_features", lambda df, *a, **k: seen.append(df) or features(df, *a, **k))
    jobs.forest_hash_split_eval(spark, sf001)
    jobs.tree_importance(spark, sf001, rounds=1)
    assert len(seen) == 2 and all("model-input" in f for df in seen for f in df.inputFiles())


def test_target_is_kept_while_its_quartiles_are_found(spark, sf001, monkeypatch):
    kept, fences = [], processed.iqr_fences
    monkeypatch.setattr(processed, "iqr_fences", lambda df, *a: kept.append(df.is_cached) or fences(df, *a))
    jobs.processed_exact(spark, sf001)
    assert kept == [True]
