"""Backtests and cross-validation against direct fits, on made-up numbers."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyroframe.operators.backtest import linear_backtest
from pyroframe.operators.regression import fit_linear, regression_metrics
from pyroframe.operators.scaling import fit_standardizer
from pyroframe.plans import validation
from pyroframe.session import side_by_side

FEATURES = ["acq_year", "x", "same", "spring", "fall"]


def yearly_rows(years, seed=0):
    draw = np.random.default_rng(seed)
    rows = []
    for year in years:
        for _ in range(40):
            x, spring = draw.normal(280, 3), float(draw.random() < 0.5)
            rows.append((len(rows), float(year), x, x, spring, 1 - spring, 3 * x + 5 * spring + (year - 2015) + draw.normal()))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "obs_id bigint, acq_year double, x double, same double, spring double, fall double, frp double")


def test_linear_backtest_equals_direct_fits(spark):
    rows = yearly_rows([2015, 2016, 2018, 2019])
    found = linear_backtest(table(spark, rows).repartition(5), FEATURES, "frp", "acq_year")
    assert list(found) == [2016, 2018, 2019] and [f[:2] for f in found.values()] == [(40, 40), (80, 40), (120, 40)]
    data = table(spark, rows)
    for year, (_, _, scaler, rmse, r2) in found.items():
        train, test = data.where(F.col("acq_year") < year), data.where(F.col("acq_year") == year)
        direct = fit_standardizer(train, FEATURES)
        assert np.allclose(scaler.centre, direct.centre) and np.allclose(scaler.scale, direct.scale) and scaler.constant == direct.constant
        model = fit_linear(direct.transform(train, keep=("frp",)), FEATURES, "frp")
        metrics = regression_metrics(model.predict(direct.transform(test, keep=("frp",))), "frp").first()
        assert rmse == pytest.approx(metrics["rmse"], rel=1e-8) and r2 == pytest.approx(metrics["r2"], rel=1e-8)


def test_later_years_change_no_earlier_result(spark):
    rows = yearly_rows([2015, 2016, 2017, 2018])
    less, more = (linear_backtest(table(spark, rows[:n]).coalesce(1), FEATURES, "frp", "acq_year") for n in (120, 160))
    assert all(more[year][3:] == pytest.approx(less[year][3:], rel=1e-8) for year in less) and len(more) == len(less) + 1
    assert linear_backtest(table(spark, rows[:40]), FEATURES, "frp", "acq_year") == {}
    assert linear_backtest(table(spark, []), FEATURES, "frp", "acq_year") == {}


def test_equal_targets_have_no_r2(spark):
    rows = [(*r[:-1], 5.0) if r[1] == 2016 else r for r in yearly_rows([2015, 2016])]
    assert linear_backtest(table(spark, rows), FEATURES, "frp", "acq_year")[2016][4] is None


def test_forest_choice_deals_folds_by_hash(spark, monkeypatch):
    seen = []

    def errors(train, test, features, scaler, depth, subset):
        seen.append((depth, subset, sorted(r[0] for r in train.select("obs_id").collect()), sorted(r[0] for r in test.select("obs_id").collect())))
        return None, {"rmse": {20: 2.0, 30: 1.0}[depth]}

    monkeypatch.setattr(validation, "forest_errors", errors)
    rows = yearly_rows([2015])
    tried = validation.choose_forest(table(spark, rows), FEATURES)
    assert tried == [(30, "third", 1.0), (30, "all", 1.0), (20, "third", 2.0), (20, "all", 2.0)]
    order = [r[0] for r in table(spark, rows).withColumn("h", F.md5(F.concat(F.lit("42:"), F.col("obs_id").cast("string")))).orderBy(F.substring("h", 1, 8), "obs_id").collect()]
    for depth, subset, train, test in seen:
        fold = next(k for k in range(3) if order[k] in test)
        assert test == sorted(order[fold::3]) and train == sorted(set(order) - set(test))
    assert len(seen) == 12
    assert [t[2] for t in validation.choose_forest(table(spark, rows[:1]), FEATURES)] == [None] * 4


def test_one_forest_is_chosen_and_scored(spark, monkeypatch):
    monkeypatch.setattr(validation, "_model_rows", lambda *_: (table(spark, yearly_rows([2015, 2016])), FEATURES))
    rows = validation.tune_forest(spark, "").collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 4 and len(chosen) == 1 and chosen[0]["cv_rmse"] == min(r["cv_rmse"] for r in rows)
    assert chosen[0]["test_rmse"] > 0 and all(r["test_rmse"] is None for r in rows if not r["chosen"])
    backtest = validation.yearly_backtest(spark, "").collect()
    assert [(r["acq_year"], r["train_rows"], r["test_rows"]) for r in backtest] == [(2016, 40, 40)]
    assert backtest[0]["rf_rmse"] > 0


def test_independent_fits_overlap_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)  # passes only while two are at work

    def fitted(k, rows):
        both.wait()
        return k, spark.range(rows).count()

    assert side_by_side(spark, fitted, [(k, 10 * k) for k in range(4)], at_once=2) == [(k, 10 * k) for k in range(4)]
