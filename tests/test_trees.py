"""Trees that several tasks grow together against trees that one task grows, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyroframe.operators.regression import assemble, fit_boosted, fit_forest, fit_tree, regression_metrics

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(5)
    x = draw.integers(0, 20, (600, 3)).astype(float)
    table = [(k, *map(float, r), float(r[0] * 3 + (r[1] > 9) * r[2] + e)) for k, (r, e) in enumerate(zip(x, draw.normal(size=600)))]
    return assemble(spark.createDataFrame(table, "id int, a double, b double, c double, y double"), COLS, keep=("id", "y")).persist()


def predictions(model, rows):
    return [r["prediction"] for r in model.transform(rows).orderBy("id").collect()]


def test_deep_tree_separates_all_different_rows(rows):
    means = {tuple(r[:3]): r[3] for r in rows.groupBy(*COLS).agg(F.avg("y")).collect()}
    known = [means[tuple(r)] for r in rows.orderBy("id").select(*COLS).collect()]
    assert predictions(fit_tree(rows, COLS, "y"), rows) == pytest.approx(known)
