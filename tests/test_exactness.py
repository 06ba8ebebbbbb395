"""Values at the edge of a rule: line ends, zeros, exact distances, precision."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyroframe.functions.columns import list_mean, parse_iso_date
from pyroframe.operators.dbscan import dbscan
from pyroframe.operators.duplicates import flag_duplicates
from pyroframe.operators.pairgrid import pair_grid
from pyroframe.operators.regression import assemble, fit_boosted, fit_linear
from pyroframe.plans import jobs
from pyroframe.sources.files import scan_csv_export, scan_csv_typed, sink_csv

LINES = "file_name string, line_no int, received_at timestamp, line string"
SCHEMA = T.StructType().add("obs_id", T.LongType()).add("area", T.DoubleType())


def delivered(spark, rows):
    return spark.createDataFrame([(f, n, None, line) for f, n, line in rows], LINES)


def test_a_token_ends_where_its_text_ends(spark):
    rows = spark.createDataFrame([("1,2",), ("1\n",), ("1,3\n",)], "frp string")
    assert [r[0] for r in rows.select(list_mean("frp")).collect()] == [1.5, None, None]
    dates = spark.createDataFrame([("2020-01-02",), ("2020-01-02\n",)], "d string")
    assert [r[0] is None for r in dates.select(parse_iso_date("d")).collect()] == [False, True]


def test_both_zeros_are_equal_content(spark):
    rows = spark.createDataFrame([(1, 0.0, "a"), (2, -0.0, "a"), (3, None, "a")], "k int, x double, t string")
    assert {r["k"]: r["is_repeat"] for r in flag_duplicates(rows, "k").collect()} == {1: False, 2: True, 3: False}


def test_neighbours_are_at_most_eps_apart(spark):
    line = [(k, 0.8 * k, 0.0) for k in range(2)]
    near = [(k + 10, 5 + 0.79 * k, 0.0) for k in range(2)]
    found = {r["id"]: r["cluster"] for r in dbscan(spark.createDataFrame([*line, *near], "id int, pca_0 double, pca_1 double"), "id", min_samples=2).collect()}
    assert (found[0] == found[1] == -1) == (0.8**2 > 0.64) and found[10] == found[11] != -1


def test_null_token_survives_an_export(spark, tmp_path):
    rows = spark.createDataFrame([(1, r"\N"), (2, None), (3, r"\\N"), (4, ""), (5, 'a "b"\nc'), (6, r"\Nx")], "k int, t string")
    sink_csv(rows, f"{tmp_path}/csv")
    assert sorted(scan_csv_export(spark, f"{tmp_path}/csv", rows.schema).collect()) == sorted(rows.collect())


def test_files_of_a_folder_bind_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,one\n")
    (tmp_path / "b.csv").write_text("y,x,z\ntwo,2,0.5\n")
    found = scan_csv_typed(spark, str(tmp_path), {"x": "int64", "z": "float64"})
    assert sorted((r["x"], r["y"], r["z"]) for r in found.collect()) == [(1, "one", None), (2, "two", 0.5)]


def test_least_squares_keeps_near_collinear_columns(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=500)
    noise = rng.normal(size=500)
    rows = [(float(a), float(a + 1e-6 * e), float(3 * a + 2 * e + 1)) for a, e in zip(x, noise)]
    table = spark.createDataFrame(rows, "a double, b double, y double").repartition(4)
    scored = fit_linear(table, ["a", "b"], "y").predict(table)
    assert scored.agg(F.avg(F.pow(F.col("y") - F.col("prediction"), 2))).first()[0] < 1e-9


def test_every_boosted_tree_carries_the_learning_rate(spark):
    rows = assemble(spark.range(100).selectExpr("double(id) x", "double(id >= 50) * 10 y"), ["x"], keep=("y",))
    for rounds in (1, 3):
        scored = fit_boosted(rows, ["x"], "y", rounds=rounds, max_depth=2, subsample=1.0, step=0.3).transform(rows)
        high = scored.where("y = 10").agg(F.avg("prediction")).first()[0]
        assert abs(high - (10 - 5 * 0.7**rounds)) < 1e-6


def test_pair_grid_counts_every_row(spark):
    rng = np.random.default_rng(2)
    x, k = rng.integers(0, 9, (300, 3)).astype(float), rng.integers(0, 3, 300)
    x[:20, 1] = np.nan
    rows = [(*(None if np.isnan(v) else float(v) for v in r), int(c)) for r, c in zip(x, k)]
    grid = pair_grid(spark.createDataFrame([*rows, (1.0, 1.0, 1.0, None)], "a double, b double, c double, k int").repartition(3), ["a", "b", "c"], "k", bins=4)
    expected = {}
    for i, j in ((0, 1), (0, 2), (1, 2)):
        for r, c in zip(x, k):
            if not np.isnan(r[[i, j]]).any():
                cell = ("abc"[i], "abc"[j], min(3, int(r[i] // 2)), min(3, int(r[j] // 2)), int(c))
                expected[cell] = expected.get(cell, 0) + 1
    assert {tuple(r)[:5]: r["count"] for r in grid.collect()} == expected


def test_merge_follows_the_current_table(spark, sf0001, tmp_path):
    for name in ("fire_obs", "fire_obs_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = jobs.merge_deliveries(spark, str(tmp_path)).count()
    spark.read.parquet(f"{sf0001}/fire_obs.parquet").limit(100).write.mode("overwrite").parquet(f"{tmp_path}/fire_obs.parquet")
    gone = spark.read.parquet(f"{sf0001}/fire_obs.parquet").count() - 100
    assert jobs.merge_deliveries(spark, str(tmp_path)).count() == before - gone
