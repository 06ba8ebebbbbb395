"""Clustering, projection and regression operators against brute force or NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pyroframe.operators import regression as R
from pyroframe.operators import dbscan as density
from pyroframe.operators.dbscan import dbscan, touching_groups
from pyroframe.operators.scaling import fit_standardizer, fit_unit_variance


def brute_dbscan(points, eps, min_samples):
    """Reference labelling by definition: pairwise distances, flood fill over cores."""
    keys = [k for k, _, _ in points]
    xy = np.array([[x, y] for _, x, y in points])
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    nbr = d2 <= eps * eps
    core = nbr.sum(1) >= min_samples
    label = [None] * len(points)
    for i in sorted(range(len(points)), key=lambda i: keys[i]):
        if not core[i] or label[i] is not None:
            continue
        stack, comp = [i], []
        label[i] = -2
        while stack:
            j = stack.pop()
            comp.append(j)
            for t in np.nonzero(nbr[j] & core)[0]:
                if label[t] is None:
                    label[t] = -2
                    stack.append(t)
        smallest = min(keys[j] for j in comp)
        for j in comp:
            label[j] = smallest
    out = {}
    for i in range(len(points)):
        if core[i]:
            out[keys[i]] = label[i]
        else:
            adj = [label[t] for t in np.nonzero(nbr[i] & core)[0]]
            out[keys[i]] = min(adj) if adj else -1
    return out


@pytest.mark.parametrize("compared", [1, 1_000])
def test_groups_touch_if_any_two_points_are_close(spark, monkeypatch, compared):
    monkeypatch.setattr(density, "COMPARED", compared)
    draw = random.Random(7)
    groups = {k: [(draw.random() + 1.5 * (k % 4), draw.choice([0.25, draw.random()]) + 1.5 * (k // 4)) for _ in range(40)] for k in range(8)}
    groups[8], groups[9] = [(20.0, 0.0), (19.5, -0.5)], [(20.0, 0.75), (23.0, 0.0)]  # exactly at the distance
    pairs = [(a, b) for a in groups for b in groups if a < b]
    eps2 = 0.5625
    close = {(a, b) for a, b in pairs if any((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= eps2 for p in groups[a] for q in groups[b])}
    points = spark.createDataFrame([(k, *p) for k, group in groups.items() for p in group], "node bigint, x double, y double")
    found = touching_groups(points, spark.createDataFrame(pairs, "u bigint, v bigint"), eps2).collect()
    assert {tuple(r) for r in found} == close and len(found) == len(close) and (8, 9) in close and len(close) < len(pairs)


def test_dbscan_small_case(spark):
    pts = [(1, 0.0, 0.0), (2, 0.5, 0.5), (3, 1.0, 1.0), (4, 1.5, 1.5), (5, 9.0, 9.0)]
    df = spark.createDataFrame(pts, "k bigint, x double, y double")
    got = {r["k"]: r["cluster"] for r in dbscan(df, "k", ("x", "y"), eps=0.8, min_samples=3).collect()}
    assert got == {1: 2, 2: 2, 3: 2, 4: 2, 5: -1}


@pytest.mark.parametrize("seed", [0, 1])
def test_dbscan_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-10, 10, size=(6, 2))
    pts = []
    k = 100
    for c in centres:
        for p in rng.normal(c, rng.uniform(0.2, 1.5), size=(60, 2)):
            pts.append((k, float(round(p[0], 2)), float(round(p[1], 2))))
            k += 1
    for p in rng.uniform(-15, 15, size=(80, 2)):
        pts.append((k, float(round(p[0], 2)), float(round(p[1], 2))))
        k += 1
    # A very dense spot and exact repeats.
    pts += [(k + i, 4.2, -1.3) for i in range(40)]
    pts += [(k + 100 + i, pts[i][1], pts[i][2]) for i in range(10)]
    df = spark.createDataFrame(pts, "k bigint, x double, y double").repartition(3)
    got = {r["k"]: r["cluster"] for r in dbscan(df, "k", ("x", "y"), eps=0.8, min_samples=5).collect()}
    assert got == brute_dbscan(pts, 0.8, 5)


def test_linear_matches_lstsq_with_collinear_columns(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    x = np.column_stack([x, x[:, 0]])  # an exact copy of the first column
    y = 1.5 + x[:, 0] * 2 - x[:, 1] + 0.5 * x[:, 2] + rng.normal(size=300) * 0.01
    rows = [(i,) + tuple(map(float, r)) + (float(t),) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "i int, a double, b double, c double, d double, y double").repartition(4)
    model = R.fit_linear(df, ["a", "b", "c", "d"], "y")
    design = np.column_stack([np.ones(300), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    pred = [r["prediction"] for r in model.predict(df, keep=["i"]).orderBy("i").collect()]
    assert np.allclose(pred, design @ beta, atol=1e-8)
    assert model.coefficients[0] == pytest.approx(model.coefficients[3])


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 3.0), (5.0, 7.0)], "y double, prediction double")
    m = R.regression_metrics(df, "y").first()
    assert m["mse"] == 1.5 and m["mae"] == 1.0 and m["mape"] == pytest.approx(41.25)
    assert m["rmse"] == pytest.approx(1.224745, abs=1e-6) and m["r2"] == pytest.approx(0.4)
    zero = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0)], "y double, prediction double").first()
    assert zero is not None
    assert R.regression_metrics(spark.createDataFrame([(0.0, 1.0), (2.0, 1.0)], "y double, prediction double"),
                                "y").first()["zero_labels"] == 1


def test_depth_limit():
    with pytest.raises(ValueError):
        R.check_depth(60)


def test_scalers(spark):
    df = spark.createDataFrame([(11.0, 5.0), (12.0, 5.0), (13.0, 5.0)], "a double, c double")
    z = [r["a"] for r in fit_standardizer(df, ["a", "c"]).transform(df).collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["c"] for r in fit_standardizer(df, ["a", "c"]).transform(df).collect()] == [0.0, 0.0, 0.0]
    u = [r["a"] for r in fit_unit_variance(df, ["a"]).transform(df).collect()]
    assert u == pytest.approx([11.0, 12.0, 13.0])


def test_connected_components_on_chains_and_forks(spark):
    from pyroframe.operators.dbscan import connected_components
    # A long chain, a star whose leaves link two hubs, and an isolated pair.
    edges = [(i, i + 1) for i in range(100, 160)]
    edges += [(5, 50), (7, 50), (9, 50), (5, 60), (7, 61), (61, 9)]
    edges += [(1000, 1001)]
    df = spark.createDataFrame(edges, "u bigint, v bigint").repartition(3)
    labels = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert all(labels[i] == 100 for i in range(100, 161))
    assert all(labels[n] == 5 for n in (5, 7, 9, 50, 60, 61))
    assert labels[1000] == labels[1001] == 1000


def test_kmeans_job_gives_a_stable_partition(spark, sf001):
    from pyroframe.plans import jobs
    scaled, cols = jobs._kmeans_inputs(spark, sf001)
    labels = {r["obs_id"]: r["cluster"] for r in jobs.kmeans_clusters(spark, sf001).collect()}
    rows = scaled.collect()
    x = np.array([[r[c] for c in cols] for r in rows])
    lab = np.array([labels[r["obs_id"]] for r in rows])
    assert set(lab) == {0, 1, 2}
    means = np.array([x[lab == c].mean(0) for c in range(3)])
    assert means[0, 0] <= means[1, 0] <= means[2, 0]
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9).all()


def test_pca_sweep_matches_numpy_on_cleaned_rows(spark, sf001):
    from pyroframe.plans import jobs
    data = jobs.processed_exact(spark, sf001).data
    feats = [c for c in data.columns if c not in ("obs_id", "Polygon_ID", "frp")]
    rows = data.select("obs_id", *feats).orderBy("obs_id").collect()
    x = np.array([[float(r[c]) for c in feats] for r in rows])
    w, v = np.linalg.eigh(np.cov(x.T))
    v = v[:, ::-1][:, :2]
    v = v * np.where(v[np.argmax(np.abs(v), axis=0), [0, 1]] < 0, -1, 1)
    want = x @ v
    got = np.array([[r["pca_0"], r["pca_1"]] for r in jobs.pca_sweep(spark, sf001).orderBy("obs_id").collect()])
    scale = np.abs(want).max(axis=0)
    assert np.allclose(got / scale, want / scale, atol=1e-7)


def test_linear_predictions_match_lstsq_on_cleaned_rows(spark, sf001):
    from pyroframe.plans import jobs
    prep = jobs._prepared(spark, sf001)
    train = prep.train.orderBy("obs_id").collect()
    test = prep.test.orderBy("obs_id").collect()
    xt = np.array([[1.0] + [r[c] for c in prep.features] for r in train])
    beta, *_ = np.linalg.lstsq(xt, np.array([r["frp"] for r in train]), rcond=None)
    want = np.array([[1.0] + [r[c] for c in prep.features] for r in test]) @ beta
    got = [r["prediction"] for r in jobs.linear_predictions(spark, sf001).orderBy("obs_id").collect()]
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6)


def test_tree_metrics_obey_their_laws(spark, sf001):
    from pyroframe.plans import jobs
    m = jobs.decision_tree_eval(spark, sf001).first()
    prep = jobs._prepared(spark, sf001)
    y = np.array([r["frp"] for r in prep.test.collect()])
    assert m["test_rows"] == len(y) and m["train_rows"] == prep.train_rows
    assert m["mae"] <= m["rmse"] + 1e-12
    assert m["rmse"] == pytest.approx(np.sqrt(m["mse"]))
    assert m["r2"] == pytest.approx(1 - m["mse"] / y.var())


def test_hash_split_forest_metrics_obey_their_laws(spark, sf001):
    from pyroframe.functions.columns import key_hash
    from pyspark.sql import functions as F
    from pyroframe.plans import jobs
    m = jobs.forest_hash_split_eval(spark, sf001).first()
    data = jobs.processed_exact(spark, sf001).data
    test = data.where(key_hash(F.col("obs_id")) < 0.1).select(F.col("frp").cast("double")).collect()
    y = np.array([r[0] for r in test])
    assert m["test_rows"] == len(y) and m["train_rows"] + m["test_rows"] == data.count()
    assert m["rmse"] == pytest.approx(np.sqrt(m["mse"]))
    assert m["r2"] == pytest.approx(1 - m["mse"] / y.var())
