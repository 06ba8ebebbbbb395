"""Quantiles, profiles, correlation, histograms and sampling against NumPy or hand results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyroframe.operators.clean import iqr_fences, remove_outliers_iqr
from pyroframe.operators.duplicates import flag_duplicates
from pyroframe.operators.quantiles import approx_quantiles, exact_quantiles, smallest_keys_cutoff
from pyroframe.operators.sampling import class_by_mean, sample_exact, split_exact


def numpy_quantile(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


def test_exact_quartiles_small(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == [2.75, 4.5, 6.25]
    f = iqr_fences(df, "x", relative_error=None)
    assert f.bounds() == (-2.5, 11.5)
    kept = remove_outliers_iqr(df, ["x"], relative_error=None).collect()
    assert sorted(r[0] for r in kept) == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_quantiles_match_numpy_with_skew(spark, partitions):
    rng = random.Random(3)
    # A hot value holding a third of the rows, a long tail, NaN and NULL.
    values = [5.0] * 3000 + [rng.gauss(0, 100) for _ in range(6000)] + [1e300, -1e300]
    rows = [(v,) for v in values] + [(float("nan"),), (None,)]
    df = spark.createDataFrame(rows, "x double").repartition(partitions)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["x"], probs, bins=64)["x"]
    want = [numpy_quantile(values, p) for p in probs]
    for g, w in zip(got, want):
        assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-9)


def test_exact_quantiles_many_columns(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(500, 4)).round(2)
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double, d double")
    got = exact_quantiles(df, ["a", "b", "c", "d"], [0.25, 0.75], bins=64)
    for i, c in enumerate("abcd"):
        assert got[c] == pytest.approx([numpy_quantile(data[:, i], 0.25), numpy_quantile(data[:, i], 0.75)])


def test_approx_quantiles_rank_bound(spark):
    values = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    q1, q3 = approx_quantiles(df, ["x"], [0.25, 0.75], 0.05)["x"]
    assert abs(q1 - 2500) <= 500 and abs(q3 - 7500) <= 500


def test_class_by_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "k int, x double")
    assert [r["class"] for r in class_by_mean(df, "x").orderBy("k").collect()] == [1, 2, 2, 2]


def test_duplicates(spark):
    rows = [(1, 1, "x"), (2, 1, "x"), (3, None, "y"), (4, None, "y"), (5, 1, "z")]
    df = spark.createDataFrame(rows, "key int, a int, b string")
    got = [r["is_repeat"] for r in flag_duplicates(df, "key").orderBy("key").collect()]
    assert got == [False, True, False, True, False]
    nan = spark.createDataFrame([(1, float("nan")), (2, float("nan")), (3, 1.0)], "key int, a double")
    assert [r["is_repeat"] for r in flag_duplicates(nan, "key").orderBy("key").collect()] == [False, True, False]


def test_sample_sizes_and_partition_independence(spark):
    for n, k_floor, k_even in [(150, 1, 2), (250, 2, 2)]:
        df = spark.range(n).withColumnRenamed("id", "key")
        assert sample_exact(df, "key", 0.01).count() == k_floor
        assert sample_exact(df, "key", 0.01, rounding="half_even").count() == k_even
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = {r[0] for r in sample_exact(df.repartition(1), "key", 0.01).collect()}
    b = {r[0] for r in sample_exact(df.repartition(7), "key", 0.01).collect()}
    assert a == b and len(a) == 50


def test_split_exact(spark):
    df = spark.range(2420).withColumnRenamed("id", "key").repartition(3)
    split = split_exact(df, "key", 0.1)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": 242, "train": 2178}


def test_smallest_keys_with_hash_ties(spark):
    rows = [(h, k) for k in range(100) for h in [k % 3]]
    df = spark.createDataFrame(rows, "h bigint, k bigint")
    h, k = smallest_keys_cutoff(df, "h", "k", 40)
    kept = df.where((F.col("h") < h) | ((F.col("h") == h) & (F.col("k") <= k))).count()
    assert kept == 40


def test_rank_selection_with_infinities(spark):
    from pyroframe.operators.quantiles import select_ranks
    values = [float("-inf")] * 3 + [float(v) for v in range(100)] + [float("inf")] * 2
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    ranks = [0, 2, 3, 50, 102, 103, 104]
    got = select_ranks(df, ["x"], {"x": ranks}, bins=64)["x"]
    assert [got[k] for k in ranks] == [sorted(values)[k] for k in ranks]
