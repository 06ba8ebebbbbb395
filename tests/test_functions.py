"""Column functions on small hand-checked inputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pyroframe.functions.columns import calendar_columns, key_hash, list_cell_problem, list_mean, parse_iso_date_sql


def test_list_mean_values(spark):
    df = spark.createDataFrame([("1,2,6",), (" 1 , 2",), ("1e2",), ("0.1,0.2",), (None,)], "s string")
    got = [r[0] for r in df.select(list_mean("s")).collect()]
    assert got[:3] == [3.0, 1.5, 100.0]
    assert abs(got[3] - 0.15000000596046448) < 1e-12
    assert got[4] is None


def test_list_mean_unreadable_cells(spark):
    df = spark.createDataFrame([("",), ("1,,2",), ("1,",), ("NA",), ("  ",), ("1;2",), ("-.5, +2.",)], "s string")
    got = [r[0] for r in df.select(list_mean("s")).collect()]
    assert got[:6] == [None] * 6
    assert got[6] == 0.75


def test_list_cell_problem(spark):
    df = spark.createDataFrame([("",), ("1,,2",), ("NA",), (" 1 , 2 ",), (None,), ("   ",)], "s string")
    got = [r[0] for r in df.select(list_cell_problem("s")).collect()]
    assert got == ["empty_cell", "empty_token", "bad_token", None, None, "empty_cell"]


def test_calendar_parts_and_seasons(spark):
    days = ["2016-02-29", "2016-03-01", "2016-06-01", "2016-11-30", "2016-12-01", "2017-01-01",
            "2015-02-30", None, "2016/03/01", "01-03-2016", "2016-03-01T00:00:00", ""]
    df = spark.createDataFrame([(d,) for d in days], "acq_date string")
    cols = calendar_columns(parse_iso_date_sql("acq_date"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [r["acq_day_of_the_week"] for r in rows[:6]] == [2, 3, 4, 4, 5, 1]
    flags = [(r["acq_winter"], r["acq_spring"], r["acq_summer"], r["acq_fall"]) for r in rows]
    assert flags[:6] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 0, 0, 0), (1, 0, 0, 0)]
    for r in rows[6:]:
        assert r["acq_year"] is None and r["acq_day"] is None
        assert (r["acq_winter"], r["acq_spring"], r["acq_summer"], r["acq_fall"]) == (0, 0, 0, 0)
    assert all(r["acq_day"] == r["acq_day_of_the_month"] for r in rows)


def test_key_hash_matches_definition(spark):
    keys = [0, 1, 42, 10000009246, 9000000000000000000]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r[0] for r in df.select(key_hash(F.col("k"))).collect()]
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32 for k in keys]
    assert got == want
