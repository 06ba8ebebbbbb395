"""Fires in space and time against brute force, on made-up observations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pyroframe.operators.filling import column_medians, filled, missing_cells
from pyroframe.operators.nearest import in_cells, nearest_other
from pyroframe.plans import fires, jobs, validation
from pyroframe.session import output_path

DAY0 = dt.date(2020, 2, 25)


def angle(a, b):
    (x, y), (u, v) = ([math.radians(n) for n in p] for p in (a, b))
    return 2 * math.asin(min(1, math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2)))


def test_nearest_other_equals_all_pairs(spark):
    draw = random.Random(8)
    spots = [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(25)] + [(draw.gauss(179.9, 0.2), draw.gauss(10, 0.1)) for _ in range(25)] + [(-179.95, 10.0), (0.0, 90.0)]
    points = [(k, draw.randrange(4), draw.randrange(12), *draw.choice(spots)) for k in range(300)] + [(900, 9, 1, 0.0, 0.0), (901, 9, 1, 5.0, 5.0)]
    found = {r["id"]: (r["other_id"], r["angle"]) for r in nearest_other(spark.createDataFrame(points, "id bigint, group int, owner int, longitude double, latitude double")).collect()}
    expected = {}
    for i, group, owner, *at in points:
        others = [(round(angle(at, p[3:]), 9), p[2], p[0]) for p in points if p[1] == group and p[2] != owner]
        if others:
            expected[i] = min(others)
    assert {i: o for i, (o, _) in found.items()} == {i: best[2] for i, best in expected.items()}
    assert all(found[i][1] == pytest.approx(best[0], abs=1e-8) for i, best in expected.items())


def test_points_are_never_sent_whole_to_every_executor(spark):
    found = nearest_other(spark.range(400).selectExpr("id", "id % 3 AS group", "id % 7 AS owner", "id / 9D AS longitude", "id / 11D AS latitude"))
    assert len(found.collect()) == 400
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_points_look_into_few_cells(spark):
    draw = random.Random(10)
    points = spark.createDataFrame([(k, draw.uniform(-180, 180), math.degrees(math.asin(draw.uniform(-1, 1)))) for k in range(2000)], "id int, longitude double, latitude double")
    held = in_cells(points, 0.25)
    assert held.count() == 2000
    asking = in_cells(points, 0.25, 0.25 / 4)
    assert 2000 <= asking.count() < 4 * 2000
    assert asking.groupBy("id").count().where("count > 8").isEmpty()
    assert held.join(asking, held.columns, "left_anti").isEmpty()


def test_nearest_other_of_odd_points(spark):
    nan = math.nan
    points = [(1, 1, 1, 0.0, 0.0), (2, 1, 2, 1.0, 0.0), (3, 1, 3, nan, 0.0),  # no number: as far as can be from all
              (4, 2, 1, nan, 0.0), (5, 2, 2, 170.0, 0.0), (6, 2, 3, 0.0, nan),
              (7, None, 1, 0.0, 0.0), (8, None, 2, 0.0, 0.0), (9, 1, None, 0.0, 0.0), (10, 1, 1, None, 0.0),
              (11, 3, 1, 0.0, 0.0), (11, 3, 1, 0.0, 0.0), (11, 3, 1, 40.0, 0.0), (12, 3, 2, 42.0, 0.0), (None, 3, 4, 0.0, 80.0)]
    found = nearest_other(spark.createDataFrame(points, "id int, group int, owner int, longitude double, latitude double")).collect()
    assert sorted((r["id"], r["other_id"], round(math.degrees(r["angle"]))) for r in found) == [
        (1, 2, 1), (2, 1, 1), (3, 1, 180), (4, 5, 180), (5, 4, 180), (6, 4, 180), (11, 12, 2), (11, 12, 2), (11, 12, 2), (12, 11, 2)]


def test_centres_of_outlines(spark):
    shapes = {"POLYGON ((0 0, 4 1, 2 6))": (2, 3), "  polygon((1 1,3 1,\n3 2 ), (1 1, 2 2, 1 2))": (2, 1.5), "POLYGON EMPTY": None, "POINT (1 1)": None, "POLYGON ((1, 2 3))": None, None: None, "": None}
    rows = fires.with_centre(spark.createDataFrame([(s,) for s in shapes], "s string"), "s").collect()
    assert {r["s"]: r["longitude"] if r["longitude"] is None else (r["longitude"], r["latitude"]) for r in rows} == shapes


def test_fires_are_all_that_touches(spark):
    draw = random.Random(9)
    rows = [(draw.randrange(30), draw.randrange(30) if draw.random() < 0.3 else None, DAY0 + dt.timedelta(draw.randrange(12))) for _ in range(150)]
    rows += [(99, None, DAY0 + dt.timedelta(k)) for k in range(40)]  # burns on without a break
    nodes = {(d, p) for p, n, d in rows for p in (p, n) if p is not None}
    names = {node: node for node in nodes}
    links = [((d, p), (d + dt.timedelta(1), p)) for d, p in nodes if (d + dt.timedelta(1), p) in nodes] + [((d, p), (d, n)) for p, n, d in rows if n is not None]
    for _ in nodes:
        for a, b in links:
            names[a] = names[b] = min(names[a], names[b])
    found = fires.joined_fires(spark.createDataFrame(rows, "polygon bigint, neighbour bigint, day date")).collect()
    assert {(r["day"], r["polygon"]): tuple(r["fire"]) for r in found} == names and len(found) == len(nodes)


def test_fire_events_count_every_observation(spark, sf001):
    events = fires.fire_events(spark, sf001).collect()
    rows = spark.read.parquet(output_path(spark, "datasets", "observation_fires"))
    assert sum(r["observations"] for r in events) == rows.count() == rows.select("obs_id").distinct().count() > 2000
    assert all(r["first_day"] <= r["last_day"] and r["polygons"] >= 1 for r in events)
    assert len({(r["first_day"], r["first_polygon"]) for r in events}) == len(events)


def test_every_observation_has_its_neighbour(spark, sf001):
    raw = jobs.observations(spark, sf001)
    found = {r["obs_id"]: r for r in fires.neighbour_features(spark, sf001).collect()}
    assert len(found) == raw.count()
    assert set(spark.read.parquet(output_path(spark, "datasets", "observations_with_neighbours")).columns) >= set(raw.columns)
    days = defaultdict(list)
    for r in fires.with_centre(raw.select("obs_id", "Polygon_ID", "frp", "acq_date", "Shape").where("acq_date RLIKE '^2016-0[1-6]-[0-9]{2}$' AND try_to_date(acq_date) IS NOT NULL AND Polygon_ID IS NOT NULL"), "Shape").collect():
        days[r["acq_date"]].append(r)
    for rows in days.values():
        for r in rows:
            others = [(angle((r["longitude"], r["latitude"]), (o["longitude"], o["latitude"])), o["Polygon_ID"], o["obs_id"], o["frp"]) for o in rows if o["Polygon_ID"] != r["Polygon_ID"]]
            best = min(others, default=(None,) * 4)
            got = found[r["obs_id"]]
            assert (got["Neighbour"], got["neighbour_obs_id"], got["Neighbour_frp"]) == best[1:]
            assert got["distance_km"] == (pytest.approx(best[0] * 6371) if others else None)


def test_next_day_is_the_next_with_kept_rows(spark):
    def row(polygon, day, frp):
        return (polygon, day and day.year, day and day.month, day and day.day, frp)

    kind = "Polygon_ID bigint, acq_year int, acq_month int, acq_day int, frp float"
    days = [DAY0 + dt.timedelta(k) for k in (0, 3, 10)]
    kept = [row(1, days[0], 5.0), row(1, days[0], 7.0), row(1, days[1], 1.0), row(1, days[1], 2.0), row(1, days[2], 4.0), row(2, days[1], 9.0), row(None, days[2], 3.0), row(1, None, 8.0)]
    found = fires.with_next_day(spark.createDataFrame(kept, kind), spark.createDataFrame([*kept[:6], kept[7]], kind)).collect()
    assert sorted((r["frp"], r["next_day"], r["days"], r["next_frp"]) for r in found) == [
        (1.0, days[2], 7, 4.0), (2.0, days[2], 7, 4.0), (5.0, days[1], 3, 1.5), (7.0, days[1], 3, 1.5)]


def test_forecast_and_filling_are_scored(spark, sf001):
    forecast = fires.next_burn_forecast(spark, sf001).first()
    assert forecast["train_rows"] > forecast["test_rows"] > 0 and min(forecast[2:]) > 0
    complete, gaps = validation.gap_filling_eval(spark, sf001).collect()
    alone = jobs.linear_regression_eval(spark, sf001).first()
    assert [complete[c] for c in ("train_rows", "test_rows", "rmse", "mae", "r2")] == pytest.approx([alone[c] for c in ("train_rows", "test_rows", "rmse", "mae", "r2")])
    assert gaps["train_rows"] > complete["train_rows"] and gaps["filled_cells"] > 0 and gaps["test_rows"] == complete["test_rows"]
    assert spark.read.parquet(output_path(spark, "datasets", "filled_training")).where(F.col("ndvi_mean").isNull()).count() == 0


def test_gaps_are_filled_with_medians(spark):
    rows = spark.createDataFrame([(1, 1.0, None), (2, float("nan"), None), (None, 4.0, None), (7, 2.0, None)], "a int, b double, c double")
    medians = column_medians(rows, ["a", "b", "c"])
    assert medians == {"a": 2.0, "b": 2.0, "c": 0.0} and missing_cells(rows, ["a", "b", "c"]) == 6
    assert [tuple(r) for r in filled(rows, medians).collect()] == [(1, 1, 0), (2, 2, 0), (2, 4, 0), (7, 2, 0)]
