"""Reading real files, comparing distributions and scoring with a saved model. Lines and
records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pyroframe.operators.drift import distribution_drift
from pyroframe.operators.ranges import with_position
from pyroframe.operators.regression import ScaledLinearModel, fit_scaled_linear
from pyroframe.plans import delivered, jobs
from pyroframe.session import fresh_dir
from pyroframe.sources.delimited import build_original, inferred_types, write_text_files
from pyroframe.sources.files import sink_report
from pyroframe.streaming.deliveries import LINES_SCHEMA

FILES = {
    "in/a.tsv": ["id\tbig\tshare\tday\tnote\tempty\tmixed", "1\t3000000000\t1\t2020-02-29\tx\t\t1", "+007\t-5\tNaN\t2021-01-01\t 1\t\t2020-01-01", "", "1\t2", "id\tbig\tshare\tday\tnote\tempty\tmixed"],
    "in/b c.tsv": ["day\tid\tonly here\r", "2019-12-31\t-2147483648\t\"5\"\r", "\r", "\t12\t\r"],
    "in/heads.tsv": ["id\tnever filled"],
}
TYPES = {"id": ("int", 4), "big": ("bigint", 2), "share": ("double", 2), "day": ("date", 3), "note": ("string", 2), "empty": ("string", 0),
         "mixed": ("string", 2), "only here": ("string", 1), "never filled": ("string", 0)}


def lines_of(spark, files):
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(name, k + 1, at, line) for name, lines in files.items() for k, line in enumerate(lines)], LINES_SCHEMA)


def test_original_from_real_files(spark):
    folder, out = fresh_dir(spark, "files"), fresh_dir(spark, "original")
    write_text_files(lines_of(spark, FILES), folder)
    assert {r[0]: (r[1], r[2]) for r in build_original(spark, folder, out).collect()} == TYPES
    records = spark.read.parquet(out)
    assert {n: t for n, t in records.dtypes if n != "file_name"} == {n: t for n, (t, _) in TYPES.items()}
    rows = sorted(records.collect(), key=lambda r: r["id"])
    assert [(r["id"], r["big"], r["day"], r["only here"]) for r in rows] == [
        (-2147483648, None, dt.date(2019, 12, 31), '"5"'), (1, 3_000_000_000, dt.date(2020, 2, 29), None), (7, -5, dt.date(2021, 1, 1), None), (12, None, None, None)]


def test_order_of_files_and_columns_changes_no_type(spark):
    def turned(line: str) -> str:
        return "\t".join(reversed(line.removesuffix("\r").split("\t")))

    other = {f"z{9 - k}": [turned(line) for line in lines] for k, lines in enumerate(FILES.values())}
    assert {r[0]: (r[1], r[2]) for r in inferred_types(lines_of(spark, other)).collect()} == TYPES


@pytest.mark.parametrize("values, kind", [
    (["2147483647", "-1"], "int"), (["2147483648"], "bigint"), (["9223372036854775808"], "double"), (["1", "1.", ".5", "2e3"], "double"), (["NaN"], "double"),
    (["nan"], "string"), (["2021-02-29"], "string"), (["2020-1-1"], "string"), (["1", "2020-01-01"], "string"), (["0x1"], "string"), (["1 "], "string"), (["-"], "string")])
def test_narrowest_type_that_fits(spark, values, kind):
    found = inferred_types(lines_of(spark, {"f": ["a\tb", *[f"{v}\t" for v in values]]})).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {"a": (kind, len(values)), "b": ("string", 0)}


def test_long_files_keep_their_line_order(spark):
    files = {f"f{k}": [f"name{k}", *[str(n * 37 % 5003) for n in range(5003)]] for k in range(3)}
    folder = write_text_files(lines_of(spark, files).repartition(7), fresh_dir(spark, "files"))
    for k in range(3):
        assert [r[0] for r in spark.read.text(f"{folder}/file_name=f{k}").collect()] == files[f"f{k}"]


def test_report_has_rounded_numbers_in_quotes(spark):
    rows = [(2, 'say "hi"', 0.125, None, 3), (1, None, -0.001, 2.675, 1), (3, "a,b", 1e15, float("inf"), None)]
    path = sink_report(spark.createDataFrame(rows, "at int, name string, x double, y double, n bigint"), fresh_dir(spark, "report"),
                       order_by=["at"], quote_all=True, decimals=2, columns=["name", "x", "y", "n"])
    assert [r[0] for r in spark.read.text(path).collect()] == [
        '"name","x","y","n"', '"","-0.00","2.67","1"', '"say ""hi""","0.12","","3"', '"a,b","1000000000000000.00","inf",""']


def test_summary_files_have_a_line_for_each_column(spark, sf0001):
    found = [tuple(r) for r in jobs.summary_report_files(spark, sf0001).collect()]
    columns = jobs.observations(spark, sf0001).columns
    raw = {number: line for report, number, line in found if report == "original"}
    assert sorted(raw) == list(range(len(columns) + 1)) and raw[0] == ",".join(f'"{c}"' for c in jobs.SUMMARY_FIELDS)
    assert [raw[k + 1].split('","')[0] for k in range(len(columns))] == [f'"{c}' for c in columns]
    assert sum(report == "processed" for report, *_ in found) == 125


def test_drift_equals_all_pairs_of_shares(spark):
    draw = random.Random(2)
    base = [(float(draw.choice([0, 1, 1, 5])), draw.gauss(0, 1), None, draw.choice([None, float("nan"), 2.0])) for _ in range(500)]
    new = [(float(draw.choice([0, 1, 7])), draw.gauss(0.3, 1), 1.0, 2.0) for _ in range(300)]
    kind = "ties double, normal double, absent double, gaps double"
    for a, b in ((base, new), (new, base), (base, []), (base, base)):
        found = {r["column_name"]: r for r in distribution_drift(spark.createDataFrame(a, kind), spark.createDataFrame(b, kind), [c.split()[0] for c in kind.split(", ")]).collect()}
        assert len(found) == 4
        for k, row in enumerate(found[c.split()[0]] for c in kind.split(", ")):
            x, y = (np.array([r[k] for r in rows if r[k] is not None and r[k] == r[k]]) for rows in (a, b))
            gap = max(abs((x <= v).mean() - (y <= v).mean()) for v in [*x, *y]) if len(x) and len(y) else None
            assert row["ks"] == pytest.approx(gap) and row["new_mean"] == (pytest.approx(y.mean()) if len(y) else None)
            assert row["base_missing"] == pytest.approx(1 - len(x) / len(a)) and row["new_missing"] == (pytest.approx(1 - len(y) / len(b)) if b else None)


def test_positions_follow_the_order(spark):
    keys = random.Random(3).sample(range(10**6), 5000)
    rows = with_position(spark.createDataFrame([(k % 50, k) for k in keys], "a int, b int").repartition(5), ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in sorted(rows, key=lambda r: r["position"])] == sorted((k % 50, k) for k in keys)
    assert sorted(r["position"] for r in rows) == list(range(5000))


def test_saved_model_scores_as_fitted(spark):
    draw = np.random.default_rng(1)
    x = np.column_stack([draw.normal(300, 5, 200), draw.normal(0, 1e-3, 200), np.full(200, 7.0)])
    y = x @ [2, 500, 0] + draw.normal(0, 0.1, 200)
    train = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "warm double, `wee bit` double, same double, y double")
    path = fit_scaled_linear(train, ["warm", "wee bit", "same"], "y").save(spark, fresh_dir(spark, "model"))
    new = [(1, 301.0, 0.002, 7.0), (2, 299.0, None, 7.0), (3, float("nan"), None, 8.0), (4, 280.0, 0.0, 99.0)]
    scored = ScaledLinearModel.load(spark, path).predict(spark.createDataFrame(new, "id int, warm double, `wee bit` double, same double"), ["id"]).collect()
    beta = np.linalg.lstsq(np.column_stack([np.ones(200), x[:, :2]]), y, rcond=None)[0]
    expected = {i: (0 if None not in r and r[0] == r[0] else (1 if r[0] == r[0] else 2), beta @ [1, *r[:2]] if None not in r else None) for i, *r in new}
    assert {r[0]: r[1] for r in scored} == {i: m for i, (m, _) in expected.items()}
    assert {r[0]: r[2] for r in scored} == {i: p if p is None else pytest.approx(p) for i, (_, p) in expected.items()}
    nothing = fit_scaled_linear(train.limit(0), ["warm"], "y").save(spark, fresh_dir(spark, "model"))
    assert ScaledLinearModel.load(spark, nothing).predict(train, ["y"]).where("prediction IS NOT NULL").count() == 0


def test_deliveries_are_scored_once_each(spark, sf001):
    scored = delivered.score_deliveries(spark, sf001).collect()
    records = delivered.archived_records(spark, sf001)
    assert len(scored) == len({r["obs_id"] for r in scored}) == records.count() > 0
    assert all((r["prediction"] is None) == (r["missing_features"] > 0) for r in scored)
