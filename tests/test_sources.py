"""Delivery parsing, validation, streaming restarts, metric reports and CSV round trips.

Delivery lines and report texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyroframe.session import fresh_dir, local_path
from pyroframe.sources.files import scan_csv_export, sink_csv
from pyroframe.streaming.deliveries import (
    LINES_SCHEMA,
    delivery_reports,
    ingested_records,
    run_delivery_stream,
    running_summary,
)

SCHEMA = T.StructType([T.StructField("obs_id", T.LongType()), T.StructField("frp", T.StringType()),
                       T.StructField("x", T.DoubleType()), T.StructField("n", T.ShortType())])
T0 = dt.datetime(2020, 1, 1, 8, 0, 0)


def lines_of(name, received, rows):
    return [(name, i + 1, received, line) for i, line in enumerate(rows)]


# Made-up deliveries: a normal file, one with reordered columns and CRLF endings plus a
# repeated header, a blank and a short line, and a later identical resend of the first.
FILE_A = lines_of("in/a.tsv", T0, ["obs_id\tfrp\tx\tn", "1\t1.5,2\t0.5\t3", "2\t\tNaN\t", "3\tNA\t1e3\t7"])
FILE_B = lines_of("in/b.tsv", T0 + dt.timedelta(days=1),
                  ["n\tx\tfrp\tobs_id\r", "4\t2.5\t9\t4\r", "n\tx\tfrp\tobs_id\r", "\r", "1\t2\r", "x\t1\t2\t5\r"])
FILE_A2 = [("in/a_resend.tsv", i, T0 + dt.timedelta(days=3), line) for _, i, _, line in FILE_A]


def _land(spark, landing, index, rows):
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}/delivery={index:06d}")


def test_stream_restart_keeps_each_record_once(spark):
    landing = fresh_dir(spark, "landing")
    state = fresh_dir(spark, "state")
    _land(spark, landing, 0, FILE_A)
    run_delivery_stream(spark, landing + "/delivery=*", state, state + "/_stream", SCHEMA)
    first = sorted(r["obs_id"] for r in ingested_records(spark, state).collect())
    assert first == [1, 2, 3]
    # Stop, more files arrive, restart from the same checkpoint.
    _land(spark, landing, 1, FILE_B)
    _land(spark, landing, 2, FILE_A2)
    run_delivery_stream(spark, landing + "/delivery=*", state, state + "/_stream", SCHEMA)
    rec = ingested_records(spark, state).collect()
    assert sorted(r["obs_id"] for r in rec) == [1, 2, 3, 4]
    assert {r["obs_id"]: r["file_name"] for r in rec}[1] == "in/a.tsv"
    reports = {r["file_name"]: r["resend_of"] for r in delivery_reports(spark, state).collect()}
    assert reports == {"in/a.tsv": None, "in/b.tsv": None, "in/a_resend.tsv": "in/a.tsv"}
    # A third run with nothing new changes nothing.
    run_delivery_stream(spark, landing + "/delivery=*", state, state + "/_stream", SCHEMA)
    assert ingested_records(spark, state).count() == 4
    summary = {r["column_name"]: r for r in running_summary(spark, state).collect()}
    assert summary["x"]["null_count"] == 1 and summary["x"]["max"] == 1000.0
    assert summary["obs_id"]["mean"] == pytest.approx(2.5)


def test_files_of_one_batch_keep_each_key_from_its_earliest_arrival(spark):
    landing, state = fresh_dir(spark, "landing"), fresh_dir(spark, "state")
    twice = lines_of("in/c.tsv", T0 + dt.timedelta(days=2), ["obs_id\tfrp", "9\tfirst", "9\tagain", "1\tlate", "\tno id", "\tno id either"])
    for k, rows in enumerate((FILE_A2, twice, FILE_A)):
        _land(spark, landing, k, rows)
    run_delivery_stream(spark, landing + "/delivery=*", state, state + "/_stream", SCHEMA, max_files_per_trigger=9)
    found = {r["obs_id"]: (r["file_name"], r["frp"]) for r in ingested_records(spark, state).collect()}
    assert found == {1: ("in/a.tsv", "1.5,2"), 2: ("in/a.tsv", None), 3: ("in/a.tsv", "NA"), 9: ("in/c.tsv", "first"), None: ("in/c.tsv", "no id")}


def test_stream_opens_no_more_key_stores_than_its_cores_can_use(spark):
    landing, state = fresh_dir(spark, "landing"), fresh_dir(spark, "state")
    _land(spark, landing, 0, FILE_A)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run_delivery_stream(spark, landing + "/delivery=*", state, state + "/_stream", SCHEMA)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [name for name in os.listdir(f"{local_path(state)}/_keys/state/0") if name.isdigit()]
    assert len(stores) == min(40, 4 * spark.sparkContext.defaultParallelism)
    assert ingested_records(spark, state).count() == 3


REPORT = "MSE: 1,234.50\r\nRMSE : 35.14\n\nExecution time: 3.20 seconds\nMAPE: inf\nR2: nan\nnote without colon\n"


def test_csv_round_trip(spark):
    df = spark.createDataFrame([(1, 'a"b', "x,y"), (2, "", None), (3, None, "POLYGON ((1 2, 3 4))")],
                               "k int, s string, t string")
    path = fresh_dir(spark, "csv")
    sink_csv(df, path)
    back = scan_csv_export(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert os.path.isdir(path.replace("file:", ""))


def test_quoted_fields_survive_in_dataframe(spark):
    df = spark.createDataFrame([(1, None)], "k int, s string").withColumn("s", F.lit(""))
    path = fresh_dir(spark, "csv-empty")
    sink_csv(df, path)
    assert scan_csv_export(spark, path, df.schema).first()["s"] == ""


def test_quarantine_and_records_cover_data_lines(spark, sf001):
    from pyroframe.plans import jobs
    report = jobs.delivery_validation_report(spark, sf001).collect()
    data_and_bad = sum(r["data_lines"] + r["bad_lines"] for r in report)
    records = jobs.ingest_original(spark, sf001).count()
    quarantined = jobs.delivery_quarantine(spark, sf001)
    assert records + quarantined.count() == data_and_bad
    assert quarantined.where("reason NOT LIKE 'field_count' AND reason NOT LIKE 'unparsable:%'").count() == 0


def test_merge_deliveries_twice_changes_nothing(spark, sf0001):
    from pyroframe.plans import jobs
    first = sorted(tuple(r) for r in jobs.merge_deliveries(spark, sf0001).collect())
    second = sorted(tuple(r) for r in jobs.merge_deliveries(spark, sf0001).collect())
    raw = spark.read.parquet(f"{sf0001}/fire_obs.parquet").count()
    assert first == second and len(first) >= raw
    assert len({r[0] for r in first}) == len(first)
