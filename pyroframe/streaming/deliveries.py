"""Structured Streaming ingestion of delivery files as they arrive.

Delivery lines land as Parquet files (``file_name, line_no, received_at, line``) in a
landing folder, one or more delivery files per Parquet file, in arrival order. Two
streaming queries follow each other:

* The first parses and validates each file's lines (as ``sources.deliveries``), quarantines
  malformed ones, reports on the file (resends are detected against earlier files only) and
  writes the parsed records.
* The second keeps each observation once, from its earliest arrival. The keys that it has
  seen are in Spark's state store, so the work for a file doesn't grow with what came before.
  It appends the new records and partial column profiles.

Every batch writes below ``batch=<id>`` folders and commits a marker last. A batch id
that already has a marker is skipped, and a retried batch overwrites its own partial
folders, so a stop at any point followed by a restart from the same checkpoints neither
loses nor repeats a file. Late records are never dropped: there is no watermark on the
acquisition date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyroframe.functions.columns import ident, is_numeric, sql_type_name
from pyroframe.operators.melt import nearby, per_column
from pyroframe.session import side_by_side
from pyroframe.sources.deliveries import file_fingerprints, parse_records, validation_report

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType())])

KEY, ARRIVAL = "obs_id", ("received_at", "file_name", "line_no")
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class DeliveryState:
    """Folders of one ingestion stream below ``root``; ``commits`` holds the markers of the
    finished batches of one of its queries."""

    def __init__(self, spark: SparkSession, root: str, commits: str = "_commits"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = commits

    def part(self, name: str) -> str:
        return f"{self.root}/{name}"

    def marker(self, batch_id: int) -> str:
        return f"{self.root}/{self.commits}/batch={batch_id}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def committed(self) -> list[int]:
        fs, p = self._fs(f"{self.root}/{self.commits}")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(p)
                      if s.getPath().getName().startswith("batch="))

    def is_committed(self, batch_id: int) -> bool:
        fs, p = self._fs(self.marker(batch_id))
        return fs.exists(p)

    def commit(self, batch_id: int) -> None:
        self.spark.range(1).selectExpr(f"{batch_id}L AS batch").write.mode("overwrite").parquet(
            self.marker(batch_id))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Committed batches of one part (batches without a marker are ignored)."""
        done = self.committed()
        paths = [f"{self.part(name)}/batch={b}" for b in done]
        fs_paths = [p for p in paths if self._fs(p)[0].exists(self._fs(p)[1])]
        if not fs_paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*fs_paths)


def _profile_partials(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Per column: rows, missing count, and (numeric) count, M2, min, max, a value ``near`` the
    others and how far the mean is ``above`` it."""
    names = [f.name for f in schema.fields]
    near = nearby(records, names)
    stats = per_column(records, [
        F.count(F.lit(1)).alias("rows"), F.count_if("m").alias("missing"), F.count("v").alias("n"),
        F.avg("d").alias("above"), (F.var_pop("d") * F.count("d")).alias("m2"),
        F.min("v").alias("lo"), F.max("v").alias("hi")], names, near=near)
    meta = records.sparkSession.createDataFrame(
        [(i, f.name, sql_type_name(f.dataType), is_numeric(f.dataType), near[i]) for i, f in enumerate(schema.fields)],
        "c int, column_name string, data_type string, numeric boolean, near double")
    return meta.join(F.broadcast(stats), "c", "left").selectExpr(
        "c AS position", "column_name", "data_type", "numeric", "coalesce(rows, 0L) AS rows",
        "coalesce(missing, 0L) AS missing", "coalesce(n, 0L) AS n", "near", "above", "m2", "lo", "hi")


def merged_profile(partials: DataFrame) -> DataFrame:
    """Combine per-batch partials into the column profile (parallel variance merge). All means
    are measured from one value of the column, so large offsets cost no precision."""
    origin = partials.groupBy("position").agg(F.min(F.when(F.col("n") > 0, F.col("near"))).alias("origin"))
    placed = partials.join(F.broadcast(origin), "position").withColumn("above", F.expr("near - origin + above"))
    totals = placed.groupBy("position", "column_name", "data_type", "numeric", "origin").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("above")).alias("_sum"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    totals = totals.withColumn("mean", F.expr("try_divide(_sum, n)"))
    spread = (placed.join(F.broadcast(totals.select("position", "mean")), "position")
              .groupBy("position").agg(F.sum(F.expr(
                  "coalesce(m2, 0D) + CASE WHEN n > 0 THEN n * POW(above - mean, 2) ELSE 0D END")).alias("m2")))
    return totals.join(spread, "position").select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.when(F.col("numeric"), F.col("origin") + F.col("mean")).alias("mean"),
        F.when(F.col("numeric") & (F.col("n") > 1), F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("stddev"),
        F.when(F.col("numeric"), F.col("lo")).alias("min"),
        F.when(F.col("numeric"), F.col("hi")).alias("max"),
        F.col("missing").cast("bigint").alias("null_count"),
        F.expr("try_divide(100.0D * missing, rows)").alias("null_percentage"))


def process_batch(state: DeliveryState, schema: T.StructType, expected_columns: list[str],
                  batch: DataFrame, batch_id: int) -> None:
    """Handle one micro-batch of delivery lines (idempotent per ``batch_id``)."""
    if state.is_committed(batch_id):
        return
    spark = state.spark
    lines = batch.persist()

    def out(name: str) -> str:
        return f"{state.part(name)}/batch={batch_id}"

    records, quarantine = parse_records(lines, schema)

    # Validation: this batch's files against themselves and earlier files with the same
    # fingerprint (line count and hash sums); only the batches holding such candidates
    # are read back from the line archive.
    prints = file_fingerprints(lines).withColumn("batch", F.lit(batch_id))
    pool = lines.select(*LINES_SCHEMA.names)
    earlier_prints = state.read("prints")
    if earlier_prints is not None:
        cands = earlier_prints.join(prints.select("total_lines", "_f1", "_f2"),
                                    ["total_lines", "_f1", "_f2"], "left_semi")
        batches = sorted({r["batch"] for r in cands.select("batch").distinct().collect()})
        if batches:
            earlier = spark.read.schema(LINES_SCHEMA).parquet(
                *[f"{state.part('lines')}/batch={b}" for b in batches])
            pool = pool.unionByName(earlier.join(cands.select("file_name"), "file_name", "left_semi"))
    batch_files = lines.select("file_name").distinct()
    report = validation_report(pool, expected_columns).join(batch_files, "file_name", "left_semi")
    parts = [(records, "parsed"), (report, "files"), (quarantine, "quarantine"), (prints, "prints"), (lines.select(*LINES_SCHEMA.names), "lines")]
    side_by_side(spark, lambda df, name: df.write.mode("overwrite").parquet(out(name)), parts, len(parts))  # small jobs that leave most cores idle
    state.commit(batch_id)
    lines.unpersist()


def _earliest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows of a task, each key's earliest arrival. The task has all rows of its keys."""
    parts = list(batches)
    if parts:
        rows = pa.Table.from_batches(parts).sort_by([(c, "ascending") for c in (KEY, *ARRIVAL)])
        keys = rows[KEY].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        yield from rows.filter(pa.array(np.append(True, keys[1:] != keys[:-1])[:len(keys)])).to_batches()


def keep_batch(state: DeliveryState, schema: T.StructType, batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch of new records and its column profile (idempotent per id)."""
    if state.is_committed(batch_id):
        return
    path = f"{state.part('records')}/batch={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    _profile_partials(state.spark.read.schema(batch.schema).parquet(path), schema).write.mode("overwrite").parquet(f"{state.part('profile')}/batch={batch_id}")
    state.commit(batch_id)


def run_delivery_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                        schema: T.StructType, expected_columns: list[str] | None = None,
                        max_files_per_trigger: int = 1, available_now: bool = True):
    """Start (or resume) both ingestion queries over ``landing`` and return them.

    With ``available_now`` they process every file present, one after the other, and stop;
    otherwise they keep running and the caller owns the returned ``StreamingQuery`` objects.
    """
    state, kept = DeliveryState(spark, state_root), DeliveryState(spark, state_root, "_kept")
    expected = list(expected_columns or [f.name for f in schema.fields])

    def started(source: DataFrame, folder: str, handle: Callable[[DataFrame, int], None]):
        writer = source.writeStream.option("checkpointLocation", folder).foreachBatch(handle)
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
        if available_now:
            query.awaitTermination()
        return query

    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    parsing = started(lines, checkpoint, lambda df, batch_id: process_batch(state, schema, expected, df, batch_id))
    parsed = T.StructType([f for f in LINES_SCHEMA if f.name != "line"] + list(schema))
    spark.createDataFrame([], parsed).write.mode("ignore").parquet(f"{state.part('parsed')}/batch=none")  # so that the folder exists
    records = spark.readStream.schema(parsed).parquet(f"{state.part('parsed')}/batch=*")
    stores = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)  # each is opened for every batch
    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(stores)}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fresh = records.repartition(KEY).mapInArrow(_earliest, records.schema).dropDuplicates([KEY])
        keeping = started(fresh, f"{state.root}/_keys", lambda df, batch_id: keep_batch(kept, schema, df, batch_id))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return parsing, keeping


def ingested_records(spark: SparkSession, state_root: str) -> DataFrame | None:
    return DeliveryState(spark, state_root, "_kept").read("records")


def running_summary(spark: SparkSession, state_root: str) -> DataFrame | None:
    partials = DeliveryState(spark, state_root, "_kept").read("profile")
    return None if partials is None else merged_profile(partials)


def delivery_reports(spark: SparkSession, state_root: str) -> DataFrame | None:
    return DeliveryState(spark, state_root).read("files")


def quarantined(spark: SparkSession, state_root: str) -> DataFrame | None:
    return DeliveryState(spark, state_root).read("quarantine")
