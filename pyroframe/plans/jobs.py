"""Named jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir``, writes
its datasets and reports below the session's output folder (``pyroframe.session``), and
returns a DataFrame with the job's result. Datasets are overwritten whole, so a rerun
replaces the previous version.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.functions.columns import (
    calendar_columns,
    double_sql,
    ident,
    list_cell_problem,
    list_mean,
    numeric_columns,
    parse_iso_date_sql,
    q,
)
from pyroframe.operators import correlation as C
from pyroframe.operators import profile as P
from pyroframe.operators import regression as R
from pyroframe.operators import selection as S
from pyroframe.operators.clean import iqr_fences, remove_outliers_iqr
from pyroframe.operators.dbscan import dbscan
from pyroframe.operators.distribution import box_stats, cluster_centroids, histogram
from pyroframe.operators.duplicates import flag_duplicates
from pyroframe.operators.kmeans import kmeans_labels
from pyroframe.operators.pairgrid import pair_grid
from pyroframe.operators.pca import pca_scores
from pyroframe.operators.sampling import class_by_mean, sample_exact, split_exact, split_weighted
from pyroframe.operators.scaling import fit_standardizer, fit_unit_variance, to_long
from pyroframe.plans import models as M
from pyroframe.plans.processed import (
    FIRE,
    WEATHER_STATISTICS,
    WEATHER_VARIABLES,
    build_complete,
    build_processed,
    missing_or_empty_sql,
    row_audit,
)
from pyroframe.session import fresh_dir, output_path
from pyroframe.sources import deliveries as D
from pyroframe.sources.files import scan_csv_export, sink_csv, sink_dataset, sink_json_object, sink_report
from pyroframe.sources.reports import compare_models as compare_reports
from pyroframe.sources.reports import normalized_reports, parse_reports, write_reports
from pyroframe.sources.tables import VersionedTable, upsert_latest


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_obs")


def processed_exact(spark: SparkSession, data_dir: str):
    """The cleaned modelling dataset with exact target quartiles."""
    return build_processed(observations(spark, data_dir), relative_error=None)


PROCESSED_COLUMNS = ["obs_id", "frp", "acq_time", "acq_year", "acq_month", "acq_day",
                     "acq_day_of_the_week", "acq_spring", "acq_summer", "acq_fall", "acq_winter"]


def build_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw observations into the processed dataset (approximate quartiles with 5%
    rank error, from one pass), write it, and write the row-count audit."""
    raw = observations(spark, data_dir)
    result = build_processed(raw, relative_error=0.05)
    path = output_path(spark, "datasets", "processed")
    sink_dataset(result.data, path)
    sink_report(row_audit(raw, result), output_path(spark, "reports", "processed_row_audit"),
                order_by=["position"])
    return spark.read.parquet(path).select(*PROCESSED_COLUMNS)


def processed_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by each cleaning step (exact quartiles), from one aggregate."""
    raw = observations(spark, data_dir)
    return row_audit(raw, processed_exact(spark, data_dir))


def season_frp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per season after full cleaning, with their mean target."""
    data = processed_exact(spark, data_dir).data
    season = (F.when(F.col("acq_winter") == 1, "winter").when(F.col("acq_spring") == 1, "spring")
              .when(F.col("acq_summer") == 1, "summer").when(F.col("acq_fall") == 1, "fall"))
    return (data.groupBy(season.alias("season"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.avg(q(FIRE.target).cast("double")).alias("mean_frp"))
            .where(F.col("season").isNotNull()))


# ---------------------------------------------------------------- profiles

def column_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in one aggregate; written as one CSV report."""
    report = P.column_summary(observations(spark, data_dir))
    path = output_path(spark, "reports", "column_summary")
    sink_report(report, path, order_by=["position"])
    return spark.read.schema(report.schema).option("header", "true").option("escape", '"').csv(path)


def describe_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column with its type; numeric columns with count, mean, std and exact quartiles."""
    report = P.describe_numeric(observations(spark, data_dir), relative_error=None, all_columns=True)
    path = output_path(spark, "reports", "column_description")
    sink_report(report, path)
    return spark.read.schema(report.schema).option("header", "true").option("escape", '"').csv(path)


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = P.null_stats(observations(spark, data_dir))
    path = output_path(spark, "reports", "null_report")
    sink_report(report, path)
    return spark.read.schema(report.schema).option("header", "true").csv(path)


def incomplete_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.incomplete_row_stats(observations(spark, data_dir))


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_duplicates(observations(spark, data_dir), "obs_id")


def float32_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.float32_audit(observations(spark, data_dir))


def schema_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and SQL types in order; saved as a JSON object name -> type."""
    manifest = P.schema_manifest(observations(spark, data_dir))
    sink_json_object(spark, manifest, "column_name", "data_type",
                     output_path(spark, "reports", "schema_manifest"))
    return manifest


PREVIEW_COLUMNS = ["frp", "acq_date", "acq_time", "Neighbour_frp", "Neighbour_acq_time", "Shape",
                   "Neighbour_Shape", *FIRE.calendar]


def head_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest key, list/date/shape columns that exist."""
    raw = observations(spark, data_dir)
    cols = ["obs_id"] + [c for c in PREVIEW_COLUMNS if c in raw.columns]
    preview = raw.select(*[q(c) for c in cols]).orderBy("obs_id").limit(n)
    path = output_path(spark, "reports", "head_preview")
    (preview.repartition(1).sortWithinPartitions("obs_id").write.mode("overwrite")
     .option("header", "true").option("escape", '"').option("multiLine", "true").csv(path))
    return preview


def drop_sparse_columns(spark: SparkSession, data_dir: str, max_null_fraction: float = 0.5) -> DataFrame:
    report, narrowed = P.drop_sparse_columns(observations(spark, data_dir), max_null_fraction, keep=["obs_id"])
    sink_dataset(narrowed, output_path(spark, "datasets", "without_sparse_columns"))
    return report


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(observations(spark, data_dir), relative_error=0.01)


def processed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile of the cleaned modelling dataset (exact quartiles)."""
    data = processed_exact(spark, data_dir).data
    path = output_path(spark, "datasets", "processed_exact")
    sink_dataset(data, path)
    return P.column_summary(spark.read.parquet(path))


SUMMARY_FIELDS = ["column_name", "data_type", "mean", "stddev", "min", "max", "null_count", "null_percentage"]


def summary_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiles of the raw and the cleaned dataset as fully quoted CSV files with two
    decimals, and the lines of those files read back."""
    lines = []
    for name, report in (("original", P.column_summary(observations(spark, data_dir))), ("processed", processed_summary(spark, data_dir))):
        path = output_path(spark, "reports", f"summary_{name}")
        sink_report(report, path, order_by=["position"], quote_all=True, decimals=2, columns=SUMMARY_FIELDS)
        text = spark.read.text(path, wholetext=True)
        lines.append(text.select(F.lit(name).alias("report"), F.posexplode(F.split(F.rtrim("value", F.lit("\n")), "\n")).alias("line_no", "line")))
    return lines[0].unionByName(lines[1])


# ---------------------------------------------------------------- cells and dates

def list_means(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    return raw.select("obs_id", *[list_mean(c).alias(c) for c in FIRE.list_columns])


def list_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cells that cannot be averaged, with the reason."""
    raw = observations(spark, data_dir)
    parts = ", ".join(f"named_struct('column_name', '{c}', 'value', {ident(c)})" for c in FIRE.list_columns)
    cells = raw.selectExpr("obs_id", f"inline(array({parts}))")
    return (cells.withColumn("reason", list_cell_problem("value"))
            .where(F.col("reason").isNotNull())
            .select("obs_id", "column_name", "value", "reason"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    date_sql = parse_iso_date_sql("acq_date")
    return raw.select("obs_id", F.expr(date_sql).alias("acq_date"),
                      *[c.alias(n) for n, c in calendar_columns(date_sql).items()])


# ---------------------------------------------------------------- fences and outliers

def _fence_row(spark: SparkSession, fences) -> DataFrame:
    lo, hi = fences.bounds()
    return spark.range(1).selectExpr(
        f"{int(fences.n)}L AS n", f"{double_sql(fences.q1)} AS q1", f"{double_sql(fences.q3)} AS q3",
        f"{double_sql(fences.iqr)} AS iqr", f"{double_sql(lo)} AS lower", f"{double_sql(hi)} AS upper")


def iqr_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and fences of the raw target list means."""
    target = observations(spark, data_dir).select(list_mean("frp").alias("frp"))
    return _fence_row(spark, iqr_fences(target, "frp", relative_error=None))


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (5% rank error) and fences in one pass."""
    target = observations(spark, data_dir).select(list_mean("frp").alias("frp"))
    return _fence_row(spark, iqr_fences(target, "frp", relative_error=0.05))


def remove_outliers_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile filter on the target mean, then fwi_mean, then wspd_mean, each on
    the survivors of the previous one (exact quartiles)."""
    raw = observations(spark, data_dir)
    base = raw.select("obs_id", list_mean("frp").alias("frp"), "fwi_mean", "wspd_mean")
    return remove_outliers_iqr(base, ["frp", "fwi_mean", "wspd_mean"], relative_error=None)


def frp_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(processed_exact(spark, data_dir).data.select("frp"), "frp", 50)


def frp_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(processed_exact(spark, data_dir).data.select("frp"), "frp")


# ---------------------------------------------------------------- completeness

COMPLETE_COLUMNS = ["obs_id", "Polygon_ID", "acq_date", "acq_time", "frp", "Shape", "Neighbour_acq_time",
                    "Neighbour_Shape", "area_km2", "ndvi_mean", "evi_std"]


def build_complete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the mostly-empty columns, then rows with a missing value (NULL, NaN or
    empty text); report incomplete rows; export the complete rows as quoted CSV."""
    complete, narrowed = build_complete(observations(spark, data_dir))
    sink_report(P.incomplete_row_stats(narrowed, missing_predicate=missing_or_empty_sql(narrowed)),
                output_path(spark, "reports", "complete_row_stats"))
    sink_csv(complete, output_path(spark, "exports", "complete_dataset"))
    return complete.select(*COMPLETE_COLUMNS)


def export_complete_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete rows as fully quoted CSV, prove that they read back unchanged, and
    return the rows read back."""
    complete, _ = build_complete(observations(spark, data_dir))
    path = output_path(spark, "exports", "complete_csv")
    sink_csv(complete, path)
    back = scan_csv_export(spark, path, complete.schema)
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64(*[q(c) for c in complete.columns]).cast("decimal(38,0)"))]
    if complete.agg(*digest).first() != back.agg(*digest).first():
        raise ValueError(f"the export at {path} does not read back as the rows written")
    return back.select(*COMPLETE_COLUMNS)


# ---------------------------------------------------------------- correlation and selection

def _corr_columns(raw: DataFrame) -> list[str]:
    return numeric_columns(raw, exclude=["obs_id"])


def corr_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    report = C.corr_matrix(raw, _corr_columns(raw))
    sink_report(report, output_path(spark, "reports", "correlation_matrix"))
    return report


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    report = C.corr_pairs(raw, _corr_columns(raw))
    sink_report(report, output_path(spark, "reports", "correlation_pairs"), order_by=["rank"])
    return report


def corr_list_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    report = C.corr_list_pairwise(raw, _corr_columns(raw))
    sink_report(report, output_path(spark, "reports", "correlation_list"), order_by=["rank"])
    return report


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by |r| with the target list mean (listwise rows)."""
    raw = observations(spark, data_dir)
    features = numeric_columns(raw, exclude=["obs_id", "Polygon_ID", "Neighbour_c_longitude"])
    data = raw.select(*[q(c) for c in features], list_mean("frp").alias("_target"))
    report = C.target_correlation(data, "_target", features)
    sink_report(report, output_path(spark, "reports", "feature_importance"), order_by=["rank"])
    return report


def _select_top(spark: SparkSession, data_dir: str, absolute: bool, name: str) -> DataFrame:
    raw = observations(spark, data_dir)
    scores = read_table(spark, data_dir, "feature_scores")
    kept = S.top_fraction_from_ranking(scores, raw.columns, run_tag="2024-09-02", method="pearson",
                                       fraction=0.5, absolute=absolute, exclude=("obs_id", "frp"))
    names = [r["feature"] for r in kept.orderBy("position").collect()]
    sink_dataset(raw.select("obs_id", *[q(c) for c in names], "frp"), output_path(spark, "datasets", name))
    return kept


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_top(spark, data_dir, False, "top_features")


def select_top_features_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_top(spark, data_dir, True, "top_features_absolute")


# ---------------------------------------------------------------- scaling and projection

def _weather_features(raw: DataFrame) -> list[str]:
    """The variable x statistic feature columns present in the table, in table order."""
    wanted = {f"{v}_{s}" for v in WEATHER_VARIABLES for s in WEATHER_STATISTICS}
    return [c for c in raw.columns if c in wanted]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    feats = _weather_features(raw)
    path = output_path(spark, "datasets", "standardized_features")
    sink_dataset(fit_standardizer(raw, feats).transform(raw, keep=["obs_id"]), path)
    return to_long(spark.read.parquet(path), "obs_id", feats)


def unit_variance_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    feats = _weather_features(raw)
    path = output_path(spark, "datasets", "unit_variance_features")
    sink_dataset(fit_unit_variance(raw, feats).transform(raw, keep=["obs_id"]), path)
    return to_long(spark.read.parquet(path), "obs_id", feats)


PCA_SIZES = (100, 75, 50, 25, 2)


def pca_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PCA fit at k = 100 on the unscaled processed features; datasets for every k."""
    data = processed_exact(spark, data_dir).data
    feats = [c for c in data.columns if c not in ("obs_id", "Polygon_ID", "frp")]
    k = min(max(PCA_SIZES), len(feats))
    base = output_path(spark, "datasets", "pca_full")
    staged = fresh_dir(spark, "pca-input")
    sink_dataset(data, staged)
    data = spark.read.parquet(staged)
    if data.limit(2).count() < 2:
        scores = data.selectExpr("obs_id", "frp", *[f"CAST(NULL AS DOUBLE) AS pca_{i}" for i in range(k)])
    else:
        scores, _ = pca_scores(data, feats, k, keep=["obs_id", "frp"])
    sink_dataset(scores, base)
    full = spark.read.parquet(base)
    for size in PCA_SIZES:
        sink_dataset(full.select("frp", *[f"pca_{i}" for i in range(min(size, k))]),
                     output_path(spark, "datasets", f"pca_{size}"))
    return full.select("obs_id", "frp", "pca_0", "pca_1")


def pca_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """PCA of standardized features: centred scores PC1 onwards, target last."""
    data = processed_exact(spark, data_dir).data
    skip = {"obs_id", "Polygon_ID", "acq_time", "CH_mean", "Neighbour_CH_mean", "frp"}
    feats = [c for c in data.columns if c not in skip]
    scaled = fit_standardizer(data, feats).transform(data, keep=["obs_id", "frp"])
    k = min(max(PCA_SIZES), len(feats))
    staged = fresh_dir(spark, "pca-input")
    sink_dataset(scaled, staged)
    scaled = spark.read.parquet(staged)
    if scaled.limit(2).count() < 2:
        scores = scaled.selectExpr("obs_id", "frp", *[f"CAST(NULL AS DOUBLE) AS PC{i}" for i in range(1, k + 1)])
    else:
        scores, _ = pca_scores(scaled, feats, k, keep=["obs_id", "frp"], prefix="PC", start=1)
    scores = scores.withColumn("frp", F.col("frp").cast("double"))
    base = output_path(spark, "datasets", "pca_standardized_full")
    sink_dataset(scores, base)
    full = spark.read.parquet(base)
    for size in PCA_SIZES:
        sink_dataset(full.select(*[f"PC{i}" for i in range(1, min(size, k) + 1)], "frp"),
                     output_path(spark, "datasets", f"pca_standardized_{size}"))
    return full.select("obs_id", "PC1", "PC2", "frp")


# ---------------------------------------------------------------- sampling and splits

def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    sample = sample_exact(raw, "obs_id", 0.01, seed=42)
    path = output_path(spark, "datasets", "sample")
    sink_dataset(sample, path)
    return spark.read.parquet(path).select("obs_id", "Polygon_ID", "acq_date", "frp", "Shape", "evi_std")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    data = processed_exact(spark, data_dir).data.select("obs_id")
    return split_exact(data, "obs_id", 0.1, seed=42)


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_weighted(observations(spark, data_dir).select("obs_id"), "obs_id", 0.1, seed=42)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "fire_points")
    labelled = class_by_mean(points, "frp")
    return sample_exact(labelled, "point_id", 0.01, seed=42, rounding="half_even").select(
        "point_id", "pca_0", "pca_1", F.col("frp").cast("double").alias("frp"), "class")


# ---------------------------------------------------------------- clustering

KMEANS_SKIP = ("obs_id", "Polygon_ID", "acq_time", "CH_mean", "Neighbour_CH_mean")


def _kmeans_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    data = processed_exact(spark, data_dir).data
    cols = [c for c in data.columns if c not in KMEANS_SKIP]
    scaled = fit_standardizer(data, cols).transform(data, keep=["obs_id"])
    path = fresh_dir(spark, "kmeans-input")
    sink_dataset(scaled, path)
    return spark.read.parquet(path), cols


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, cols = _kmeans_inputs(spark, data_dir)
    return kmeans_labels(scaled, "obs_id", cols, k=3, seed=42, max_iter=300)


def cluster_pair_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts per feature pair, 2-D bin and k-means cluster of the standardized inputs."""
    scaled, cols = _kmeans_inputs(spark, data_dir)
    labels = kmeans_labels(scaled, "obs_id", cols, k=3, seed=42, max_iter=300)
    return pair_grid(scaled.join(labels, "obs_id"), cols, "cluster", bins)


def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "fire_points")
    return dbscan(points, "point_id", ("pca_0", "pca_1"), eps=0.8, min_samples=5)


def density_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    points = class_by_mean(read_table(spark, data_dir, "fire_points"), "frp")
    labels = dbscan(points, "point_id", ("pca_0", "pca_1"), eps=0.8, min_samples=5)
    return cluster_centroids(points.join(labels, "point_id"), ["pca_0", "pca_1"], by=("cluster", "class"))


# ---------------------------------------------------------------- models

def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned dataset, written once, as splitting, scaling and fitting all read it."""
    path = fresh_dir(spark, "model-input")
    sink_dataset(processed_exact(spark, data_dir).data, path)
    return spark.read.parquet(path)


def _prepared(spark: SparkSession, data_dir: str):
    return M.prepare(_model_input(spark, data_dir))


def _model_eval(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    report, seconds, history = M.evaluate(prep, name)
    M.write_metric_report(M.metrics_long(report, name, seconds), output_path(spark, "models", name))
    if history is not None:
        sink_report(history, output_path(spark, "models", f"{name}_history"), order_by=["epoch"])
    return report


def linear_regression_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_eval(spark, data_dir, "lr")


def decision_tree_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_eval(spark, data_dir, "dt")


def random_forest_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_eval(spark, data_dir, "rf")


def boosted_trees_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_eval(spark, data_dir, "xgb")


def neural_net_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_eval(spark, data_dir, "nn")


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    if prep.train_rows == 0:
        return prep.test.selectExpr("obs_id", "frp", "CAST(NULL AS DOUBLE) AS prediction")
    model = R.fit_linear(prep.train, prep.features, prep.target)
    return model.predict(prep.test, keep=["obs_id", "frp"])


def benchmark_models(spark: SparkSession, data_dir: str, models=M.MODEL_NAMES) -> DataFrame:
    """The five models on one split; metrics by model, one text report per model."""
    prep = _prepared(spark, data_dir)
    longs, timed = [], []
    for name in models:
        report, seconds, _ = M.evaluate(prep, name)
        longs.append(M.metrics_long(report, name))
        timed.append(M.metrics_long(report, name, seconds))
    table = longs[0]
    for extra in longs[1:]:
        table = table.unionByName(extra)
    timed_all = timed[0]
    for extra in timed[1:]:
        timed_all = timed_all.unionByName(extra)
    M.write_metric_report(timed_all, output_path(spark, "models", "benchmark"))
    path = output_path(spark, "reports", "benchmark_models")
    sink_dataset(table.select("model", "metric", "value"), path)
    return spark.read.parquet(path)


def gbt_scaled_eval(spark: SparkSession, data_dir: str, rounds: int = 100, max_depth: int = 30) -> DataFrame:
    """Scaling plus boosting as one model, on the per-row hash split."""
    R.check_depth(max_depth)
    prep = M.hash_split_prepare(_model_input(spark, data_dir))
    if prep.train_rows == 0:
        return M.error_fit_metrics(prep, prep.test.selectExpr("obs_id", "frp", "CAST(NULL AS DOUBLE) AS prediction"))
    model = R.fit_gbt_pipeline(prep.train, prep.features, prep.target, rounds=rounds, max_depth=max_depth)
    scored = model.transform(prep.test).select(prep.key, prep.target, "prediction")
    return M.error_fit_metrics(prep, scored)


def forest_hash_split_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bagged trees of depth 20, a third of the features per split, hash split."""
    prep = M.hash_split_prepare(_model_input(spark, data_dir))
    if prep.train_rows == 0:
        return M.error_fit_metrics(prep, prep.test.selectExpr("obs_id", "frp", "CAST(NULL AS DOUBLE) AS prediction"))
    train = R.persisted(R.assemble(prep.train, prep.features, keep=(prep.target,)))
    model = R.fit_forest(train, prep.features, prep.target, trees=10, max_depth=20, seed=42, subset="onethird")
    scored = model.transform(R.assemble(prep.test, prep.features, keep=(prep.key, prep.target)))
    return M.error_fit_metrics(prep, scored.select(prep.key, prep.target, "prediction"))


def tree_importance(spark: SparkSession, data_dir: str, rounds: int = 100, max_depth: int = 30) -> DataFrame:
    """Boosted-tree feature importances, trained outside the 20% smallest key hashes."""
    data = _model_input(spark, data_dir)
    feats = M.model_features(data)
    base = data.select("obs_id", F.col("frp").cast("double").alias("frp"),
                       *[F.col(ident(c)).cast("double").alias(c) for c in feats])
    held = split_exact(base, "obs_id", 0.2, seed=42)
    train_rows = held.where("split = 'train'").drop("split")
    scaled = fit_standardizer(train_rows, feats).transform(train_rows, keep=("frp",))
    train = R.persisted(R.assemble(scaled, feats, keep=("frp",)))
    if train.limit(1).count() == 0:
        rows = [(i, f, 0.0) for i, f in enumerate(feats)]
    else:
        model = R.fit_boosted(train, feats, "frp", rounds=rounds, max_depth=R.check_depth(max_depth),
                              subsample=1.0, step=0.3, seed=42)
        rows = M.importance_report(model, feats)
    report = spark.createDataFrame(rows, "rank int, feature string, importance double")
    sink_report(report, output_path(spark, "reports", "tree_importance"), order_by=["rank"])
    train.unpersist()
    return report


# ---------------------------------------------------------------- deliveries

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_obs_lines")


def ingest_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivery file (bind by header name), quarantine malformed lines, and
    write the typed observations with file lineage."""
    schema = observations(spark, data_dir).schema
    records, quarantine = D.parse_records(_lines(spark, data_dir), schema)
    sink_dataset(quarantine, output_path(spark, "datasets", "quarantine"))
    path = output_path(spark, "datasets", "original")
    sink_dataset(records, path)
    return spark.read.parquet(path).select(
        "file_name", "line_no", "obs_id", "Polygon_ID", "acq_date", "frp", "Shape", "area_km2",
        "lc_class", "evi_std", "TEMP_ave")


def typed_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery files typed by the manifest, matched by column name; the typed dataset
    (every delivered column) is written, a fixed selection of columns returned."""
    lines = _lines(spark, data_dir)
    manifest = read_table(spark, data_dir, "column_types")
    order = [r["column_name"] for r in manifest.select("column_name").collect()]
    schema = D.manifest_schema(manifest, D.delivered_columns(lines, order))
    records, _ = D.parse_records(lines, schema, lineage=("file_name", "line_no"), nan_for_any_number=False)
    path = output_path(spark, "datasets", "typed_deliveries")
    sink_dataset(records, path)
    listed = ["file_name", "line_no", "obs_id", "Polygon_ID", "area_km2", "lc_class", "is_protected", "CH_mean",
              "TEMP_ave", "tp_med", "acq_date"]
    return spark.read.parquet(path).select(*[q(c) for c in listed if c in records.columns])


def delivery_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    expected = observations(spark, data_dir).columns
    return D.validation_report(_lines(spark, data_dir), expected)


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid delivered records into the current observation table by key, latest
    arrival winning, and commit the result as one new table version."""
    target = observations(spark, data_dir)
    records, quarantine = D.parse_records(_lines(spark, data_dir), target.schema)
    sink_dataset(quarantine, output_path(spark, "datasets", "merge_quarantine"))
    # One versioned table per input folder, so merges of different inputs never mix.
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    table = VersionedTable(output_path(spark, "tables", f"observations-{digest}"), spark)
    merged = upsert_latest(target, records, "obs_id", ["received_at", "file_name", "line_no"])
    version = table.commit(merged)
    return spark.read.parquet(version).select(
        "obs_id", "Polygon_ID", "acq_date", "acq_time", "frp", "Shape", "area_km2", "evi_std", "TEMP_ave")


# ---------------------------------------------------------------- metric reports

def parse_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reports(read_table(spark, data_dir, "model_reports"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_reports(parse_reports(read_table(spark, data_dir, "model_reports")))


def export_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = normalized_reports(parse_reports(read_table(spark, data_dir, "model_reports")))
    path = output_path(spark, "reports", "normalized_model_reports")
    write_reports(lines, path)
    return lines


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that cannot become records, with file, line number, arrival time,
    reason (``field_count`` or ``unparsable:<column>``) and the line text, for correction."""
    schema = observations(spark, data_dir).schema
    _, quarantine = D.parse_records(_lines(spark, data_dir), schema)
    return quarantine
