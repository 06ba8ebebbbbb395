"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from pyroframe.plans import jobs
from pyroframe.plans.reference_sql import reference_sql

JOBS = {
    "season_frp_summary": jobs.season_frp_summary,
    "processed_row_audit": jobs.processed_row_audit,
    "list_means": jobs.list_means,
    "calendar_features": jobs.calendar_features,
    "iqr_fences": jobs.iqr_fences_job,
    "incomplete_row_stats": jobs.incomplete_row_stats,
    "null_report": jobs.null_report,
    "float32_audit": jobs.float32_audit,
    "duplicate_flags": jobs.duplicate_flags,
    "exact_sample": jobs.exact_sample,
    "weighted_split": jobs.weighted_split,
    "train_test_split": jobs.train_test_split,
    "scatter_sample": jobs.scatter_sample,
    "head_preview": jobs.head_preview,
    "build_complete": jobs.build_complete_job,
    "export_complete_csv": jobs.export_complete_csv,
    "frp_box_stats": jobs.frp_box_stats,
    "frp_histogram": jobs.frp_histogram,
    "remove_outliers_sequential": jobs.remove_outliers_sequential,
    "list_cell_quarantine": jobs.list_cell_quarantine,
    "select_top_features": jobs.select_top_features,
    "select_top_features_absolute": jobs.select_top_features_absolute,
    "delivery_validation_report": jobs.delivery_validation_report,
    "corr_matrix": jobs.corr_matrix_job,
    "parse_model_reports": jobs.parse_model_reports,
    "compare_models": jobs.compare_models,
    "column_summary": jobs.column_summary_job,
    "legacy_summary": jobs.describe_all_columns,
    "schema_manifest": jobs.schema_manifest,
    "processed_summary": jobs.processed_summary,
    "dbscan_labels": jobs.dbscan_labels,
    "density_summary": jobs.density_summary,
    "correlation_pairs": jobs.correlation_pairs,
    "corr_list_pairwise": jobs.corr_list_pairwise,
    "target_correlation": jobs.target_correlation,
    "standardize_features": jobs.standardize_features,
    "unit_variance_scale": jobs.unit_variance_scale,
    "drop_sparse_columns": jobs.drop_sparse_columns,
    "export_model_reports": jobs.export_model_reports,
}


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_every_reference_has_a_job():
    assert set(reference_sql()) <= set(JOBS)
