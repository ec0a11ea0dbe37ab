"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows
from tankline.plans import cleaning, holdout, series

JOBS = {
    "clean_readings": (cleaning.clean_readings_from_tables, cleaning.CLEAN_READINGS_SQL),
    "trim_headers": (cleaning.trim_headers_from_tables, cleaning.TRIM_HEADERS_SQL),
    "require_columns": (cleaning.require_columns_from_tables, cleaning.REQUIRE_COLUMNS_SQL),
    "coerce_timestamp": (cleaning.coerce_timestamp_from_tables, cleaning.COERCE_TIMESTAMP_SQL),
    "coerce_sensors": (cleaning.coerce_sensors_from_tables, cleaning.COERCE_SENSORS_SQL),
    "drop_invalid_rows": (cleaning.drop_invalid_rows_from_tables, cleaning.DROP_INVALID_ROWS_SQL),
    "normalize_labels": (cleaning.normalize_labels_from_tables, cleaning.NORMALIZE_LABELS_SQL),
    "dedup_keep_last": (cleaning.dedup_keep_last_from_tables, cleaning.DEDUP_KEEP_LAST_SQL),
    "sort_series": (cleaning.sort_series_from_tables, cleaning.SORT_SERIES_SQL),
    "quarantine_rows": (cleaning.quarantine_rows_from_tables, cleaning.QUARANTINE_ROWS_SQL),
    "cleaning_audit": (cleaning.cleaning_audit_from_tables, cleaning.CLEANING_AUDIT_SQL),
    "label_vocabulary": (cleaning.label_vocabulary_from_tables, cleaning.LABEL_VOCABULARY_SQL),
    "bucket_mean": (series.bucket_mean_from_tables, series.BUCKET_MEAN_SQL),
    "label_asof": (series.label_asof_from_tables, series.LABEL_ASOF_SQL),
    "align_buckets": (series.align_buckets_from_tables, series.ALIGN_BUCKETS_SQL),
    "drop_incomplete_buckets": (series.drop_incomplete_buckets_from_tables, series.DROP_INCOMPLETE_BUCKETS_SQL),
    "resample_series": (series.resample_series_from_tables, series.RESAMPLE_SERIES_SQL),
    "union_series": (series.union_series_from_tables, series.UNION_SERIES_SQL),
    "regular_series_tanks": (series.regular_series_tanks_from_tables, series.REGULAR_SERIES_TANKS_SQL),
    "resample_custom_width": (series.resample_custom_width_from_tables, series.RESAMPLE_CUSTOM_WIDTH_SQL),
    "resample_calendar_month": (series.resample_calendar_month_from_tables, series.RESAMPLE_CALENDAR_MONTH_SQL),
    "rolling_mean_2": (series.rolling_mean_2_from_tables, series.ROLLING_MEAN_2_SQL),
    "rolling_mean_4": (series.rolling_mean_4_from_tables, series.ROLLING_MEAN_4_SQL),
    "rolling_std_2": (series.rolling_std_2_from_tables, series.ROLLING_STD_2_SQL),
    "lag_diff_2": (series.lag_diff_2_from_tables, series.LAG_DIFF_2_SQL),
    "series_features": (series.series_features_from_tables, series.SERIES_FEATURES_SQL),
    "drop_warmup_rows": (series.drop_warmup_rows_from_tables, series.DROP_WARMUP_ROWS_SQL),
    "feature_matrix": (series.feature_matrix_from_tables, series.FEATURE_MATRIX_SQL),
    "ml_table": (series.ml_table_from_tables, series.ML_TABLE_SQL),
    "ml_table_pure_asof": (series.ml_table_pure_asof_from_tables, series.ML_TABLE_PURE_ASOF_SQL),
    "time_split": (holdout.time_split_from_tables, holdout.TIME_SPLIT_SQL),
    "split_counts": (holdout.split_counts_from_tables, holdout.SPLIT_COUNTS_SQL),
    "distinct_tanks": (holdout.distinct_tanks_from_tables, holdout.DISTINCT_TANKS_SQL),
    "class_index": (holdout.class_index_from_tables, holdout.CLASS_INDEX_SQL),
    "class_weights": (holdout.class_weights_from_tables, holdout.CLASS_WEIGHTS_SQL),
    "class_counts_by_split": (holdout.class_counts_by_split_from_tables, holdout.CLASS_COUNTS_BY_SPLIT_SQL),
    "accuracy": (holdout.accuracy_from_tables, holdout.ACCURACY_SQL),
    "macro_f1": (holdout.macro_f1_from_tables, holdout.MACRO_F1_SQL),
    "confusion_matrix": (holdout.confusion_matrix_from_tables, holdout.CONFUSION_MATRIX_SQL),
    "classification_report": (holdout.classification_report_from_tables, holdout.CLASSIFICATION_REPORT_SQL),
    "majority_class_baseline": (holdout.majority_class_baseline_from_tables, holdout.MAJORITY_CLASS_BASELINE_SQL),
    "tank_coverage": (holdout.tank_coverage_from_tables, holdout.TANK_COVERAGE_SQL),
}

# Jobs also checked on the tables with nulls, repeated rows and repeated keys.
ODD = ["clean_readings", "quarantine_rows", "cleaning_audit", "ml_table", "tank_coverage", "label_vocabulary"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, sf001), duck_rows(sf001, sql))


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, odd), duck_rows(odd, sql))


def test_approx_distinct_within_five_percent(spark, sf001):
    row = holdout.approx_distinct_tanks_from_tables(spark, sf001).first()
    exact_clean = len(duck_rows(sf001, f"{cleaning.CLEAN_READINGS_SQL.replace('SELECT * FROM clean', 'SELECT DISTINCT tank_id FROM clean')}"))
    exact_ml = len(duck_rows(sf001, series.ML_TABLE_SQL.replace(f"SELECT {series.sqlparts.ML_COLUMNS} FROM ml", "SELECT DISTINCT tank_id FROM ml")))
    assert abs(row.approx_reporting - exact_clean) <= 0.05 * exact_clean
    assert abs(row.approx_ml - exact_ml) <= 0.05 * exact_ml
