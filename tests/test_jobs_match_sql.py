"""Every job with a DuckDB statement returns the same rows as that statement.

Runs on the smallest tables and on the odd copy (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from compare import check, duckdb_over
from labelwise.plans import collision, exports, logger, occupancy, weather, wine
from labelwise.streaming import readings as streams
from labelwise.streaming import weather as weather_streams

JOBS = [
    (occupancy.train_test_split, occupancy.TRAIN_TEST_SPLIT_SQL),
    (occupancy.split_size_report, occupancy.SPLIT_SIZES_SQL),
    (occupancy.class_balance_by_split, occupancy.CLASS_BALANCE_BY_SPLIT_SQL),
    (occupancy.class_counts, occupancy.CLASS_COUNTS_SQL),
    (occupancy.gaussian_fit, occupancy.GAUSSIAN_FIT_SQL),
    (occupancy.gaussian_holdout, occupancy.GAUSSIAN_HOLDOUT_SQL),
    (occupancy.gaussian_by_room_holdout, occupancy.GAUSSIAN_BY_ROOM_HOLDOUT_SQL),
    (occupancy.kfold, occupancy.KFOLD_SQL),
    (occupancy.repeated_holdout, occupancy.REPEATED_HOLDOUT_SQL),
    (occupancy.learning_curve, occupancy.LEARNING_CURVE_SQL),
    (occupancy.knn_holdout, occupancy.KNN_HOLDOUT_SQL),
    (occupancy.knn_k_sweep, occupancy.KNN_K_SWEEP_SQL),
    (occupancy.dedup, occupancy.DEDUP_SQL),
    (occupancy.late_report, occupancy.LATE_READINGS_SQL),
    (occupancy.late_share_by_day, occupancy.LATE_SHARE_BY_DAY_SQL),
    (occupancy.mixed_holdout, occupancy.MIXED_HOLDOUT_SQL),
    (wine.split_leakage, wine.SPLIT_LEAKAGE_SQL),
    (occupancy.gap_fill, occupancy.GAP_FILL_SQL),
    (occupancy.occupancy_spells, occupancy.SPELLS_SQL),
    (occupancy.rooms_in_use, occupancy.ROOMS_IN_USE_SQL),
    (occupancy.measurement_drift, occupancy.DRIFT_SQL),
    (collision.signal_separation, collision.SIGNAL_SEPARATION_SQL),
    (collision.gaussian_scores, collision.GAUSSIAN_SCORES_SQL),
    (collision.gaussian_predictions, collision.GAUSSIAN_PREDICT_SQL),
    (collision.gaussian_holdout, collision.GAUSSIAN_HOLDOUT_SQL),
    (collision.gaussian_kfold, collision.GAUSSIAN_KFOLD_SQL),
    (collision.neighbors, collision.KNN_JOIN_SQL),
    (collision.knn_predictions, collision.KNN_PREDICT_SQL),
    (collision.knn_holdout, collision.KNN_HOLDOUT_SQL),
    (collision.knn_k_sweep, collision.KNN_K_SWEEP_SQL),
    (collision.classifier_comparison, collision.CLASSIFIER_COMPARISON_SQL),
    (collision.input_validation, collision.INPUT_VALIDATION_SQL),
    (collision.keyed_vectors, collision.KEYED_VECTORS_SQL),
    (collision.limit_rows, collision.LIMIT_ROWS_SQL),
    (collision.sequential_split, collision.SEQUENTIAL_HOLDOUT_SQL),
    (collision.sample_fraction, collision.SAMPLE_FRACTION_SQL),
    (collision.knn_sampled_holdout, collision.KNN_SAMPLED_HOLDOUT_SQL),
    (collision.scaled_knn_holdout, collision.SCALED_KNN_HOLDOUT_SQL),
    (wine.quarantine, wine.QUARANTINE_SQL),
    (wine.file_summary, wine.FILE_SUMMARY_SQL),
    (wine.delimited_text_scan, wine.DELIMITED_TEXT_SCAN_SQL),
    (wine.strip_header_rows, wine.STRIP_HEADER_ROWS_SQL),
    (wine.labeled_vectors, wine.LABELED_VECTORS_SQL),
    (wine.gnb_holdout, wine.GNB_HOLDOUT_SQL),
    (wine.gnb_confusion_counts, wine.GNB_CONFUSION_SQL),
    (wine.tagged_merge, wine.TAGGED_MERGE_SQL),
    (wine.colour_gnb_holdout, wine.COLOUR_HOLDOUT_SQL),
    (wine.white_feature_stats, wine.WHITE_FEATURE_STATS_SQL),
    (wine.red_unpivot, wine.RED_UNPIVOT_SQL),
    (wine.grade_knn_holdout, wine.GRADE_KNN_HOLDOUT_SQL),
    (weather.distinct_labels, weather.DISTINCT_LABELS_SQL),
    (weather.attribute_counts, weather.ATTRIBUTE_COUNTS_SQL),
    (weather.model_table, weather.MODEL_TABLE_SQL),
    (weather.scores, weather.SCORES_SQL),
    (weather.predictions, weather.PREDICTIONS_SQL),
    (weather.outcomes, weather.OUTCOMES_SQL),
    (weather.holdout, weather.HOLDOUT_SQL),
    (weather.kfold, weather.KFOLD_SQL),
    (weather.normalised_holdout, weather.NORMALISED_HOLDOUT_SQL),
    (weather.station_holdout, weather.STATION_HOLDOUT_SQL),
    (logger.scan_strings, logger.SCAN_STRINGS_SQL),
    (logger.parse, logger.PARSE_SQL),
    (logger.quarantine, logger.QUARANTINE_SQL),
    (logger.file_summary, logger.FILE_SUMMARY_SQL),
    (logger.export_scoring, logger.EXPORT_SCORING_SQL),
    (exports.export_readings, exports.EXPORT_READINGS_SQL),
    (exports.strip_metadata, exports.STRIP_METADATA_SQL),
    (streams.dedup_to_table, streams.DEDUP_SQL),
    (streams.hourly_occupancy, streams.HOURLY_OCCUPANCY_SQL),
    (streams.gaussian_fit_stream, streams.GAUSSIAN_FIT_SQL),
    (streams.occupancy_scoring, streams.OCCUPANCY_SCORING_SQL),
    (streams.occupancy_daily_accuracy, streams.DAILY_ACCURACY_SQL),
    (weather_streams.categorical_counts_stream, weather_streams.CATEGORICAL_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("job,sql", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in JOBS])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    check(job(spark, folder), con, sql, job.__name__)


def test_incremental_merge_matches_sql(spark, small_dir):
    check(exports.incremental_merge(spark, small_dir), duckdb_over(small_dir), exports.INCREMENTAL_MERGE_SQL)
