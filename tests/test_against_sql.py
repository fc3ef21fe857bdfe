"""Check that each job expressible in SQL returns the same rows as its reference query."""

import pytest

from glyphmill.plans import (
    enlargement,
    enlargement_sql,
    evaluation,
    evaluation_sql,
    export,
    export_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    shard_reports,
    shard_reports_sql,
)
from glyphmill.streaming import file_feed, image_feed, streams_sql, weight_feed
from tests.comparing import assert_same_rows, run_sql

SQL_BY_JOB = {
    enlargement.enlarge_dataset: enlargement_sql.TRIPLED_FILES,
    enlargement.enlarge_requested_datasets: enlargement_sql.REQUEST_OUTCOMES,
    enlargement.enlarge_pair: enlargement_sql.DOUBLED_PAIRS,
    enlargement.verify_enlarged_files: enlargement_sql.COPY_CHECKS,
    files.ingest_idx_to_table: files_sql.LOAD_REPORT,
    files.idx_describe: files_sql.FILE_CATALOGUE,
    files.idx_validate_pairs: files_sql.PAIR_CHECKS,
    files.idx_scan_images: files_sql.IMAGE_RECORDS,
    files.idx_scan_labels: files_sql.LABEL_RECORDS,
    files.idx_read_shard_ranges: files_sql.SHARD_RANGES,
    files.load_split: files_sql.SPLITS_BY_SCALE,
    files.refresh_feature_cache: files_sql.CACHE_REFRESH,
    export.idx_write: export_sql.EXPORTED_FILES,
    export.idx_write_pieces_round_trip: export_sql.RECORDS_ACROSS_PARTS,
    preparation.materialize_features: preparation_sql.PREPARED_SAMPLES,
    preparation.normalize_pixels: preparation_sql.NORMALIZED_IMAGES,
    preparation.reshape_images: preparation_sql.IMAGE_MATRICES,
    preparation.one_hot: preparation_sql.ONE_HOT_TARGETS,
    preparation.attach_labels: preparation_sql.LABELLED_IMAGES,
    preparation.validate_samples: preparation_sql.INVALID_SAMPLES,
    preparation.upsert_late_labels: preparation_sql.MERGED_SAMPLES,
    preparation.assign_shards: preparation_sql.EQUAL_SHARDS,
    preparation.assign_shards_keep_remainder: preparation_sql.SHARDS_PER_COLLECTION,
    preparation.shard_class_counts: preparation_sql.CLASSES_PER_SHARD,
    preparation.replicate: preparation_sql.TRIPLED_SAMPLES,
    evaluation.score_idx_files: evaluation_sql.FILE_PREDICTIONS,
    evaluation.predict: evaluation_sql.PREDICTIONS,
    evaluation.evaluate: evaluation_sql.MODEL_METRICS,
    evaluation.evaluate_by_dataset: evaluation_sql.COLLECTION_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_metrics: evaluation_sql.DIGIT_METRICS,
    evaluation.worst_predictions: evaluation_sql.TOP_MISCLASSIFICATIONS,
    shard_reports.average_weights: shard_reports_sql.AVERAGED_WEIGHTS,
    shard_reports.audit_training_rounds: shard_reports_sql.ROUND_AUDIT,
    shard_reports.evaluate_shards: shard_reports_sql.SHARD_METRICS,
    shard_reports.evaluate_round_averages: shard_reports_sql.LEARNING_CURVES,
    shard_reports.shard_divergence: shard_reports_sql.SHARD_DISTANCES,
    shard_reports.round_weight_change: shard_reports_sql.WEIGHT_CHANGES,
    shard_reports.publish_latest_models: shard_reports_sql.LATEST_MODELS,
    file_feed.stream_idx_ingest: streams_sql.INGESTED_RECORDS,
    image_feed.stream_attach_labels: streams_sql.PAIRS_WITHIN_A_WEEK,
    image_feed.stream_predict: streams_sql.ARRIVAL_PREDICTIONS,
    image_feed.stream_daily_metrics: streams_sql.DAILY_METRICS,
    weight_feed.stream_average_weights: streams_sql.COMPLETE_ROUND_AVERAGES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_matches_sql_on_edge_cases_across_partitions(
    spark, handmade, like_a_cluster, job
):
    expected = run_sql(SQL_BY_JOB[job], handmade)
    assert len(expected)
    assert_same_rows(job(spark, handmade).toArrow(), expected)
