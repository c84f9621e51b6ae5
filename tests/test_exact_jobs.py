"""Compare jobs that have an exact result with their naive reference SQL."""

import pytest

from spinrank.plans import (
    baselines,
    baselines_sql,
    evaluation,
    evaluation_sql,
    indexing,
    indexing_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    runs,
    runs_sql,
    updates,
    updates_sql,
)
from spinrank.streaming import jobs as streams
from spinrank.streaming import jobs_sql as streams_sql
from tests.helpers import assert_same_rows, assert_scalable_plan, run_sql

REFERENCE_SQL_BY_JOB = {
    preparation.load_splits: preparation_sql.CLEAN_PAIRS,
    preparation.canonical_columns: preparation_sql.VALID_TRAINING_ROWS,
    preparation.union_splits: preparation_sql.ALL_SPLIT_ROWS,
    preparation.distinct_users: preparation_sql.USERS_PER_SPLIT,
    preparation.overlap_users: preparation_sql.USER_ACTIVITY,
    preparation.split_leakage: preparation_sql.LEAKED_PAIRS,
    preparation.filter_to_users: preparation_sql.VALIDATION_USER_HISTORIES,
    preparation.drop_low_counts: preparation_sql.REPEATEDLY_PLAYED_PAIRS,
    preparation.confidence_weights: preparation_sql.CONFIDENCE_WEIGHTS,
    updates.merge_play_updates: updates_sql.MERGED_PLAYS,
    profiling.split_quality_report: profiling_sql.QUALITY_REPORT,
    profiling.matrix_shape: profiling_sql.MATRIX_SHAPE,
    profiling.cold_start_report: profiling_sql.COLD_START_SUMMARY,
    indexing.index_by_frequency: indexing_sql.ID_INDEX_BY_FREQUENCY,
    indexing.apply_index: indexing_sql.INDEXED_PAIRS,
    indexing.index_shared: indexing_sql.SHARED_ID_INDEX,
    indexing.extend_index: indexing_sql.EXTENDED_ID_INDEX,
    indexing.interaction_matrix: indexing_sql.MATRIX_ENTRIES,
    baselines.bias_fit: baselines_sql.BIAS_MODEL,
    baselines.bias_global_mean: baselines_sql.GLOBAL_MEAN,
    baselines.bias_items: baselines_sql.TRACK_BIASES,
    baselines.bias_users: baselines_sql.USER_BIASES,
    baselines.bias_score_pairs: baselines_sql.PREDICTED_PLAYS,
    baselines.bias_recommend: baselines_sql.BIAS_RECOMMENDATIONS,
    baselines.bias_experiment: baselines_sql.BIAS_METRICS,
    baselines.bias_damping_selection: baselines_sql.DAMPING_SCORES,
    baselines.most_listened_experiment: baselines_sql.MOST_LISTENED_METRICS,
    evaluation.exclude_seen: evaluation_sql.UNSEEN_ENTRIES,
    evaluation.recommendation_lists: evaluation_sql.LIST_ARRAYS,
    evaluation.truth_lists: evaluation_sql.GROUND_TRUTH_ARRAYS,
    evaluation.pair_with_truth: evaluation_sql.LISTS_WITH_GROUND_TRUTH,
    evaluation.label_hits: evaluation_sql.LABELLED_ENTRIES,
    evaluation.mean_average_precision: evaluation_sql.AVERAGE_PRECISIONS,
    evaluation.ndcg_at_k: evaluation_sql.BINARY_NDCGS,
    evaluation.precision_at_k: evaluation_sql.PRECISIONS_AT_K,
    evaluation.list_precision: evaluation_sql.LIST_PRECISIONS,
    evaluation.graded_ndcg: evaluation_sql.GRADED_NDCGS,
    evaluation.compare_algorithms: evaluation_sql.PAIRED_DIFFERENCES,
    evaluation.metrics_by_history_size: evaluation_sql.METRICS_BY_HISTORY_SIZE,
    evaluation.catalog_coverage: evaluation_sql.CATALOG_COVERAGE,
    runs.run_results: runs_sql.FINAL_RESULTS,
    runs.early_stop: runs_sql.EARLY_STOPPING_POINTS,
    runs.select_best_run: runs_sql.BEST_RUNS_PER_SWEEP,
    streams.stream_play_counts: streams_sql.PLAY_COUNTS,
    streams.stream_bias_tracks: streams_sql.TRACK_BIASES,
    streams.stream_daily_track_plays: streams_sql.DAILY_PLAYS,
    streams.stream_list_hits: streams_sql.LIST_HITS,
    streams.stream_refresh_recommendations: streams_sql.REFRESHED_LISTS,
}
# These jobs truncate recommendation lists at 500 tracks, so testing the limit needs a larger catalog.
JOBS_WITH_LONG_LISTS = [
    baselines.bias_recommend,
    baselines.bias_experiment,
    baselines.most_listened_experiment,
]


def assert_matches_sql(spark, job, data_dir):
    result = job(spark, data_dir)
    assert_same_rows(result, run_sql(REFERENCE_SQL_BY_JOB[job], data_dir))
    assert_scalable_plan(result)


@pytest.mark.parametrize("job", JOBS_WITH_LONG_LISTS)
def test_list_truncation_matches_sql(spark, job, medium_dir):
    assert_matches_sql(spark, job, medium_dir)
