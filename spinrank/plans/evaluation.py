"""Jobs that clean and evaluate recommendation lists from external recommenders.

A list is one algorithm's distinct tracks for one user, ordered by minimum rank and then track id.
A list is included in a metric only if its user has pairs in the held-out split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from spinrank.operators import metrics
from spinrank.operators.exposure import compute_exposure_metrics
from spinrank.operators.lists import (
    LIST_KEYS,
    RankedLists,
    deduplicate_entries,
    collect_sorted_tracks,
)
from spinrank.operators.metrics import CUTOFF, Scorecard, with_algorithm_mean
from spinrank.operators.pairs import aggregate_pairs, users_of
from spinrank.plans.common import read_user_histories, read_pairs
from spinrank.runtime import releases_scratch
from spinrank.sources.tables import (
    HELD_OUT_SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    read_splits,
    read_table,
)


def _read_lists(spark: SparkSession, data_dir: str) -> RankedLists:
    return RankedLists.from_rows(read_table(spark, data_dir, "rec_lists"))


def _compute_metrics_at_k(
    spark: SparkSession, data_dir: str, split: str, cutoff: int
) -> DataFrame:
    """Compute binary relevance metrics at ``cutoff``, truncating the lists before the join."""
    top_k_lists = _read_lists(spark, data_dir).top(cutoff)
    return Scorecard.of_lists(
        top_k_lists, read_pairs(spark, data_dir, split)
    ).binary_metrics(cutoff)


@releases_scratch
def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove tracks in each user's training history from their lists and renumber the positions."""
    lists = _read_lists(spark, data_dir)
    return lists.without(read_user_histories(spark, data_dir, users_of(lists.owners)))


@releases_scratch
def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the recommendation rows into one ordered array of tracks per algorithm and user."""
    return (
        _read_lists(spark, data_dir)
        .as_arrays()
        .withColumn("list_length", size("track_ids"))
    )


@releases_scratch
def truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's held-out tracks per split as the ground truth for ranking metrics."""
    pairs = aggregate_pairs(read_splits(spark, data_dir, HELD_OUT_SPLITS))
    truth = pairs.groupBy("split", "user_id").agg(
        collect_sorted_tracks().alias("track_ids")
    )
    return truth.withColumn("truth_size", size("track_ids"))


@releases_scratch
def pair_with_truth(
    spark: SparkSession, data_dir: str, *, split: str = VALIDATION
) -> DataFrame:
    """Join each list with its user's held-out tracks, as input for custom ranking metrics."""
    pairs = read_pairs(spark, data_dir, split)
    truth = pairs.groupBy("user_id").agg(collect_sorted_tracks().alias("actual"))
    joined = _read_lists(spark, data_dir).as_arrays().join(truth, "user_id")
    return joined.select(*LIST_KEYS, col("track_ids").alias("predicted"), "actual")


@releases_scratch
def label_hits(spark: SparkSession, data_dir: str, *, split: str = TEST) -> DataFrame:
    """Label each recommended track as a hit or a miss, with its held-out play count as the gain."""
    return _read_lists(spark, data_dir).labelled(read_pairs(spark, data_dir, split))


@releases_scratch
def mean_average_precision(
    spark: SparkSession, data_dir: str, *, split: str = VALIDATION
) -> DataFrame:
    """Compute full-list average precision per user, and its mean (MAP) per algorithm."""
    scorecard = Scorecard.of_lists(
        _read_lists(spark, data_dir), read_pairs(spark, data_dir, split)
    )
    scores = scorecard.binary_metrics().select(
        *LIST_KEYS, "truth_size", "average_precision"
    )
    return with_algorithm_mean(scores, "average_precision", "map")


@releases_scratch
def ndcg_at_k(
    spark: SparkSession, data_dir: str, *, split: str = VALIDATION, cutoff: int = CUTOFF
) -> DataFrame:
    """Compute NDCG at ``cutoff`` with binary gains, per user and per algorithm."""
    scores = _compute_metrics_at_k(spark, data_dir, split, cutoff)
    return with_algorithm_mean(scores.select(*LIST_KEYS, "ndcg"), "ndcg", "mean_ndcg")


@releases_scratch
def precision_at_k(
    spark: SparkSession, data_dir: str, *, split: str = VALIDATION, cutoff: int = CUTOFF
) -> DataFrame:
    """Compute precision at ``cutoff``, per user and per algorithm."""
    scores = _compute_metrics_at_k(spark, data_dir, split, cutoff)
    scores = scores.select(*LIST_KEYS, "hits", "precision")
    return with_algorithm_mean(scores, "precision", "mean_precision")


@releases_scratch
def list_precision(
    spark: SparkSession, data_dir: str, *, split: str = TEST
) -> DataFrame:
    """Compute full-list precision (hits / list length), per user and per algorithm."""
    entries = deduplicate_entries(read_table(spark, data_dir, "rec_lists"))
    scores = metrics.compute_list_precision(entries, read_pairs(spark, data_dir, split))
    return with_algorithm_mean(scores, "precision", "mean_precision")


@releases_scratch
def graded_ndcg(spark: SparkSession, data_dir: str, *, split: str = TEST) -> DataFrame:
    """Compute full-list NDCG with play counts as gains, per user and per algorithm."""
    truth = read_pairs(spark, data_dir, split)
    scorecard = Scorecard.of_lists(_read_lists(spark, data_dir), truth)
    scores = scorecard.graded_metrics(metrics.compute_ideal_dcg(truth))
    return with_algorithm_mean(
        scores.select(*LIST_KEYS, "dcg", "ideal_dcg", "ndcg"), "ndcg", "mean_ndcg"
    )


@releases_scratch
def compare_algorithms(
    spark: SparkSession, data_dir: str, *, split: str = TEST, cutoff: int = CUTOFF
) -> DataFrame:
    """Compare each pair of recommenders on their common users, to assess significance."""
    return metrics.paired_differences(
        _compute_metrics_at_k(spark, data_dir, split, cutoff), cutoff
    )


@releases_scratch
def metrics_by_history_size(
    spark: SparkSession, data_dir: str, *, split: str = TEST, cutoff: int = CUTOFF
) -> DataFrame:
    """Break down each recommender's metrics by the number of tracks in a user's training history.

    ``band`` is that number rounded down to a power of two, or 0 for users absent from training.
    """
    lists = _read_lists(spark, data_dir)
    scores = Scorecard.of_lists(
        lists, read_pairs(spark, data_dir, split)
    ).binary_metrics(cutoff)
    band = expr("shiftleft(1L, length(bin(count(*))) - 1)").alias("band")
    user_bands = (
        read_user_histories(spark, data_dir, users_of(lists.owners))
        .groupBy("user_id")
        .agg(band)
    )
    scores_with_band = scores.join(user_bands, "user_id", "left").fillna(0, "band")
    return scores_with_band.groupBy("algorithm", "band").agg(
        *metrics.metric_means(cutoff)
    )


@releases_scratch
def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's catalog coverage and popularity bias."""
    entries = deduplicate_entries(read_table(spark, data_dir, "rec_lists"))
    catalog = read_table(spark, data_dir, "tracks")
    return compute_exposure_metrics(
        entries, catalog, read_pairs(spark, data_dir, TRAIN)
    )
