"""Check results against hand-computed values and Spark's built-in RankingMetrics and StringIndexer."""

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.mllib.evaluation import RankingMetrics
from spinrank.plans import baselines, evaluation, indexing
from spinrank.plans.common import read_pairs
from tests import datasets


def test_bias_model_matches_hand_computed_values(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path,
        plays_train=datasets.plays(
            u1={"a": 5, "b": 1},
            u2={"a": 3, "c": 2},
            u3={"a": 1, "b": 2, "d": 10},
            u4={"e": 8},
        ),
        plays_test=datasets.plays(
            u1={"d": 1}, u3={"c": 6, "e": 2}, u4={"a": 1, "b": 4, "d": 2}
        ),
    )
    track_biases = {"a": -3 / 8, "b": -5 / 7, "c": -1 / 3, "d": 1, "e": 2 / 3}
    user_biases = {"u1": -51 / 392, "u2": -55 / 168, "u3": 61 / 448, "u4": 5 / 9}
    model = {row.id: row.value for row in baselines.bias_fit(spark, data_dir).collect()}
    assert model == pytest.approx({"all": 4} | track_biases | user_biases)
    recommendations = sorted(baselines.bias_recommend(spark, data_dir, k=3).collect())
    assert "".join(row.track_id for row in recommendations) == "dec" + "ec" + "dca"
    result = baselines.bias_experiment(spark, data_dir, k=3).first()
    assert result[1:] == pytest.approx((3, 0.666667, 0.798922), abs=1e-6)


def test_ranking_metrics_match_hand_computed_values(spark, tmp_path):
    predictions = {"u1": "123", "u2": "45", "u3": "678"}
    ground_truth = {"u1": "1378", "u2": "5", "u3": "9"}
    data_dir = datasets.write_tables(
        tmp_path,
        rec_lists=[
            ("x", user, track, None, 10 * i)
            for user in predictions
            for i, track in enumerate(predictions[user])
        ],
        plays_validation=[
            (user, 1, track) for user in ground_truth for track in ground_truth[user]
        ],
    )

    def collect_user_scores(job, **options):
        return [row[-2] for row in sorted(job(spark, data_dir, **options).collect())]

    assert collect_user_scores(evaluation.mean_average_precision) == pytest.approx(
        [5 / 12, 1 / 2, 0]
    )
    assert collect_user_scores(evaluation.ndcg_at_k, cutoff=3) == pytest.approx(
        [0.703918, 0.630930, 0], abs=1e-6
    )
    assert collect_user_scores(evaluation.precision_at_k, cutoff=3) == pytest.approx(
        [2 / 3, 1 / 3, 0]
    )


def test_mean_metrics_match_mllib(spark, small_dir):
    paired_df = evaluation.pair_with_truth(spark, small_dir).filter(
        "algorithm = 'taste'"
    )
    mllib_metrics = RankingMetrics(
        paired_df.select("predicted", "actual").rdd.map(tuple)
    )
    jobs = (
        evaluation.mean_average_precision,
        evaluation.ndcg_at_k,
        evaluation.precision_at_k,
    )
    actual_means = [
        job(spark, small_dir).filter("algorithm = 'taste'").first()[-1] for job in jobs
    ]
    assert actual_means == pytest.approx(
        [
            mllib_metrics.meanAveragePrecision,
            mllib_metrics.ndcgAt(20),
            mllib_metrics.precisionAt(20),
        ]
    )


def test_frequency_index_matches_string_indexer(spark, small_dir):
    indexer = StringIndexer(inputCol="track_id").fit(
        read_pairs(spark, small_dir, "train")
    )
    index_df = (
        indexing.index_by_frequency(spark, small_dir)
        .filter("kind = 'track'")
        .orderBy("idx")
    )
    assert [row.id for row in index_df.collect()] == indexer.labels
