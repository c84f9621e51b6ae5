"""Jobs for the two baselines: the damped bias model and popularity by listener count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from spinrank.functions.columns import DEFAULT_SEED, TIE_DECIMALS, rounded_sort_key
from spinrank.models import bias
from spinrank.models.bias import DAMPING, BiasModel
from spinrank.operators.chart import Chart
from spinrank.operators.metrics import CUTOFF, LIST_LENGTH, compute_ideal_dcg
from spinrank.operators.pairs import (
    filter_by_users,
    pairs_by_user,
    users_of,
    filter_valid_rows,
)
from spinrank.operators.sampling import draw_share
from spinrank.plans.common import (
    fill_missing_held_out_splits,
    publish_results,
    read_user_histories,
    read_pairs,
    read_partitioned_pairs,
    materialize_pairs,
)
from spinrank.runtime import (
    Stopwatch,
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_folder,
    releases_scratch,
)
from spinrank.sources.records import records_to_dataframe
from spinrank.sources.tables import (
    HELD_OUT_SPLITS,
    SPLITS,
    TEST,
    TRAIN,
    read_split,
    read_splits,
)

ALGORITHM = "bias"


@releases_scratch
def bias_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    damping: float = DAMPING,
) -> DataFrame:
    """Fit and save the bias model: a global mean plus per-track and per-user biases."""
    (train,) = materialize_pairs(spark, data_dir, [TRAIN])
    return (
        BiasModel.fit(train, damping)
        .save(resolve_output_folder(spark, out_dir, "bias_fit"))
        .rows()
    )


@releases_scratch
def bias_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of training pairs and their mean play count, the model's intercept."""
    mean = try_divide(F.sum("plays"), count("*")).alias("global_mean")
    return read_pairs(spark, data_dir, TRAIN).agg(count("*").alias("pairs"), mean)


@releases_scratch
def bias_items(
    spark: SparkSession, data_dir: str, *, damping: float = DAMPING
) -> DataFrame:
    """Return each track's bias: the damped mean offset of its play counts from the global mean."""
    return BiasModel.fit(read_pairs(spark, data_dir, TRAIN), damping).tracks


@releases_scratch
def bias_users(
    spark: SparkSession, data_dir: str, *, damping: float = DAMPING
) -> DataFrame:
    """Return each user's bias: the damped mean residual after the global mean and track biases."""
    (train,) = materialize_pairs(spark, data_dir, [TRAIN])
    return BiasModel.fit(train, damping).users


@releases_scratch
def bias_score_pairs(
    spark: SparkSession, data_dir: str, *, damping: float = DAMPING
) -> DataFrame:
    """Predict the play count of every held-out pair, including cold-start users and tracks."""
    held_out = read_splits(spark, data_dir, HELD_OUT_SPLITS)
    histories = materialize(read_user_histories(spark, data_dir, users_of(held_out)))
    model = BiasModel.fit(
        read_partitioned_pairs(spark, data_dir, TRAIN), damping, histories
    )
    return model.score(materialize(pairs_by_user(held_out)))


@releases_scratch
def bias_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = DAMPING,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the top ``k`` unseen tracks for every test user, including cold-start users."""
    users = users_of(filter_valid_rows(read_split(spark, data_dir, TEST)))
    histories = materialize(read_user_histories(spark, data_dir, users))
    model = BiasModel.fit(read_pairs(spark, data_dir, TRAIN), damping, histories)
    return model.recommend(users, histories, k).select(
        lit(ALGORITHM).alias("algorithm"), "*"
    )


class _GradedEvaluator:
    """Evaluates track rankings on one held-out split, materializing the shared inputs once."""

    def __init__(self, train: DataFrame, truth: DataFrame, k: int):
        self._truth, self._k = truth, k
        self._ideals = materialize(compute_ideal_dcg(truth))
        self._heard = materialize(filter_by_users(train, self._ideals))

    def means(self, chart: Chart) -> dict:
        """Return the number of users with recommendations, mean precision and mean graded NDCG."""
        recommendations = chart.lists(self._ideals, self._heard, self._k)
        user_metrics = recommendations.scorecard(self._truth).graded_metrics(
            self._ideals
        )
        mean_metrics = user_metrics.agg(
            count("*").alias("users"),
            avg(col("hits") / col("list_length")).alias("precision"),
            avg("ndcg").alias("ndcg"),
        )
        return mean_metrics.first().asDict()


@releases_scratch
def bias_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    damping: float = DAMPING,
    k: int = LIST_LENGTH,
    fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the bias model, rank unseen tracks per test user, and report precision and graded NDCG.

    Writes ``model`` and ``results``; the latter includes the load time and the combined training
    and evaluation time. ``fraction`` is the fraction of each split's rows to sample first.
    """
    folder = resolve_output_folder(spark, out_dir, "bias_experiment")

    def load_split(split: str) -> DataFrame:
        df = read_split(spark, data_dir, split)
        sampled = df if fraction == 1 else draw_share(df, fraction, seed)
        return materialize(pairs_by_user(sampled))

    with Stopwatch() as load_timer:
        train, test = map_concurrently(spark, load_split, [TRAIN, TEST])
    with Stopwatch() as train_timer:
        model = BiasModel.fit(train, damping)
        evaluator, ranking, _ = run_concurrently(
            spark,
            lambda: _GradedEvaluator(train, test, k),
            model.chart,
            lambda: model.save(f"{folder}/model"),
        )
        mean_metrics = evaluator.means(ranking)
    timings = {"load_s": load_timer.seconds, "train_s": train_timer.seconds}
    schema = """algorithm string, users bigint, precision double, ndcg double,
        load_s double, train_s double"""
    results = publish_results(
        spark, folder, [{"algorithm": ALGORITHM} | mean_metrics | timings], schema
    )
    return results.drop(*timings)


@releases_scratch
def bias_damping_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    dampings: Sequence[int] = (0, 5, 25, 125),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Tune the damping by graded NDCG on validation, and evaluate only the best value on test."""
    if not dampings or any(damping != int(damping) for damping in dampings):
        raise ValueError(f"dampings must be one or more whole numbers, not {dampings}")
    train, validation, test = materialize_pairs(spark, data_dir, SPLITS)
    totals = materialize(bias.track_totals(train))
    mean, _ = bias.global_mean(totals)
    evaluator = _GradedEvaluator(train, validation, k)

    def evaluate_damping(damping: int) -> dict:
        ranking = Chart.by(totals, rounded_sort_key(bias.track_bias(mean, damping)))
        ndcg = evaluator.means(ranking)["ndcg"]
        return {
            "damping": damping,
            "chart": ranking,
            "valid_ndcg": ndcg,
            "chosen": False,
        }

    records = map_concurrently(spark, evaluate_damping, sorted(set(map(int, dampings))))
    best_record = max(
        records, key=lambda record: round(record["valid_ndcg"] or 0.0, TIE_DECIMALS)
    )
    test_metrics = _GradedEvaluator(train, test, k).means(best_record["chart"])
    best_record.update(chosen=True, test_ndcg=test_metrics["ndcg"])
    schema = "damping int, valid_ndcg double, chosen boolean, test_ndcg double"
    return records_to_dataframe(spark, records, schema)


@releases_scratch
def most_listened_experiment(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH, cutoff: int = CUTOFF
) -> DataFrame:
    """Rank unseen tracks by listener count and evaluate them with the factor models' metrics."""
    totals = bias.track_totals(read_partitioned_pairs(spark, data_dir, TRAIN))
    ranking, truth = run_concurrently(
        spark,
        lambda: Chart.by(totals, col("pairs")),
        lambda: materialize(
            pairs_by_user(read_splits(spark, data_dir, HELD_OUT_SPLITS))
        ),
    )
    users = users_of(truth)
    recommendations = ranking.lists(
        users, materialize(read_user_histories(spark, data_dir, users)), k
    )
    return fill_missing_held_out_splits(
        recommendations.scorecard(truth, ["split"]).summary(cutoff), "users"
    )
