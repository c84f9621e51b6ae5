"""Large inputs must be shuffled sparingly without changing results. All test data is synthetic."""

import tracemalloc
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinrank.files import Location
from spinrank.functions.selection import Ranking, rank_tile
from spinrank.models.factors import FactorModel
from spinrank.operators import pairs, skew
from spinrank.operators.pairs import pairs_by_user, aggregate_pairs
from spinrank.runtime import materialize
from spinrank.search import exact, neighbours, scoring
from spinrank.sources import parted, snapshots
from spinrank.streaming.jobs import stream_bias_tracks
from tests.helpers import get_executed_plan, record_calls, collect_row_counts


@pytest.fixture(scope="module")
def plays(spark):
    """Plays for 40 users plus a hot user with a third of the rows, with duplicates and bad rows."""
    user_expr = "IF(id % 3 = 0, 'heavy', string(id % 40)) AS user_id"
    track_expr = "string(int(sqrt(id % 397))) AS track_id"
    return materialize(
        spark.range(600).selectExpr(user_expr, "id % 7 AS count", track_expr)
    )


def reduce_task_sizes(monkeypatch) -> None:
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)


def test_pairs_are_contiguous_for_non_skewed_users(plays, monkeypatch):
    reduce_task_sizes(monkeypatch)
    actual = pairs_by_user(plays).collect()
    assert sorted(actual) == sorted(aggregate_pairs(plays).collect())
    user_runs = [
        user for user, _ in groupby(row.user_id for row in actual) if user != "heavy"
    ]
    assert len(user_runs) == len(set(user_runs)) == 40


def test_rank_tile_memory_is_bounded_when_all_scores_tie():
    tracks = [f"{n:06}" for n in range(131_072)]
    users = [f"{n:02}" for n in range(16)]
    track_block = pa.table(
        {"track_id": tracks, "vector": [[1.0, 1.0, 0.0]] * len(tracks)}
    )
    requests = {
        "user_id": users * 2,
        "vector": [[0.0, 0.0, 1.0]] * 32,
        "floor": pa.nulls(32, pa.float64()),
        "track_id": [None] * 16 + tracks[:16],
        "wanted": [None] * 16 + [True] * 16,
    }
    tracemalloc.start()
    ranked_lists = rank_tile(
        pa.table(requests), track_block, Ranking(20, 9, wanted_only=True)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    ranks = [
        entry["rank"]
        for (entry,) in ranked_lists.sort_by("user_id")["entries"].to_pylist()
    ]
    assert ranks == list(range(1, 17)) and peak_bytes < 100e6


def make_descending_score_model(spark) -> FactorModel:
    """Build a model that ranks tracks 0, 1, 2 and so on for every user."""
    users_df = spark.range(40).selectExpr(
        "string(id) AS user_id", "array(1d) features", "0d bias"
    )
    columns = "string(id) AS track_id", "array(20d - id) features", "0d bias"
    return FactorModel.of(users_df, spark.range(20).selectExpr(*columns))


def test_evaluation_replicates_track_blocks_by_label_count_not_k(
    spark, plays, monkeypatch
):
    monkeypatch.setattr(exact, "MAX_SHELF_TRACKS", 10)
    truth_df = materialize(aggregate_pairs(plays).filter("user_id <> 'heavy'"))
    evaluator = exact.HoldoutEvaluator(truth_df)
    slice_calls = record_calls(monkeypatch, exact, "slices_for")
    hits_df = evaluator.scorecard(make_descending_score_model(spark), 500).hits
    assert hits_df.filter("position = int(track_id) + 1").count() == truth_df.count()
    assert slice_calls and all(num_entries <= 20 for _, num_entries in slice_calls)


def test_large_first_track_block_is_not_collected_for_few_tiles(
    spark, plays, monkeypatch
):
    monkeypatch.setattr(exact, "SMALL_HEAD_TRACKS", 10)
    truth_df = materialize(aggregate_pairs(plays).filter("user_id = '1'"))
    scoring_calls = record_calls(monkeypatch, exact, "score_visits")
    hits_df = (
        exact.HoldoutEvaluator(truth_df)
        .scorecard(make_descending_score_model(spark), 500)
        .hits
    )
    assert (
        hits_df.filter("position = int(track_id) + 1").count() == truth_df.count() > 0
    )
    assert not isinstance(scoring_calls[0][1], pa.Table)


def test_distant_cells_return_only_top_k_candidates(spark, monkeypatch):
    centroids = np.array([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]])
    columns = (
        "string(id) AS track_id",
        "array(cos(id), sin(id)) AS features",
        "0d AS bias",
    )
    tracks_df = spark.range(100).selectExpr(*columns)
    indexed_df = materialize(
        tracks_df.withColumn("cell", neighbours._find_nearest_cells(centroids, 1)[0])
    )
    expected_df = neighbours._find_exact_neighbours(
        neighbours._tracks_as_users(indexed_df), indexed_df, 3
    )
    merge_calls = record_calls(monkeypatch, exact, "best_per_user")
    actual_df = neighbours._visit_cells(indexed_df, centroids, 4, 3)
    assert collect_row_counts(actual_df.drop("score")) == collect_row_counts(
        expected_df.drop("score")
    )
    assert merge_calls[0][0].count() < 100 * 3 * 2


def test_bias_stream_stores_each_user_in_one_bucket(
    spark, odd_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(parted, "PART_ROWS", 60)
    stream_bias_tracks(spark, odd_dir, out_dir)
    stored_df = snapshots.load(spark, f"{out_dir}/static/pairs").read("rows")
    users, buckets = zip(
        *stored_df.select("user_id", parted.BUCKET_COLUMN).distinct().collect()
    )
    assert len(users) == len(set(users)) and len(set(buckets)) > 1


def test_multi_block_search_does_not_materialize_intermediate_lists(spark, monkeypatch):
    monkeypatch.setattr(exact, "MAX_SHELF_TRACKS", 10)
    recs_df = exact.recommend_top_tracks(make_descending_score_model(spark), 12)
    expected = {
        (str(u), i + 1, str(i), 20.0 - i): 1 for u in range(40) for i in range(12)
    }
    assert collect_row_counts(recs_df) == expected
    stored_tables = [pq.read_table(file) for file in recs_df.inputFiles()]
    user_tables = [table for table in stored_tables if "user_id" in table.column_names]
    track_ids = {
        int(track) for table in user_tables for track in table["track_id"].to_pylist()
    }
    assert track_ids == set(range(10, 20))


def test_user_batches_share_one_replica_of_a_later_track_block(
    spark, plays, monkeypatch
):
    monkeypatch.setattr(exact, "MAX_SHELF_TRACKS", 10)
    monkeypatch.setattr(exact, "task_slots", lambda _: 2)
    monkeypatch.setattr(scoring, "MAX_TILE_USERS", 2)
    truth_df = materialize(aggregate_pairs(plays).filter("user_id <> 'heavy'"))
    scoring_calls = record_calls(monkeypatch, exact, "score_visits")
    hits_df = (
        exact.HoldoutEvaluator(truth_df)
        .scorecard(make_descending_score_model(spark), 500)
        .hits
    )
    assert hits_df.filter("position = int(track_id) + 1").count() == truth_df.count()
    assert [num_tiles for _, _, _, num_tiles, *_ in scoring_calls] == [20, 4]


@pytest.fixture
def long_lists(spark):
    """500,000 recommendation rows drawn from 70,000 tracks, in a single partition."""
    track_expr = "left(md5(string(pmod(hash(id), 70000))), 18) AS track_id"
    columns = (
        "string(id DIV 500) AS user_id",
        "int(id % 500) AS rank",
        track_expr,
        "0d AS score",
    )
    return spark.range(0, 500_000, 1, 1).selectExpr(*columns)


def measure_bytes_per_row(df) -> float:
    file_sizes = (
        Location.of_uri(df.sparkSession, file).size() for file in df.inputFiles()
    )
    return sum(file_sizes) / df.count()


@pytest.mark.parametrize("shelf_tracks", [10, 20])
def test_hits_are_labelled_without_an_extra_shuffle(
    spark, plays, shelf_tracks, monkeypatch
):
    monkeypatch.setattr(exact, "MAX_SHELF_TRACKS", shelf_tracks)
    truth_df = aggregate_pairs(plays).select("user_id", "track_id")
    recs_df = exact.recommend_top_tracks(
        make_descending_score_model(spark), 12, truth=truth_df
    )
    truth_pairs = collect_row_counts(truth_df)
    entries = [(str(user), str(track)) for user in range(40) for track in range(12)]
    expected = {
        (u, int(track) + 1, track, (u, track) in truth_pairs): 1 for u, track in entries
    }
    assert collect_row_counts(recs_df.drop("score")) == expected
    assert (
        "Exchange"
        not in get_executed_plan(recs_df).partition("FlatMapGroupsInArrow")[0]
    )
