from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spinrank import runtime
from spinrank.files import Location
from spinrank.operators.encoding import IdIndex
from spinrank.operators.pairs import LeakageError
from spinrank.plans import indexing, preparation, runs, runs_sql
from spinrank.sources import snapshots, upserts
from spinrank.sources.tables import SPLITS, SchemaError, read_split, read_splits
from spinrank.sources.upserts import TableSpec, UpsertStore
from tests import datasets
from tests.helpers import (
    Stopped,
    assert_same_rows,
    fail_on_call,
    collect_row_counts,
    run_sql,
)


def test_publish_exposes_latest_version_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for size in range(1, 7):
        snapshots.publish(str(tmp_path), {"numbers": spark.range(size)}, {"size": size})
        snapshot = snapshots.load(spark, str(tmp_path))
        assert snapshot.version == snapshot.properties["size"] == size
        assert snapshot.read("numbers").count() == size
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_uncommitted_write_is_not_visible(spark, out_dir, monkeypatch):
    fail_on_call(monkeypatch, Location, "rename_to", 1)
    with pytest.raises(Stopped):
        snapshots.publish(out_dir, {"numbers": spark.range(9)})
    with pytest.raises(FileNotFoundError):
        snapshots.load(spark, out_dir)
    assert snapshots.publish_table(out_dir, "numbers", spark.range(2)).count() == 2


def test_compaction_merges_small_segments_and_skips_a_large_one(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_SEGMENTS", 3)
    store = UpsertStore(
        spark, out_dir, {"sums": TableSpec("id bigint, n bigint", ["id"], {"n": F.sum})}
    )
    store.upsert({"sums": spark.range(50_000).withColumn("n", lit(1))})
    (large_segment,) = snapshots.load(spark, out_dir).segments["sums"]
    for _ in range(6):
        store.upsert({"sums": spark.range(2).withColumn("n", lit(1))})
    segments = snapshots.load(spark, out_dir).segments["sums"]
    assert segments[0] == large_segment and len(segments) <= 3
    assert collect_row_counts(store.read("sums").select("n")) == {(1,): 49_998, (7,): 2}


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"user_id": ["u"], "count": ["1"]}), tmp_path / "plays_train.parquet"
    )
    with pytest.raises(
        SchemaError, match="count is string, not bigint; column track_id is missing"
    ):
        read_split(spark, str(tmp_path), "train")


def test_load_splits_maps_custom_column_names_for_downstream_jobs(
    spark, tmp_path, out_dir
):
    source = pa.table(
        {"song": ["t", "t"], "n": pa.array([1, 2], pa.int32()), "who": ["u", "u"]}
    )
    for split in SPLITS:
        pq.write_table(source, tmp_path / f"taste_{split}.parquet")
    column_mapping = {"user_column": "who", "item_column": "song", "rating_column": "n"}
    clean_df = preparation.load_splits(
        spark, str(tmp_path), out_dir, prefix="taste", **column_mapping
    )
    assert set(collect_row_counts(clean_df)) == {
        (split, "u", "t", 3, 2) for split in SPLITS
    }
    assert preparation.drop_low_counts(spark, out_dir).collect() == [("u", "t", 3)]


def test_load_splits_reconciles_row_counts_and_is_idempotent(spark, odd_dir, out_dir):
    preparation.load_splits(spark, odd_dir, out_dir)
    clean_df = preparation.load_splits(spark, odd_dir, out_dir)
    snapshot = snapshots.load(spark, out_dir)
    rejected_rows = snapshot.read("quarantine").collect()
    assert {row.reason for row in rejected_rows} == {
        "null_user",
        "null_track",
        "bad_count",
    }
    split_counts = Counter(dict(clean_df.groupBy("split").sum("source_rows").collect()))
    split_counts.update(row.split for row in rejected_rows)
    assert split_counts == dict(
        read_splits(spark, odd_dir).groupBy("split").count().collect()
    )
    partition_dirs = Path(out_dir, *snapshot.segments["clean_pairs"]).glob("split=*")
    assert {path.name for path in partition_dirs} == {
        f"split={split}" for split in SPLITS
    }


def test_strict_leakage_check_passes_only_disjoint_splits(spark, odd_dir, tmp_path):
    with pytest.raises(LeakageError):
        preparation.split_leakage(spark, odd_dir, strict=True)
    train = datasets.plays(u={"a": 1})
    held_out = datasets.plays(u={"b": 1})
    disjoint_dir = datasets.write_tables(
        tmp_path, plays_train=train, plays_validation=held_out, plays_test=held_out
    )
    assert preparation.split_leakage(spark, disjoint_dir, strict=True).isEmpty()


def test_extend_index_preserves_existing_codes_and_is_idempotent(
    spark, odd_dir, out_dir
):
    original_df = indexing.index_by_frequency(spark, odd_dir, out_dir).drop("pairs")
    encoded_df = indexing.apply_index(spark, odd_dir, index_dir=out_dir)
    assert_same_rows(encoded_df, indexing.apply_index(spark, odd_dir))
    extended_df = indexing.extend_index(spark, odd_dir, out_dir)
    assert_same_rows(extended_df.filter("NOT is_new").drop("is_new"), original_df)
    assert_same_rows(indexing.extend_index(spark, odd_dir, out_dir), extended_df)


def test_interaction_matrix_is_stored_with_its_id_index(spark, odd_dir, out_dir):
    indexing.interaction_matrix(spark, odd_dir, out_dir)
    index_df = IdIndex.load(spark, out_dir).rows().drop("pairs")
    assert_same_rows(index_df, indexing.index_shared(spark, odd_dir))


def test_run_results_are_independent_of_log_batching_and_replay(
    spark, odd_dir, tmp_path, out_dir
):
    tables = datasets.make_edge_case_tables()
    for batch_id, offset in enumerate([2, 0, 1, 0]):
        score_rows = tables["run_scores"][offset::3]
        data_dir = datasets.write_tables(
            tmp_path / str(batch_id), runs=tables["runs"], run_scores=score_rows
        )
        results_df = runs.run_results(spark, data_dir, out_dir)
    assert_same_rows(results_df, run_sql(runs_sql.FINAL_RESULTS, odd_dir))


def test_scratch_tables_are_written_to_the_shared_folder(spark):
    (file,) = runtime.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert runtime.get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file() -> Location:
        return Location(spark, runtime.materialize(spark.range(3)).inputFiles()[0])

    unscoped_file = create_scratch_file()
    with runtime.scratch_scope():
        scoped_files = runtime.run_concurrently(
            spark, create_scratch_file, create_scratch_file
        )
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_shared_folder_must_be_configured_on_a_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_spark)


def test_finished_job_retains_only_scratch_tables_referenced_by_its_result(spark):
    @runtime.releases_scratch
    def job():
        scratch_dfs.extend(runtime.materialize(spark.range(size)) for size in (3, 0, 5))
        return scratch_dfs[0].union(scratch_dfs[1])

    scratch_dfs = []
    assert job().count() == 3
    file_exists = [
        Location.of_uri(spark, df.inputFiles()[0]).exists() for df in scratch_dfs
    ]
    assert file_exists == [True, True, False]


def test_query_plan_is_validated_before_materializing(spark):
    with pytest.raises(AssertionError, match="the plan holds"):
        runtime.materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
