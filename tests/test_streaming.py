"""Batch cuts, arrival order and restarts must not change what a stream or a merge leaves behind."""

import random
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spinrank.files import Location
from spinrank.plans import updates_sql
from spinrank.plans.indexing import extend_index
from spinrank.plans.updates import TrainingTable, merge_play_updates
from spinrank.runtime import JobPool
from spinrank.sources import parted, snapshots, upserts
from spinrank.sources.origins import StaleStateError
from spinrank.sources.upserts import UpsertStore
from spinrank.streaming import jobs, jobs_sql
from tests import brute_force, datasets
from tests.helpers import (
    Stopped,
    assert_same_rows,
    fail_on_call,
    collect_row_counts,
    run_sql,
)

REFERENCE_SQL_BY_STREAM = {
    jobs.stream_play_counts: jobs_sql.PLAY_COUNTS,
    jobs.stream_bias_tracks: jobs_sql.TRACK_BIASES,
    jobs.stream_daily_track_plays: jobs_sql.DAILY_PLAYS,
    jobs.stream_list_hits: jobs_sql.LIST_HITS,
    jobs.stream_refresh_recommendations: jobs_sql.REFRESHED_LISTS,
}


class Inbox:
    """An input folder whose play_updates gain one file per delivery."""

    def __init__(self, folder: Path):
        self.data_dir = str(folder)
        self._updates = folder / "play_updates.parquet"
        self._updates.mkdir(parents=True)
        tables = datasets.make_edge_case_tables()
        self.pending = tables.pop("play_updates")
        random.Random(1).shuffle(self.pending)
        for name, rows in tables.items():
            pq.write_table(
                datasets.to_arrow_table(name, rows), folder / f"{name}.parquet"
            )

    def deliver(self, rows: list[tuple]) -> None:
        name = f"{len(list(self._updates.iterdir()))}.parquet"
        # A running stream ignores the file until it is complete and has its final name.
        pq.write_table(
            datasets.to_arrow_table("play_updates", rows), self._updates / f"_{name}"
        )
        (self._updates / f"_{name}").rename(self._updates / name)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(tmp_path / "in")


def fail_after_next_upsert(monkeypatch) -> None:
    """The table then has the batch, but the stream's checkpoint does not know it."""
    upsert = UpsertStore.upsert

    def upsert_and_stop(*arguments):
        upsert(*arguments)
        raise Stopped("after the upsert")

    monkeypatch.setattr(UpsertStore, "upsert", upsert_and_stop)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_stream_survives_stops_before_and_after_a_commit(
    spark, job, inbox, out_dir, monkeypatch
):
    def run():
        return job(spark, inbox.data_dir, out_dir, files_per_batch=1)

    monkeypatch.setattr(upserts, "MAX_SEGMENTS", 3)
    inbox.deliver(inbox.pending[0::4])
    assert_same_rows(run(), run_sql(REFERENCE_SQL_BY_STREAM[job], inbox.data_dir))
    for part in (1, 2, 3, 1):
        inbox.deliver(inbox.pending[part::4])
    with monkeypatch.context() as stopping, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_after_next_upsert(stopping)
        run()
    with monkeypatch.context() as stopping, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_on_call(stopping, Location, "rename_to", 1)
        run()
    assert_same_rows(run(), run_sql(REFERENCE_SQL_BY_STREAM[job], inbox.data_dir))


def test_invalid_updates_are_quarantined_once_with_a_reason(spark, inbox, out_dir):
    reports = [
        (None, 1, None),
        ("u", 1, None),
        ("u", 0, "t"),
        ("u", None, "t"),
        ("u", 2, "t"),
    ]
    rows = [
        (number, *report, None, datasets.START_TIME)
        for number, report in enumerate(reports)
    ]
    inbox.deliver(rows)
    inbox.deliver(rows)
    counts = jobs.stream_play_counts(spark, inbox.data_dir, out_dir, files_per_batch=1)
    assert counts.collect() == [("u", "t", 2, 1, None)]
    rejected = UpsertStore(spark, out_dir, jobs.PLAY_COUNTS_SPECS).read("quarantine")
    reasons = [row.reason for row in sorted(rejected.collect())]
    assert reasons == ["null_user", "null_track", "bad_count", "bad_count"]


def test_a_late_play_revises_only_its_own_date(spark, inbox, out_dir):
    first = datasets.START_TIME
    second = datasets.START_TIME + timedelta(days=1)
    inbox.deliver([(1, "u", 1, "t", first, first), (2, "u", 1, "t", second, second)])
    jobs.stream_daily_track_plays(spark, inbox.data_dir, out_dir)
    inbox.deliver([(3, "u", 5, "t", first, second)])
    days = jobs.stream_daily_track_plays(spark, inbox.data_dir, out_dir)
    assert set(collect_row_counts(days)) == {
        (first.date(), "t", 6, 1, 1),
        (second.date(), "t", 1, 1, 0),
    }
    last_written = Path(
        out_dir, snapshots.load(spark, out_dir).segments["daily_plays"][-1]
    )
    assert [path.name for path in last_written.glob("play_date=*")] == [
        "play_date=2024-03-01"
    ]


def test_a_running_stream_takes_files_as_they_arrive(spark, inbox, out_dir):
    store = UpsertStore(spark, out_dir, jobs.PLAY_COUNTS_SPECS)
    deadline = time.monotonic() + 120
    with JobPool(spark, 1) as background:
        running = background.submit(
            lambda: jobs.stream_play_counts(
                spark, inbox.data_dir, out_dir, interval="1 second"
            )
        )
        for batch in range(2):
            inbox.deliver([(batch, "u", 2, "t", None, datasets.START_TIME)])
            while (
                store.properties().get("batch") != batch and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert running.done() and store.read("play_counts").collect() == [
        ("u", "t", 4, 2, None)
    ]


def test_tables_without_their_checkpoint_are_refused_rather_than_doubled(
    spark, inbox, tmp_path
):
    inbox.deliver(inbox.pending)
    jobs.stream_play_counts(spark, inbox.data_dir, tmp_path / "whole")
    shutil.copytree(
        tmp_path / "whole", tmp_path / "bare", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(StreamingQueryException, match="another stream checkpoint"):
        jobs.stream_play_counts(spark, inbox.data_dir, tmp_path / "bare")


def test_a_stopped_merge_stays_readable_and_a_rerun_completes_it(
    spark, odd_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as stopping, pytest.raises(Stopped):
        # The origin, the training plays and one batch are committed first.
        fail_on_call(stopping, Location, "rename_to", 4)
        merge_play_updates(spark, odd_dir, out_dir)
    halfway = TrainingTable(spark, out_dir).read().collect()
    from_training = {row[:2]: row.plays - row.added_plays for row in halfway}
    assert {p: n for p, n in from_training.items() if n} == brute_force.load_pairs(
        odd_dir, "train"
    )
    assert any(row.added_plays for row in halfway)

    expected = run_sql(updates_sql.MERGED_PLAYS, odd_dir)
    assert_same_rows(merge_play_updates(spark, odd_dir, out_dir, batches=2), expected)
    assert_same_rows(merge_play_updates(spark, odd_dir, out_dir, batches=1), expected)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_bias_tracks,
        jobs.stream_list_hits,
        jobs.stream_refresh_recommendations,
    ],
    ids=lambda job: job.__name__,
)
def test_a_one_user_batch_reads_a_small_part_of_the_static_tables(
    spark, job, inbox, out_dir, monkeypatch
):
    monkeypatch.setattr(parted, "PART_ROWS", 5)
    inbox.deliver(inbox.pending[:3])
    job(spark, inbox.data_dir, out_dir)
    update = (
        10**6,
        datasets.USERS[5],
        1,
        datasets.TRACKS[9],
        None,
        datasets.START_TIME,
    )
    batch = spark.createDataFrame(datasets.to_arrow_table("play_updates", [update]))
    # Every part but the user's is spoiled on purpose, so that reading it would be an error.
    for folder in (tables := list(Path(out_dir, "static").iterdir())):
        stored = snapshots.load(spark, str(folder)).properties
        table = parted.PartedTable(batch, stored["origin"]["keys"], stored["parts"])
        own = f"part={batch.select(table.part).first()[0]}"
        others = [
            file for file in folder.glob("*/*/*/*.parquet") if file.parent.name != own
        ]
        assert len(others) >= 4
        for file in others:
            file.write_bytes(b"spoiled")
    inbox.deliver([update])
    result = job(spark, inbox.data_dir, out_dir)
    assert_same_rows(result, run_sql(REFERENCE_SQL_BY_STREAM[job], inbox.data_dir))
    assert {snapshots.load(spark, str(folder)).version for folder in tables} == {1}


@pytest.mark.parametrize(
    "job",
    [merge_play_updates, extend_index, jobs.stream_bias_tracks],
    ids=lambda job: job.__name__,
)
def test_a_folder_started_from_other_training_plays_is_refused(
    spark, job, tmp_path, out_dir
):
    first, copy, other = (
        datasets.write_tables(tmp_path / name, plays_train=[("u", count, "t")] * 2)
        for name, count in (("first", 1), ("copy", 1), ("other", 2))
    )
    assert_same_rows(job(spark, first, out_dir).toArrow(), job(spark, copy, out_dir))
    with pytest.raises(StaleStateError, match="other training data"):
        job(spark, other, out_dir)
