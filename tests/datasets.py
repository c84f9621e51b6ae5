"""Small input tables for the tests. All IDs, names and values are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinrank.sources.tables import SCHEMAS, SPLITS, STANDARD_LAYOUT

ALL_SCHEMAS = SCHEMAS | {
    STANDARD_LAYOUT.table(split): STANDARD_LAYOUT.schema for split in SPLITS
}
START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
NAN, INFINITY = float("nan"), float("inf")

# Edge-case IDs. The last two sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_IDS = ["", " ", "10", "9", "a", "A", "a ", "x" * 2000, "～", "\U0001f3b5"]
USERS = [f"{n:040x}" for n in range(40)] + [f"{7:040x}\n", *EDGE_CASE_IDS]
TRACKS = [f"TR{n:016d}" for n in range(30)] + [f"TR{3:016d}\n", *EDGE_CASE_IDS]
HOT_TRACK = TRACKS[0]
HEARD_ALL, HEARD_MOST = USERS[:2]


def to_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def plays(**histories: dict[str, int]) -> list[tuple]:
    """Build the rows of a split from ``user={track: count}`` keyword arguments."""
    return [
        (user, n, track)
        for user, tracks in histories.items()
        for track, n in tracks.items()
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables with edge-case data.

    Covers nulls, duplicates, ties, leakage between splits, a hot-key track and users who have
    played every track.
    """
    rng = random.Random(5)
    train = _make_plays(rng, 350, USERS[:-1], TRACKS[:-1])
    train += [(HEARD_ALL, 1, track) for track in TRACKS[:-1]]
    train += [(HEARD_MOST, 2, track) for track in TRACKS[:-4]]
    train += [(rng.choice(USERS[:20]), 1, HOT_TRACK) for _ in range(220)]
    rng.shuffle(train)
    heavy_user_plays = [
        (user, 3, track) for user in (HEARD_ALL, HEARD_MOST) for track in TRACKS[-12:]
    ]
    runs, run_scores = _make_runs(rng)
    return {
        "plays_train": train,
        "plays_validation": _make_plays(
            rng, 120, [*USERS, "newcomer"], [*TRACKS, "fresh"]
        )
        + heavy_user_plays,
        "plays_test": _make_plays(rng, 90, [*USERS, "stranger"], [*TRACKS, "fresh"])
        + heavy_user_plays[::2],
        "play_updates": _updates(rng),
        "tracks": _make_catalog(rng),
        "track_tags": _make_tags(rng),
        "user_factors": _factors(rng, [*USERS[:30], *EDGE_CASE_IDS, "dormant"]),
        "track_factors": _factors(rng, [*TRACKS[:22], *EDGE_CASE_IDS[:-1]]),
        "rec_lists": _make_lists(rng),
        "runs": runs,
        "run_scores": run_scores,
    }


def _make_plays(
    rng: random.Random, num_rows: int, users: list[str], tracks: list[str]
) -> list[tuple]:
    counts = [1] * 9 + [2, 2, 3, 5, 40, 3000, 0, -2, None]
    rows = [
        (rng.choice([*users, None]), rng.choice(counts), rng.choice([*tracks, None]))
        for _ in range(num_rows)
    ]
    return (
        rows
        + rows[: num_rows // 10]
        + [(None, None, None), ("a", 1, None), (None, 1, "a")]
    )


def _updates(rng: random.Random) -> list[tuple]:
    events = _make_plays(rng, 150, [*USERS, "late joiner"], [*TRACKS, "new single"])
    events += [(USERS[5], 1, HOT_TRACK)] * 30 + [
        (HEARD_MOST, 1, track) for track in TRACKS[-4:]
    ]
    rows = []
    for i, event in enumerate(events):
        received_at = START_TIME + timedelta(minutes=30 * (i // 2))
        delay = timedelta(
            hours=rng.choice([0, 0, 1, 30, -30, 24 * 365 * 60]), microseconds=1
        )
        rows.append(
            (
                2**40 + i,
                *event,
                rng.choice([received_at - delay] * 5 + [None]),
                received_at,
            )
        )
    return rows + rng.sample(rows, 40) + rows[:1] * 20


def _make_catalog(rng: random.Random) -> list[tuple]:
    rows = []
    for track in [*TRACKS[1:], "fresh", "never played"]:
        timbre = [rng.gauss(10 * i, i + 1) for i in range(12)]
        invalid_timbres = [
            None,
            [],
            timbre[:5],
            [*timbre, 1.0],
            [None, *timbre[1:]],
            [*timbre[:11], NAN],
        ]
        year = rng.choice([0, None, 1970, 1999, 2020])
        tempo = rng.choice([NAN, INFINITY, None, 90.5, 120.0, 140.25])
        artist = rng.choice([None, "duo", "trio", "solo"])
        timbre = rng.choice([timbre] * 20 + invalid_timbres)
        rows.append(
            (
                track,
                "t",
                artist,
                "n",
                None,
                year,
                rng.uniform(60, 400),
                tempo,
                -7.1,
                timbre,
            )
        )
    return [*rows, ("blank", *[None] * 9)]


def _make_tags(rng: random.Random) -> list[tuple]:
    tags = [
        "rock",
        "Rock",
        " ROCK  ",
        "\trock",
        "soft  rock",
        "Ébène",
        "ДЖАЗ",
        "джаз",
        "",
        "  ",
        None,
    ]
    weights = [None, -1, 0, 1, 7, 50, 100, 2**31 - 1]
    tracks = [*TRACKS, *[HOT_TRACK] * 15]
    return [
        (rng.choice(tracks), rng.choice(tags), rng.choice(weights)) for _ in range(300)
    ]


def _factors(rng: random.Random, ids: list[str]) -> list[tuple]:
    """Build coarsely quantized factors, with zero and duplicate vectors, so many scores tie."""
    vectors = [
        [rng.randint(-4, 4) / rng.choice([4, 32]) for _ in range(10)] for _ in range(14)
    ]
    return [
        (id_, rng.choice([*vectors, [0.0] * 10]), rng.randint(-1, 1) / 4) for id_ in ids
    ]


def _make_lists(rng: random.Random) -> list[tuple]:
    users = [*USERS[:15], *EDGE_CASE_IDS, "unknown", *[HEARD_MOST] * 12]
    tracks = [*TRACKS, None]
    rows = [
        (algorithm, rng.choice(users), rng.choice(tracks), None, rng.randint(-2, 30))
        for algorithm in ["chart"] * 300 + ["Radio"] * 200 + [""] * 100
    ]
    single_entry_lists = [
        ("lonely", HEARD_ALL, TRACKS[-2], 1.0, 1),
        ("hollow", HEARD_ALL, None, 1.0, 1),
    ]
    return rows + rows[:50] + single_entry_lists


def _make_runs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    params = [None, {"rank": 5, "reg": 0.1, "alpha": 1.0}, {"damping": 5.0}]
    runs = [
        (
            run_id,
            run_id % 4,
            "als",
            rng.choice(params),
            START_TIME,
            rng.choice([None, 2.5]),
        )
        for run_id in range(25)
    ]
    scores = [None, NAN, -0.0, 0.0, 0.1, 0.1, 0.2, 0.2, 0.3, 0.4]
    run_scores = []
    for i in range(320):
        run_id = rng.choice([*range(2, 28), *[3] * 12])
        logged_at = START_TIME + timedelta(seconds=i * 7919 % 1000)
        val_score = rng.choice(scores)
        test_score = rng.choice(scores)
        run_scores.append(
            (
                run_id,
                rng.randint(0, 14),
                val_score,
                test_score,
                rng.choice([None, 9.0]),
                logged_at,
            )
        )
    return runs, run_scores + run_scores[:30]
