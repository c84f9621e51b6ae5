import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinrank.functions import selection
from spinrank.functions.selection import Ranking, lower_bounds, rank_cells, rank_tile
from spinrank.operators.pairs import of_users, users_of
from spinrank.search.exact import Holdout, top_tracks
from tests import brute_force
from tests.helpers import rows_of


def entries_of(lists: dict[str, list[str]]) -> dict[tuple, int]:
    """Each (user, rank, track) once, in the form of ``rows_of``."""
    return {
        (u, rank, t): 1
        for u, tracks in lists.items()
        for rank, t in enumerate(tracks, start=1)
    }


def hits_of(lists: dict[str, list[str]], truth) -> dict[tuple, int]:
    return {entry: 1 for entry in entries_of(lists) if entry[::2] in truth}


@given(st.integers(0, 10_000), st.integers(1, 90), st.integers(1, 12))
def test_selection_equals_a_stable_sort(seed, columns, k):
    chance = np.random.default_rng(seed)
    levels = chance.choice(
        [-np.inf, -1.5, 0.0, 0.25, *chance.normal(size=seed % 30).round(3)],
        (5, columns),
    )
    scores = levels + chance.uniform(-1e-12, 1e-12, levels.shape)
    cells, ranks = rank_cells(
        scores, lower_bounds(scores, k) - 2e-9, Ranking(k, decimals=9)
    )
    expected = [
        (row * columns + column, rank)
        for row, values in enumerate(levels)
        for rank, column in enumerate(np.argsort(-values, kind="stable")[:k], start=1)
        if values[column] > -np.inf
    ]
    assert list(zip(cells, ranks)) == expected


@pytest.mark.parametrize("band_users", [selection.BAND_USERS, 3])
@given(st.integers(0, 10_000), st.integers(1, 150), st.integers(1, 6), st.booleans())
def test_pruning_within_a_tile_loses_nothing(band_users, seed, size, k, wanted_only):
    chance = np.random.default_rng(seed)

    def vectors(count):
        values = chance.integers(-3, 4, (count, 4)) / chance.choice(
            [1, 8, 64], (count, 1)
        )
        return {str(n): row for n, row in enumerate(values)}

    users, tracks = vectors(20), vectors(size)
    pairs = [(user, track) for user in users for track in tracks]
    heard, wanted = (
        {p for p in pairs if chance.random() < rate} for rate in chance.random(2)
    )
    requests = [
        {"user_id": u, "vector": [*x, 1], "floor": -np.inf} for u, x in users.items()
    ]
    for marked, flag in ((heard, False), (wanted, True)):
        requests += [
            {"user_id": user, "track_id": track, "wanted": flag}
            for user, track in marked
        ]
    shelf = [{"track_id": t, "vector": [*y[:-1], 1, y[-1]]} for t, y in tracks.items()]
    tables = (pa.Table.from_struct_array(pa.array(rows)) for rows in (requests, shelf))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(selection, "BAND_USERS", band_users)
        found = rank_tile(*tables, Ranking(k, 9, wanted_only)).to_pylist()

    lists = brute_force.top_lists(users, tracks, k, heard)
    entries = {
        (row["user_id"], e["rank"], e["track_id"]): 1
        for row in found
        for e in row["entries"]
    }
    assert entries == (hits_of(lists, wanted) if wanted_only else entries_of(lists))
