"""Ranking one tile of users against one shelf of tracks, inside a task. See ``search.scoring``.

A user's vector ends with (bias, 1) and a track's with (1, bias), so that a dot product is a whole
score. A cell of a score matrix is named by its flat position.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinrank.functions.matrices import positions_in, to_matrix

# Scores computed at a time: few enough to stay in the processor's cache.
SCORES_PER_STEP = 250_000
MIN_USERS_PER_STEP = 16
# The most promising tracks, this many list lengths of them, are scored first to find a floor.
HEAD_FACTOR = 8
# So many users of similar length share one order of the shelf.
BAND_USERS = 512
# More groups give a tighter lower bound, and make it dearer to find.
GROUPS_PER_ENTRY = 4
# A track is ruled out only if it falls short by more than ties and rounding errors could make up.
PRUNING_MARGIN = 1e-8

LISTS_SCHEMA = (
    "user_id string, entries array<struct<rank: int, track_id: string, score: double>>"
)
LABELLED_SCHEMA = LISTS_SCHEMA.replace(">>", ", hit: boolean>>")
_ENTRY = pa.struct(
    [("rank", pa.int32()), ("track_id", pa.string()), ("score", pa.float64())]
)
_LISTS = pa.schema([("user_id", pa.string()), ("entries", pa.list_(_ENTRY))])


class Lists(NamedTuple):
    """Some ``users`` of a tile, the ``lengths`` of their lists, and those lists end to end."""

    users: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    tracks: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: Iterator["Lists"]) -> "Lists":
        return cls(*map(np.concatenate, zip(*parts)))


class Ranking(NamedTuple):
    """Lists of the ``k`` best tracks. Scores equal to ``decimals`` places tie and go by track id.

    With ``wanted_only``, a list keeps only its wanted entries, at their ranks in the whole list.
    A wanted pair that brings its own score may lie on any shelf. It always gets an entry, whose
    rank is one more than the tracks of this shelf that beat it, counted up to ``k``.

    Otherwise such a pair must lie on another shelf, and competes for a place in the list. With
    ``last_only``, a list keeps only its entry of rank ``k``, if it has one. With ``labelled``,
    the finished lists go through ``label_hits`` with the wanted pairs that bring no score.

    ``search`` replaces the exact search within a tile.
    """

    k: int
    decimals: int | None
    wanted_only: bool = False
    search: Callable[["Tile", "Ranking"], Iterator[Lists]] | None = None
    last_only: bool = False
    labelled: bool = False

    @property
    def tie_width(self) -> float:
        """Scores that differ by more than this cannot tie."""
        return 0.0 if self.decimals is None else 2 * 10.0**-self.decimals


class Marks:
    """Marked tracks by user."""

    def __init__(self, users: np.ndarray, tracks: np.ndarray, user_count: int):
        self.order = np.argsort(users, kind="stable")
        self.tracks = tracks[self.order]
        self.counts = np.bincount(users, minlength=user_count)
        self._ends = self.counts.cumsum()

    def of(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each mark of ``users``: the user's place among them, and the mark's number."""
        counts = self.counts[users]
        rows = np.repeat(np.arange(len(users)), counts)
        return rows, (self._ends[users] - counts.cumsum())[rows] + np.arange(len(rows))


class Tile:
    """Users and tracks, each numbered in the order of their ids, and the marks between them."""

    def __init__(self, users: pa.Table, shelf: pa.Table, marks: list[pa.Table]):
        users = users.sort_by("user_id")
        shelf = shelf.sort_by("track_id")
        self.user_ids = users["user_id"].combine_chunks()
        self.track_ids = shelf["track_id"].combine_chunks()
        self.users = to_matrix(users["vector"])
        self.tracks = to_matrix(shelf["vector"])
        self.floors = users["floor"].fill_null(-np.inf).to_numpy()
        self.norms = _norms(self.tracks)
        self.cells_scored = 0

        rows = np.concatenate(
            [positions_in(part["user_id"], self.user_ids) for part in marks]
        )
        wanted = np.concatenate([part["wanted"].to_numpy() for part in marks]) & (
            rows >= 0
        )
        scores = np.concatenate([_own_scores(part) for part in marks])
        self._admit_guests(marks)
        tracks = np.concatenate(
            [positions_in(part["track_id"], self.track_ids) for part in marks]
        )
        on_shelf = (rows >= 0) & (tracks >= 0) & (tracks < len(self.tracks))
        excluded = on_shelf & ~wanted
        wanted = wanted & (on_shelf | ~np.isnan(scores))
        self.excluded = Marks(rows[excluded], tracks[excluded], len(users))
        self.wanted = Marks(rows[wanted], tracks[wanted], len(users))
        self.own_scores = scores[wanted][self.wanted.order]

    def _admit_guests(self, marks: list[pa.Table]) -> None:
        """Numbers the scored tracks of other shelves after this one's, and orders all by id."""
        for part in marks:
            scored = part["track_id"].filter(~np.isnan(_own_scores(part)))
            scored = scored.cast(pa.string()).unique()
            guests = scored.filter(pc.invert(pc.is_in(scored, self.track_ids)))
            self.track_ids = pa.concat_arrays([self.track_ids, guests])
        self.id_order = np.arange(len(self.tracks))
        if len(self.track_ids) > len(self.tracks):
            self.id_order = pc.rank(self.track_ids).to_numpy().astype(np.int64)

    def scorer(self, tracks: np.ndarray) -> Callable[..., np.ndarray]:
        """Gives some users' scores of ``tracks``, and minus infinity for excluded pairs.

        Given a matrix to fill, it scores as many of the tracks as fit, from place ``first`` on.
        """
        vectors = self.tracks.take(tracks, axis=0).T
        places = np.full(len(self.tracks), -1, np.int32)
        places[tracks] = np.arange(len(tracks))

        def score(
            users: np.ndarray, out: np.ndarray | None = None, first: int = 0
        ) -> np.ndarray:
            width = len(tracks) if out is None else out.shape[1]
            scores = np.matmul(
                self.users[users], vectors[:, first : first + width], out=out
            )
            rows, marks = self.excluded.of(users)
            columns = places[self.excluded.tracks[marks]] - first
            scored = (columns >= 0) & (columns < width)
            scores[rows[scored], columns[scored]] = -np.inf
            self.cells_scored += scores.size
            return scores

        return score


def _own_scores(marks: pa.Table) -> np.ndarray:
    if "score" not in marks.column_names:
        return np.full(len(marks), np.nan)
    return marks["score"].fill_null(np.nan).to_numpy()


def rank_tile(
    requests: pa.Table, shelf: pa.Table, ranking: Ranking, *more_marks: pa.Table
) -> pa.Table:
    """One row of ``LISTS_SCHEMA`` per user. ``requests`` holds both the users and their marks."""
    users = requests.filter(requests["wanted"].is_null())
    if users.num_rows == 0 or shelf.num_rows == 0:
        return _LISTS.empty_table()
    tile = Tile(
        users, shelf, [requests.filter(requests["wanted"].is_valid()), *more_marks]
    )
    parts = (ranking.search or exact_lists)(tile, ranking)
    if not ranking.wanted_only:
        parts = (_with_guests(tile, part, ranking) for part in parts)
    if ranking.last_only:
        parts = (_last_entries(part, ranking.k) for part in parts)
    lists = Lists.joined(parts)
    fields = [
        lists.ranks.astype(np.int32),
        tile.track_ids.take(lists.tracks),
        lists.scores,
    ]
    offsets = np.r_[0, lists.lengths.cumsum()].astype(np.int32)
    entries = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, type=_ENTRY)
    )
    return pa.table([tile.user_ids.take(lists.users), entries], schema=_LISTS)


def label_hits(lists: pa.Table, pairs: pa.Table) -> pa.Table:
    """``lists`` as rows of ``LABELLED_SCHEMA``. An entry is a hit if ``pairs`` holds it."""
    users = lists["user_id"].combine_chunks()
    entries = lists["entries"].combine_chunks()
    known_users = pairs["user_id"].unique()
    known_tracks = pairs["track_id"].unique()

    def keys(
        user_ids: pa.Array, repeats: np.ndarray | int, track_ids: pa.Array
    ) -> np.ndarray:
        rows = positions_in(user_ids, known_users).repeat(repeats)
        return rows * (len(known_tracks) + 1) + positions_in(track_ids, known_tracks)

    flat = entries.flatten()
    listed = keys(users, entries.value_lengths().to_numpy(), flat.field("track_id"))
    hits = pa.array(np.isin(listed, keys(pairs["user_id"], 1, pairs["track_id"])))
    names = [*(field.name for field in _ENTRY), "hit"]
    labelled = pa.StructArray.from_arrays([*flat.flatten(), hits], names)
    entries = pa.ListArray.from_arrays(entries.offsets, labelled)
    return pa.table({"user_id": users, "entries": entries})


def _with_guests(tile: Tile, lists: Lists, ranking: Ranking) -> Lists:
    """Merges the users' scored tracks of other shelves into their lists."""
    rows, marks = tile.wanted.of(lists.users)
    is_guest = tile.wanted.tracks[marks] >= len(tile.tracks)
    if not is_guest.any():
        return lists
    rows = np.append(np.arange(len(lists.users)).repeat(lists.lengths), rows[is_guest])
    tracks = np.append(lists.tracks, tile.wanted.tracks[marks[is_guest]])
    scores = np.append(lists.scores, tile.own_scores[marks[is_guest]])
    order, positions = _list_order(rows, scores, tile.id_order[tracks], ranking)
    listed = order[positions < ranking.k]
    ranks = positions[positions < ranking.k] + 1
    lengths = np.bincount(rows[listed], minlength=len(lists.users))
    return Lists(lists.users, lengths, ranks, tracks[listed], scores[listed])


def _last_entries(lists: Lists, k: int) -> Lists:
    last = lists.ranks == k
    lengths = lists.lengths // k
    return Lists(
        lists.users, lengths, lists.ranks[last], lists.tracks[last], lists.scores[last]
    )


def in_steps(users: np.ndarray, tracks: int) -> list[np.ndarray]:
    step = max(MIN_USERS_PER_STEP, SCORES_PER_STEP // tracks)
    return [users[start : start + step] for start in range(0, len(users), step)]


def exact_lists(
    tile: Tile, ranking: Ranking, users: np.ndarray | None = None
) -> Iterator[Lists]:
    """Searches the users in bands of similar length, which can skip the same tracks."""
    users = np.arange(len(tile.users)) if users is None else users
    users = users[np.argsort(_norms(tile.users[users]))]
    for start in range(0, len(users), BAND_USERS):
        yield from _search_band(tile, users[start : start + BAND_USERS], ranking)


def _search_band(tile: Tile, users: np.ndarray, ranking: Ranking) -> Iterator[Lists]:
    """Scores the head of the shelf, and then on to the last track that could reach its floor.

    The shelf is put in the band's order once, so that no step has to gather vectors.
    """
    tracks = np.argsort(
        -(_norms(tile.users[users]).mean() * tile.norms + tile.tracks[:, -1])
    )
    head = (
        HEAD_FACTOR * ranking.k
        if 2 * HEAD_FACTOR * ranking.k < len(tracks)
        else len(tracks)
    )
    norms = tile.norms[tracks[head:]]
    biases = tile.tracks[tracks[head:], -1]
    score = tile.scorer(tracks)
    steps = in_steps(users, len(tracks))
    select = _wanted_entries if ranking.wanted_only else best_entries
    room = np.empty(len(steps[0]) * len(tracks))
    for some in steps:
        scores = head_scores = score(some, np.empty((len(some), head)))
        floors = raised_floors(tile.floors[some], scores, ranking)
        needed = floors - PRUNING_MARGIN * (1 + np.abs(floors)) - tile.users[some, -2]
        hopeful = np.flatnonzero(
            _norms(tile.users[some]).max() * norms + biases >= needed.min()
        )
        if len(hopeful):
            scores = room[: len(some) * (head + hopeful[-1] + 1)].reshape(len(some), -1)
            scores[:, :head] = head_scores
            score(some, scores[:, head:], first=head)
            floors = np.maximum(
                floors, raised_floors(tile.floors[some], scores, ranking)
            )
        yield select(tile, some, tracks[: scores.shape[1]], scores, floors, ranking)


def raised_floors(
    floors: np.ndarray, scores: np.ndarray, ranking: Ranking
) -> np.ndarray:
    """Per row, a score below which nothing is listed, and nothing ties with what is."""
    floors = floors - PRUNING_MARGIN * np.abs(floors)
    return np.maximum(floors, lower_bounds(scores, ranking.k)) - ranking.tie_width


def best_entries(
    tile: Tile,
    users: np.ndarray,
    tracks: np.ndarray,
    scores: np.ndarray,
    floors: np.ndarray,
    ranking: Ranking,
) -> Lists:
    cells, ranks = rank_cells(scores, floors, ranking, tracks)
    rows, columns = np.divmod(cells, len(tracks))
    lengths = np.bincount(rows, minlength=len(users))
    return Lists(users, lengths, ranks, tracks[columns], scores.ravel()[cells])


def _wanted_entries(
    tile: Tile,
    users: np.ndarray,
    tracks: np.ndarray,
    scores: np.ndarray,
    floors: np.ndarray,
    ranking: Ranking,
) -> Lists:
    """Counts the tracks that beat each wanted pair. What scores below them all is not sorted."""
    places = np.full(len(tile.id_order), -1, np.int32)
    places[tracks] = np.arange(len(tracks))
    rows, marks = tile.wanted.of(users)
    wanted = tile.wanted.tracks[marks]
    own_scores = tile.own_scores[marks]
    # The score from this matrix comes first, lest a track beat itself by a rounding error.
    values = np.where(places[wanted] >= 0, scores[rows, places[wanted]], own_scores)

    live = np.flatnonzero((values >= floors[rows]) & (values > -np.inf))
    lowest = np.full(len(users), np.inf)
    np.minimum.at(lowest, rows[live], values[live] - ranking.tie_width)
    is_rival = scores >= lowest[:, None]
    if len(users) > 1 and np.count_nonzero(is_rival) > SCORES_PER_STEP:
        # Users for whom whole shelves tie, as they do for a zero vector, are sorted few at a time.
        halves = slice(len(users) // 2), slice(len(users) // 2, None)
        return Lists.joined(
            _wanted_entries(
                tile, users[half], tracks, scores[half], floors[half], ranking
            )
            for half in halves
        )
    rivals = np.flatnonzero(is_rival)
    rival_rows, rival_columns = np.divmod(rivals, len(tracks))
    order, positions = _list_order(
        np.append(rows[live], rival_rows),
        np.append(values[live], scores.ravel()[rivals]),
        np.append(
            2 * tile.id_order[wanted[live]],
            2 * tile.id_order[tracks[rival_columns]] + 1,
        ),
        ranking,
    )
    is_wanted = order < len(live)
    wanted_before = is_wanted.cumsum() - is_wanted
    beaten_by = positions - (
        wanted_before - wanted_before[np.arange(len(order)) - positions]
    )
    ranks = np.full(len(rows), ranking.k + 1)
    ranks[live[order[is_wanted]]] = np.minimum(beaten_by[is_wanted], ranking.k) + 1

    kept = np.flatnonzero((ranks <= ranking.k) | ~np.isnan(own_scores))
    kept = kept[np.argsort(rows[kept], kind="stable")]
    lengths = np.bincount(rows[kept], minlength=len(users))
    return Lists(users, lengths, ranks[kept], wanted[kept], values[kept])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors[:, :-2], axis=1)


def lower_bounds(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that no cell among the k best falls below.

    The columns are dealt into groups. The k best group maxima are k different cells, so the least
    of them is such a value, and it is found much faster than the k-th best cell itself.
    """
    rows, columns = scores.shape
    if columns <= k:
        return np.full(rows, -np.inf)
    depth = max(1, columns // (GROUPS_PER_ENTRY * k))
    groups = columns // depth
    maxima = scores[:, : depth * groups].reshape(rows, depth, groups).max(axis=1)
    maxima.partition(groups - k, axis=1)
    return maxima[:, groups - k]


def rank_cells(
    scores: np.ndarray,
    floors: np.ndarray,
    ranking: Ranking,
    tracks: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k best finite cells at or above its floor, in list order, and their ranks from 1.

    Among tied cells the lower of the columns' ``tracks`` wins, or else the earlier column.
    """
    cells = np.flatnonzero(
        scores >= np.maximum(floors, np.finfo(np.float64).min)[:, None]
    )
    rows, columns = np.divmod(cells, scores.shape[1])
    ties = columns if tracks is None else tracks[columns]
    order, positions = _list_order(rows, scores.ravel()[cells], ties, ranking)
    listed = positions < ranking.k
    return cells[order[listed]], positions[listed] + 1


def _list_order(
    rows: np.ndarray, scores: np.ndarray, ties: np.ndarray, ranking: Ranking
) -> tuple[np.ndarray, np.ndarray]:
    """The order by row, falling score and tie; and in that order, the positions within the rows."""
    if ranking.decimals is not None:
        scores = np.rint(scores * 10.0**ranking.decimals)
    # Sorting one integer made of row, score level and tie beats a stable sort by three keys.
    levels = np.unique(-scores, return_inverse=True)[1]
    order = np.argsort((rows * len(levels) + levels) * (ties.max(initial=0) + 1) + ties)
    sizes = np.bincount(rows)
    return order, np.arange(len(rows)) - np.repeat(sizes.cumsum() - sizes, sizes)
