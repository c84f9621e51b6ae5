"""Approximate top-k search in which similar users share a shortlist of candidate tracks.

It runs within the tiles of the exact search, so it needs no extra pass over the data. Each tile
clusters its users with k-means. The track shard is scored once per centroid instead of once per
user, and each user is scored only against their cluster's shortlist. Shortlists are sized to reach
the target recall on a sample of probe users, and extended for users with many excluded tracks. A
disjoint sample of users is searched both exactly and approximately to measure recall and run time.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Accumulator
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame

from spinrank.functions.columns import DEFAULT_SEED, TIE_DECIMALS
from spinrank.functions.selection import (
    Lists,
    Ranking,
    Tile,
    best_entries,
    exact_lists,
    split_user_batches,
    tighten_score_thresholds,
)
from spinrank.models.factors import FactorModel
from spinrank.search.exact import Shelves, search

KMEANS_ITERATIONS = 5
# Small tiles use fewer probe users, whose exact search would otherwise cancel out the speedup.
USERS_PER_PROBE = 16
MIN_PROBES = 16
# Score each track as if the centroid were shifted this many standard deviations towards it.
OPTIMISM_FACTOR = 1.5


@dataclass(frozen=True)
class ShortlistConfig:
    """Settings for user clustering and shortlist sizing.

    There is one centroid per ``users_per_centre`` users, so the cluster count scales with the
    users. Shortlists hold at least ``length`` tracks per shard (1.25 * k by default) and grow as
    needed to reach ``recall``. Each tile calibrates the length on up to ``probes`` users and
    measures recall on a disjoint sample of up to the same size.
    """

    users_per_centre: int = 64
    length: int | None = None
    recall: float = 0.95
    probes: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.users_per_centre < 1 or self.probes < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                f"the counts must be positive, and recall between 0 and 1: {self}"
            )


class RecallStats(NamedTuple):
    """Search statistics summed over all tiles.

    ``visits`` counts user-tile pairs, of which ``measured`` were sampled to measure recall.
    ``due`` counts the entries in the sample's exact top-k lists, and ``found`` the recalled ones.
    """

    visits: float
    shortlisted: float
    cells_scored: float
    approximate_s: float
    measured: float
    due: float
    found: float
    exact_s: float

    def report(self) -> dict:
        """Return summary metrics. Both timings are task CPU seconds for the measured user count."""
        visits = self.visits or 1
        return {
            "users": round(self.measured),
            "shortlist_length": round(self.shortlisted / visits),
            "cells_scored": round(self.cells_scored),
            "recall": self.found / self.due if self.due else None,
            "exact_s": self.exact_s,
            "approximate_s": self.approximate_s * self.measured / visits,
        }


class ApproximateSearchResult:
    """Approximate top-k recommendations and their recall statistics.

    ``lists`` have the same length and score precision as those from ``recommend_top_tracks``.
    """

    def __init__(
        self, model: FactorModel, k: int, exclude: DataFrame, settings: ShortlistConfig
    ):
        initial_stats = np.zeros(len(RecallStats._fields))
        sc = exclude.sparkSession.sparkContext
        self._sums = sc.accumulator(initial_stats, AddingAccumulatorParam(0.0))
        ranking = Ranking(
            k, TIE_DECIMALS, search=partial(_search_tile, settings, self._sums)
        )
        self.lists = search(model.users, Shelves.of(model), ranking, exclude)

    def audit(self) -> RecallStats:
        """Return the accumulated statistics. Call only after ``lists`` has been computed."""
        return RecallStats(*self._sums.value.tolist())


class _UserClusters:
    """A k-means clustering of the users in a tile."""

    def __init__(self, tile: Tile, seed_indices: np.ndarray):
        user_factors = tile.users[:, :-2]
        track_factors = tile.tracks[:, :-2]
        centroids = user_factors[seed_indices]
        for _ in range(KMEANS_ITERATIONS):
            self.of_user = np.argmax(
                user_factors @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1
            )
            sizes = np.maximum(1, np.bincount(self.of_user, minlength=len(centroids)))
            sums = [
                np.bincount(self.of_user, values, len(centroids))
                for values in user_factors.T
            ]
            centroids = np.column_stack(sums) / sizes[:, None]
        squared_errors = ((user_factors - centroids[self.of_user]) ** 2).mean(axis=1)
        std_devs = np.sqrt(
            np.bincount(self.of_user, squared_errors, len(centroids)) / sizes
        )
        # An extra dimension boosts high-norm tracks, whose scores gain the most when a user
        # deviates from the centroid.
        self._centres = np.column_stack(
            [centroids, OPTIMISM_FACTOR * std_devs, np.ones(len(centroids))]
        )
        self._tracks = np.ascontiguousarray(
            np.vstack([track_factors.T, tile.norms, tile.tracks[:, -1]])
        )

    def ratings(self, cluster_id: int) -> np.ndarray:
        return self._centres[cluster_id] @ self._tracks

    def depths(self, lists: Lists) -> np.ndarray:
        """Return each entry's rank when tracks are ordered by the score of its user's centroid."""
        ranks = []
        for user, tracks in zip(
            lists.users, np.split(lists.tracks, lists.lengths.cumsum())
        ):
            scores = self.ratings(self.of_user[user])
            top_scores = np.sort(scores[scores >= scores[tracks].min(initial=np.inf)])
            ranks.append(len(top_scores) - np.searchsorted(top_scores, scores[tracks]))
        return np.concatenate(ranks)


def _search_tile(
    settings: ShortlistConfig, sums: Accumulator, tile: Tile, ranking: Ranking
) -> Iterator[Lists]:
    start_time = time.process_time()
    num_users = len(tile.users)
    shuffled_users = np.random.default_rng(settings.seed).permutation(num_users)
    num_probes = min(
        settings.probes,
        max(MIN_PROBES, num_users // USERS_PER_PROBE),
        (num_users + 1) // 2,
    )
    clusters = _UserClusters(
        tile, shuffled_users[-math.ceil(num_users / settings.users_per_centre) :]
    )
    ranks = clusters.depths(
        Lists.joined(exact_lists(tile, ranking, shuffled_users[:num_probes]))
    )
    required_length = (
        math.ceil(np.quantile(ranks, settings.recall)) if len(ranks) else 0
    )
    length = max(
        required_length, ranking.k, settings.length or ranking.k + ranking.k // 4
    )
    lists = Lists.joined(_search_shortlists(tile, clusters, length, ranking))
    elapsed_s = time.process_time() - start_time

    totals = (
        num_users,
        num_users * min(length, len(tile.tracks)),
        tile.cells_scored,
        elapsed_s,
    )
    sums.add(
        np.array(
            [
                *totals,
                *_measure_recall(
                    tile, lists, shuffled_users[num_probes : 2 * num_probes], ranking
                ),
            ]
        )
    )
    yield lists


def _search_shortlists(
    tile: Tile, clusters: _UserClusters, length: int, ranking: Ranking
) -> Iterator[Lists]:
    excluded_counts = tile.excluded.counts
    is_heavy_user = excluded_counts > min(length - ranking.k, length // 10)
    for cluster_id in np.unique(clusters.of_user):
        negated_scores = -clusters.ratings(cluster_id)
        in_cluster = clusters.of_user == cluster_id
        for user_mask in (in_cluster & ~is_heavy_user, in_cluster & is_heavy_user):
            size = min(
                len(negated_scores),
                length + excluded_counts[user_mask & is_heavy_user].max(initial=0),
            )
            if user_mask.any():
                tracks = np.argpartition(negated_scores, size - 1)[:size]
                score_users = tile.scorer(tracks)
                for users in split_user_batches(np.flatnonzero(user_mask), size):
                    scores = score_users(users)
                    thresholds = tighten_score_thresholds(
                        tile.floors[users], scores, ranking
                    )
                    yield best_entries(tile, users, tracks, scores, thresholds, ranking)


def _measure_recall(
    tile: Tile, lists: Lists, users: np.ndarray, ranking: Ranking
) -> tuple:
    """Return (users measured, exact entries, hits, exact search seconds) for the given users.

    An entry is a hit if it matches or exceeds the lowest score in the user's exact list.
    """
    if len(users) == 0:
        return 0, 0, 0, 0.0
    start_time = time.process_time()
    exact = Lists.joined(exact_lists(tile, ranking, users))
    elapsed_s = time.process_time() - start_time
    min_scores = np.full(len(tile.users), np.inf)
    np.minimum.at(
        min_scores, exact.users.repeat(exact.lengths), exact.scores - ranking.tie_width
    )
    num_hits = np.count_nonzero(
        lists.scores >= min_scores[lists.users].repeat(lists.lengths)
    )
    return len(users), len(exact.scores), num_hits, elapsed_s
