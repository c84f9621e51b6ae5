"""Brute-force reference implementations of the models and metrics, using dense matrices."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from spinrank.models.factors import FactorModel

# Maps each ID to its feature vector, with the bias as the last element.
Vectors = dict[str, np.ndarray]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sum_plays(rows: list[dict]) -> Counter:
    """Sum play counts per (user, track), ignoring invalid rows."""
    plays = Counter()
    for row in rows:
        if (
            None not in (row["user_id"], row["track_id"], row["count"])
            and row["count"] > 0
        ):
            plays[row["user_id"], row["track_id"]] += row["count"]
    return plays


def load_pairs(data_dir: str, split: str) -> Counter:
    return sum_plays(table(data_dir, f"plays_{split}"))


def group_tracks_by_user(pairs) -> dict[str, set[str]]:
    tracks_by_user = defaultdict(set)
    for user, track in pairs:
        tracks_by_user[user].add(track)
    return dict(tracks_by_user)


def load_vectors(data_dir: str) -> tuple[Vectors, Vectors]:
    users, tracks = (
        {
            row[f"{kind}_id"]: np.array([*row["features"], row["bias"]])
            for row in table(data_dir, f"{kind}_factors")
        }
        for kind in ("user", "track")
    )
    return users, tracks


def collect_model_vectors(model: FactorModel) -> tuple[Vectors, Vectors]:
    users, tracks = (
        {
            id_: np.array([*features, bias])
            for id_, features, bias in factors_df.collect()
        }
        for factors_df in (model.users, model.tracks)
    )
    return users, tracks


def score(user: np.ndarray, tracks: np.ndarray) -> np.ndarray:
    return tracks[..., :-1] @ user[:-1] + user[-1] + tracks[..., -1]


def compute_top_k_lists(
    users: Vectors, tracks: Vectors, k: int, excluded_pairs=(), decimals=9
) -> dict[str, list[str]]:
    track_ids = sorted(tracks, key=str.encode)
    track_matrix = np.array([tracks[track] for track in track_ids])
    rec_lists = {}
    for user, vector in users.items():
        scores = score(vector, track_matrix)
        order = np.argsort(
            -(scores if decimals is None else scores.round(decimals)), kind="stable"
        )
        rec_lists[user] = [
            track_ids[i] for i in order if (user, track_ids[i]) not in excluded_pairs
        ][:k]
    return rec_lists


def compute_mean_metrics(
    rec_lists: dict[str, list[str]], truth_pairs, cutoff: int = 20
) -> list[float]:
    """Return [user count, MAP, NDCG, precision] over users with both a list and ground truth."""
    user_metrics = []
    for user, relevant in group_tracks_by_user(truth_pairs).items():
        if user in rec_lists:
            hit_ranks = [
                rank
                for rank, track in enumerate(rec_lists[user], start=1)
                if track in relevant
            ]
            top_ranks = [rank for rank in hit_ranks if rank <= cutoff]
            idcg = sum(1 / math.log2(i + 2) for i in range(min(len(relevant), cutoff)))
            avg_precision = sum(
                num_hits / rank for num_hits, rank in enumerate(hit_ranks, start=1)
            ) / len(relevant)
            user_metrics.append(
                [
                    avg_precision,
                    sum(1 / math.log2(rank + 1) for rank in top_ranks) / idcg,
                    len(top_ranks) / cutoff,
                ]
            )
    return [len(user_metrics), *np.mean(user_metrics, axis=0)]


def compute_random_precision(truth_pairs, num_tracks: int) -> float:
    """Return the expected precision of a random ranking of ``num_tracks`` tracks."""
    return len(truth_pairs) / len(group_tracks_by_user(truth_pairs)) / num_tracks


def to_dense_matrix(plays: Counter, users: list[str], tracks: list[str]) -> np.ndarray:
    return np.array(
        [[plays[user, track] for track in tracks] for user in users], dtype=float
    )


def solve_nnls(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimize x'Ax - 2b'x subject to x >= 0 by enumerating every set of non-zero coordinates."""
    free_masks = np.array(list(itertools.product([False, True], repeat=len(rhs))))
    systems = np.where(
        free_masks[:, :, None] & free_masks[:, None, :], matrix, np.eye(len(rhs))
    )
    candidates = np.linalg.solve(systems, (rhs * free_masks)[:, :, None])[:, :, 0]
    feasible = candidates[(candidates >= 0).all(axis=1)]
    return feasible[np.argmax(feasible @ rhs)]


def solve_als_factors(
    plays: np.ndarray, fixed_factors: np.ndarray, reg: float, alpha: float
) -> np.ndarray:
    """Solve for the non-negative factors of each row of ``plays``, given the column factors."""
    factors = []
    for row in plays:
        weighted = fixed_factors.T * (1 + alpha * row)
        ridge = reg * np.count_nonzero(row) * np.eye(fixed_factors.shape[1])
        factors.append(
            solve_nnls(weighted @ fixed_factors + ridge, weighted @ (row > 0))
        )
    return np.array(factors)


def compute_als_loss(
    plays: np.ndarray, users: np.ndarray, tracks: np.ndarray, reg: float, alpha: float
) -> float:
    observed = plays > 0
    weighted_error = ((1 + alpha * plays) * (observed - users @ tracks.T) ** 2).sum()
    return weighted_error + reg * (
        observed.sum(1) @ (users**2).sum(1) + observed.sum(0) @ (tracks**2).sum(1)
    )


def run_logistic_epochs(
    plays: Counter, users: Vectors, tracks: Vectors, alpha: float, epochs: int
) -> dict:
    """Run AdaGrad with learning rate 0.05 and return the parameters per (kind, id).

    Unknown IDs are initialized to zero.
    """
    dim = len(next(iter(users.values())))
    params = defaultdict(lambda: np.zeros(dim))
    params.update({("user", id_): vector for id_, vector in users.items()})
    params.update({("track", id_): vector for id_, vector in tracks.items()})
    grad_sq_sums = defaultdict(lambda: np.ones(dim))
    for _ in range(epochs):
        gradients = defaultdict(lambda: np.zeros(dim))
        for (user, track), count in plays.items():
            x = params["user", user]
            y = params["track", track]
            error = (1 + alpha * count) * (1 / (1 + math.exp(-score(x, y))) - 1)
            gradients["user", user] += error * np.append(y[:-1], 1)
            gradients["track", track] += error * np.append(x[:-1], 1)
        for key, gradient in gradients.items():
            grad_sq_sums[key] += gradient**2
            params[key] = params[key] - 0.05 * gradient / np.sqrt(grad_sq_sums[key])
    return dict(params)
