import numpy as np
import pytest

from spinrank.plans import exploration
from spinrank.search import neighbours
from tests import brute_force, datasets
from tests.helpers import assert_same_rows, record_calls


def directions_of(vectors: brute_force.Vectors) -> dict[str, np.ndarray]:
    return {
        id_: v[:-1] / np.linalg.norm(v[:-1])
        for id_, v in vectors.items()
        if v[:-1].any()
    }


def assert_neighbours_correct(spark, data_dir, k, **options):
    unit_vectors = directions_of(brute_force.load_vectors(data_dir)[1])
    result_pdf = (
        exploration.similar_tracks(spark, data_dir, k=k, **options)
        .toArrow()
        .to_pandas()
    )
    assert set(result_pdf.track_id) == set(unit_vectors)
    matrix = np.array([*unit_vectors.values()])
    n_neighbours = min(k, len(unit_vectors) - 1)
    recalls = []
    for track_id, entries in result_pdf.sort_values("rank").groupby("track_id"):
        neighbour_ids = list(entries.similar_track_id)
        assert list(entries["rank"]) == list(range(1, n_neighbours + 1))
        assert len({track_id, *neighbour_ids}) == n_neighbours + 1
        cosines = np.array(
            [
                unit_vectors[neighbour_id] @ unit_vectors[track_id]
                for neighbour_id in neighbour_ids
            ]
        )
        np.testing.assert_allclose(entries.similarity, cosines, atol=1e-12)
        sort_keys = [
            (-cosine, neighbour_id.encode())
            for cosine, neighbour_id in zip(cosines.round(9), neighbour_ids)
        ]
        assert sort_keys == sorted(sort_keys)
        recalls.append(
            np.mean(
                cosines
                >= np.sort(matrix @ unit_vectors[track_id])[-n_neighbours - 1] - 1e-9
            )
        )
    assert np.mean(recalls) >= 0.9
    return len(unit_vectors)


def test_neighbour_search_has_high_recall_with_few_probed_cells(
    spark, medium_dir, monkeypatch
):
    calls = record_calls(monkeypatch, neighbours, "_visit_cells")
    assert_neighbours_correct(spark, medium_dir, 20, cell_tracks=30)
    ((_, centroids, n_probes, _),) = calls
    assert n_probes < len(centroids) / 3


def test_nearby_points_in_factor_map_have_similar_features(spark, medium_dir):
    vectors_by_kind = dict(
        zip(("user", "track"), map(directions_of, brute_force.load_vectors(medium_dir)))
    )
    map_pdf = exploration.factor_map(spark, medium_dir).toArrow().to_pandas()
    tracks = map_pdf[map_pdf.kind == "track"]
    points = tracks[["x", "y"]].to_numpy()
    features = np.array([vectors_by_kind["track"][track_id] for track_id in tracks.id])
    assert len(np.unique(points, axis=0)) > 0.9 * len(points)
    for kind, min_similarity in (("track", 0.75), ("user", 0.65)):
        rows = map_pdf[map_pdf.kind == kind]
        similarities = []
        assert sorted(rows.id) == sorted(vectors_by_kind[kind])
        for row in rows.itertuples():
            distances = np.hypot(*(points - [row.x, row.y]).T) + 1e9 * (
                tracks.index == row.Index
            )
            similarities.append(
                (
                    features[np.argsort(distances)[:10]] @ vectors_by_kind[kind][row.id]
                ).mean()
            )
        assert np.mean(similarities) > min_similarity


def test_factor_map_is_labelled_and_deterministic(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path,
        track_factors=[
            ("a", [1.0, 0.0], 0.0),
            ("b", [0.0, 2.0], 0.0),
            ("zero", [0.0, 0.0], 1.0),
        ],
        user_factors=[("a", [1.0, 1.0], 0.0)],
        tracks=[("a", None, None, "Someone")],
        track_tags=[
            *[("a", " Rock", 5), ("a", "ROCK ", 9), ("a", "soul", 9)],
            *[("a", " ", 99), ("b", "weightless", 0)],
        ],
    )
    map_df = exploration.factor_map(spark, data_dir, steps=2)
    assert sorted(map_df.drop("x", "y").collect()) == [
        ("track", "a", "Someone", "rock"),
        ("track", "b", None, None),
        ("user", "a", None, None),
    ]
    assert_same_rows(map_df, exploration.factor_map(spark, data_dir, steps=2))


def test_empty_model_gives_empty_neighbours_and_factor_map(spark, empty_dir):
    assert exploration.similar_tracks(spark, empty_dir).isEmpty()
    assert exploration.factor_map(spark, empty_dir, steps=1).isEmpty()
