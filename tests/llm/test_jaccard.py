import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinrank.llm.common.components import connected_components
from spinrank.llm.jaccard import leaves
from spinrank.llm.jaccard.join import drop_near_duplicates, jaccard_join
from spinrank.llm.jaccard.shingles import SimilarityConfig
from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    make_dataframe,
    make_edge_case_texts,
    place,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    n_shingles = max(len(words) - width + 1, bool(words))
    return frozenset(tuple(words[start : start + width]) for start in range(n_shingles))


def find_edges_brute_force(
    texts, width=5, threshold=Fraction(3, 4)
) -> list[tuple[int, int]]:
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def find_connected_components(n_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([node]) for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def make_near_duplicate_texts() -> list[str]:
    """Return three groups of near-duplicate texts.

    The groups are a long chain of sliding windows whose first and last texts do not overlap, a
    dense cluster of single-edit variants, and a sparse cluster of variants with up to four edits.
    """
    rng = random.Random(3)
    words = generate_text(rng, 700).split()
    dense_base = generate_text(rng, 200)
    sparse_base = generate_text(rng, 100)
    return [
        *(" ".join(words[start : start + 60]) for start in range(0, 600, 4)),
        *(apply_random_edits(rng, dense_base, 1) for _ in range(40)),
        *(apply_random_edits(rng, sparse_base, rng.randint(1, 4)) for _ in range(50)),
    ]


@given(
    st.lists(st.text("abAB é\n\t\xa0\0", max_size=40), min_size=1), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = SimilarityConfig(width).shingles(pa.array(texts))
    hashed_sets = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    exact_sets = [shingles(text, width) for text in texts]
    assert len(hashes) == sum(map(len, exact_sets))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_similarity_threshold_is_inclusive(spark):
    docs = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    result = jaccard_join(with_conflicting_columns(make_dataframe(spark, docs)))
    assert collect_row_counts(result) == Counter(
        [(1, 3, 1, 1), (2, 4, 1, 1), (3, 2, 3, 0), (4, 3, 4, 0)]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    ids, texts = zip(*make_edge_case_texts())
    docs_df = with_conflicting_columns(make_dataframe(spark, make_edge_case_texts()))
    components = set(
        find_connected_components(len(texts), find_edges_brute_force(texts))
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (min((ids[n] for n in c), key=place),) for c in components
    )
    assert collect_row_counts(deduped_df, "doc_id", "text") <= Counter(
        make_edge_case_texts()
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(999, n) for n in range(400, 600)]
        + [(700, 700)]
    )
    random.Random(4).shuffle(edges)
    labels = dict(
        connected_components(make_dataframe(spark, edges, "a long, b long")).collect()
    )
    assert set(labels) == {*range(301), *range(400, 600), 999}
    assert sorted(Counter(labels.values()).values()) == [201, 301]
    assert all(labels[a] == labels[b] for a, b in edges if a != b)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("two tiles were compared")

    monkeypatch.setattr(leaves, "_intersections", fail_if_called)
    rng = random.Random(11)
    original = generate_text(rng, 200)
    texts = {apply_random_edits(rng, original, 2) for _ in range(1500)}
    result = jaccard_join(make_dataframe(spark, enumerate(texts)))
    assert collect_row_counts(result, "component_id", "n_links") == {
        (0, len(texts) - 1): len(texts)
    }
