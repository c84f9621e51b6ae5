import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinrank.llm.common.arrays import argsort_tuples
from spinrank.llm.common.texts import Texts
from spinrank.llm.suffixes.dedup import remove_duplicate_substrings
from spinrank.llm.suffixes.pieces import AnchorSelector
from spinrank.runtime import scratch_scope
from tests.llm.corpora import make_dataframe, place, with_conflicting_columns

BLOCKS_SCHEMA = "block long, symbols binary, wanted binary"


def deduplicate_brute_force(docs, window: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    for doc_id, data in sorted(encoded_docs, key=lambda row: place(row[0])):
        for offset in range(len(data) - window + 1):
            first_seen.setdefault(data[offset : offset + window], place(doc_id))
    results = Counter()
    for doc_id, data in encoded_docs:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            removed_mask[offset : offset + window] |= first_seen[
                data[offset : offset + window]
            ] < place(doc_id)
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask))
        results[
            doc_id, n_spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        ] += 1
    return results


@given(
    st.lists(st.text("ab\né", max_size=150), min_size=1, max_size=4),
    st.integers(16, 60),
)
def test_identical_windows_have_the_same_nonempty_anchor_set(texts, window):
    batch = Texts([text.encode() for text in texts * 2])
    selector = AnchorSelector(window)
    starts, hashes = selector.find(batch)
    anchors_by_content = {}
    for start, end in zip(batch.starts, batch.ends):
        for offset in range(start, end - window + 1):
            in_window = (starts >= offset) & (
                starts + selector.length <= offset + window
            )
            anchors = (starts[in_window] - offset).tolist(), hashes[in_window].tolist()
            content = batch.data[offset : offset + window].tobytes()
            assert (
                in_window.any()
                and anchors_by_content.setdefault(content, anchors) == anchors
            )


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40, 2**63, 2**64 - 1])] * 3)))
def test_argsort_tuples_is_stable_for_any_bit_width(tuples):
    order, group_starts = argsort_tuples(np.array(tuples, np.uint64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(tuples)), key=tuples.__getitem__)
    assert [tuples[idx] for idx in order[group_starts]] == sorted(set(tuples))


def test_removes_duplicate_spans_and_preserves_extra_columns(spark):
    shared = "0123456789abcdef"
    docs = [
        (3, f"<{shared}{shared}>{shared[:-1]}"),
        (1, f"{shared} {shared}"),
        (None, shared),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_dataframe(spark, docs)), 16
    )
    rows = {row.doc_id: row for row in result.collect()}
    assert (rows[1].spans, rows[1].n_removed, rows[1].row_key) == ([], 0, "mine")
    assert (rows[3].spans, rows[3].kept) == ([(1, 33)], f"<>{shared[:-1]}".encode())
    assert (rows[None].n_bytes, rows[None].n_removed, rows[None].kept) == (16, 16, b"")
