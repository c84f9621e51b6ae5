import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spinrank.llm import chunk_dedup
from spinrank.llm.chunk_dedup import MAX_CHUNK_RADII, dedup_chunks, gear_hashes
from tests.llm.corpora import make_dataframe, make_edge_case_texts, place, generate_text


def split_into_chunks(*texts: str, radius: int = 24) -> list[list[bytes]]:
    nulls = pa.nulls(len(texts))
    batch = pa.record_batch({"doc_id": nulls, "row_key": nulls, "text": list(texts)})
    spans_per_text = chunk_dedup._chunk_batch(batch, radius)["chunks"].to_pylist()
    return [
        [t.encode()[span["start"] : span["end"]] for span in spans]
        for t, spans in zip(texts, spans_per_text)
    ]


@given(st.binary(max_size=100))
def test_gear_hashes_match_bytewise_reference(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(chunk_dedup._GEAR_TABLE[byte])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(
    st.lists(
        st.tuples(st.text("ab é語🎵\n", max_size=90), st.integers(1, 60)), min_size=1
    )
)
def test_chunks_cover_text_on_character_boundaries_regardless_of_batching(patterns):
    texts = [pattern * repeats for pattern, repeats in patterns]
    for text, chunks in zip(texts, split_into_chunks(*texts, radius=5)):
        assert "".join(chunk.decode() for chunk in chunks) == text
        assert all(0 < len(chunk) <= MAX_CHUNK_RADII * 5 + 3 for chunk in chunks)
        assert [chunks] == split_into_chunks(text, radius=5)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(random.Random(8), 2000)
    for offset in (0, 1234, 9000):
        before, after = split_into_chunks(
            text, f"{text[:offset]}inserted{text[offset:]}"
        )
        assert len(before) > 200 and len(set(after) - set(before)) <= 3


def test_removes_shifted_duplicate_passages_and_preserves_first_occurrences(spark):
    rng = random.Random(9)
    passages = [generate_text(rng, 51) for _ in range(200)]
    texts = [
        f"{generate_text(rng, n % 37)} {p} {generate_text(rng, 30)}"
        for n, p in enumerate(passages * 2)
    ]
    rows = sorted(dedup_chunks(make_dataframe(spark, enumerate(texts))).collect())
    assert [row.text for row in rows[:200]] == texts[:200]
    assert all(row.n_removed >= 50 for row in rows[200:])
    assert sum(row.n_removed for row in rows) > 0.7 * len("".join(passages).encode())
    assert all(a.end < b.start for row in rows for a, b in pairwise(row.spans))
