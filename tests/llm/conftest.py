import pytest

from spinrank.llm import benchmark_index, wand
from spinrank.llm.common import components, frames, tally, texts
from spinrank.llm.jaccard import leaves, regions
from spinrank.llm.suffixes import dedup, pieces, range_sort
from tests.llm import corpora

REDUCED_LIMITS = [
    (frames, "BROADCAST_BYTES", -1),
    (texts, "SLICE_BYTES", 3000),
    (tally, "BLOCK_KEYS", 2000),
    (tally, "BUCKET_KEYS", 3000),
    (components, "LOCAL_EDGES", 5),
    (benchmark_index, "SHARD_WORDS", 300),
    (wand, "GROUP_BLOCKS", 50),
    (regions, "LEAF_SETS", 12),
    (regions, "SHARE_SETS", 20),
    (leaves, "TILE_SETS", 6),
    (pieces, "MAX_PIECE_WINDOWS", 500),
    (dedup, "BLOCK_BYTES", 1500),
    (dedup, "MIN_WAVE_RECORDS", 6000),
    (dedup, "CORPUS_BYTES_PER_WAVE_RECORD", 1000),
    (range_sort, "RANGE_RECORDS", 700),
]


@pytest.fixture
def as_if_huge(as_if_huge, monkeypatch):
    """Also lower the corpus operators' size limits, so small inputs exercise every code path."""
    for module, name, value in REDUCED_LIMITS:
        monkeypatch.setattr(module, name, value)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    documents = corpora.to_documents(corpora.make_edge_case_texts())
    benchmark_items = [(1, documents[0][1]), (None, None), (2, "")]
    folder = tmp_path_factory.mktemp("odd corpus")
    return corpora.write_corpus(
        folder, documents, corpora.make_edge_case_pages(), benchmark_items
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty corpus"))
