"""Tests for benchmark decontamination. Benchmark items defined here are synthetic."""

import gc
import math
import random
import weakref
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinrank.llm import benchmark_index, jobs
from spinrank.llm.benchmark_index import split_question_answer
from spinrank.llm.decontamination import (
    ContaminationCriteria,
    decontaminate,
    find_contamination,
    flag_contamination,
)
from spinrank.llm.wand import BlockMaxIndex
from tests import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@given(st.integers(0, 10_000), st.integers(1, 40), st.integers(1, 24))
def test_wand_search_matches_exhaustive_scoring(seed, n_entries, threshold_eighths):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 9, (30, n_entries)) / 8
    impacts[1:] *= rng.random((29, n_entries)) < rng.random((29, 1)) ** 3
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex(terms - 7, entries, impacts[terms, entries])
    query_term_mask = rng.random((25, 30)) < rng.random((25, 1)) ** 2
    queries, terms = (np.tile(axis, 2) for axis in np.nonzero(query_term_mask))
    codes = index.codes(terms - 7)
    hits = index.search(queries[codes >= 0], codes[codes >= 0], threshold_eighths / 8)
    scores = query_term_mask @ impacts
    assert sorted(hits) == [
        (*idx, scores[idx]) for idx in zip(*np.nonzero(scores >= threshold_eighths / 8))
    ]


def test_large_benchmark_shards_are_not_all_held_in_memory(spark, monkeypatch):
    build_shard = benchmark_index._shard
    shard_refs = []
    live_shard_counts = []

    def build_and_track_shard(*tables):
        gc.collect()
        live_shard_counts.append(sum(ref() is not None for ref in shard_refs))
        shard_refs.append(weakref.ref(shard := build_shard(*tables)))
        return shard

    monkeypatch.setattr(benchmark_index, "_shard", build_and_track_shard)
    monkeypatch.setattr(benchmark_index, "SHARD_WORDS", 150)
    rng = random.Random(3)
    texts = [(n, generate_text(rng, 20)) for n in range(30)]
    matches_df = find_contamination(
        make_dataframe(spark, texts), make_dataframe(spark, texts, ITEMS_SCHEMA)
    )
    assert collect_row_counts(matches_df, "doc_id", "item_id") == Counter(
        (n, n) for n in range(30)
    )
    assert len(live_shard_counts) == 4 and max(live_shard_counts) <= 1


def test_scores_with_bm25_and_verifies_question_and_answer_separately(spark):
    question = "which of the two rivers is the longer one"
    answer = "the northern river"
    items = [(7, question, answer), (8, "name the capital", None)]
    docs = [(1, f"Q: {question}? Some talk. A: {answer}."), (2, question), (3, answer)]
    items = make_dataframe(spark, items, "item_id int, question string, answer string")
    matches_df = find_contamination(make_dataframe(spark, docs), items)

    term_counts = Counter(f"{question} {answer}".split())
    weights = {
        word: math.log(1.2 if word == "the" else 2)
        * tf
        / (tf + 1.2 * (0.25 + 0.75 * 1.6))
        for word, tf in term_counts.items()
    }
    question_score = sum(weights[word] for word in set(question.split())) / sum(
        weights.values()
    )
    columns = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    assert sorted(collect_row_counts(matches_df, *columns)) == [
        (1, 7, 1, 1, 1),
        (2, 7, pytest.approx(question_score), 1, 0),
    ]


def test_report_flags_documents_that_quote_a_benchmark_item(spark, medium_dir):
    items, docs = (
        brute_force.table(medium_dir, name) for name in ("benchmark", "documents")
    )
    expected = {
        doc["doc_id"]: [
            item["item_id"]
            for item in items
            if item["text"].casefold() in doc["text"].casefold()
        ]
        for doc in docs
    }
    report = jobs.contamination_report(spark, medium_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.item_ids for row in report} == expected
    )


def test_decontaminate_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_texts()
    leaked_text = dict(reversed(rows))[600]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    edge_case_items = [
        (None, leaked_text),
        (None, leaked_text),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "one"),
    ]
    items_df = make_dataframe(spark, edge_case_items, ITEMS_SCHEMA)
    clean_df = decontaminate(docs_df, with_conflicting_columns(items_df))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        row for row in rows if leaked_text not in (row[1] or "")
    )
    assert decontaminate(docs_df, items_df.limit(0)).count() == len(rows)


def test_splits_last_sentence_as_answer_and_rejects_zero_min_score():
    assert split_question_answer("One. Two?\n It is 3.5 m. ") == (
        "One. Two?\n ",
        "It is 3.5 m. ",
    )
    assert split_question_answer("Only one.") == ("Only one.", "")
    with pytest.raises(ValueError):
        ContaminationCriteria(min_score=0)
