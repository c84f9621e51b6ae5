import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from spinrank.files import Location
from spinrank.llm import jobs, tables, token_counts
from spinrank.llm.token_counts import Tokenizer, TokenRollup, count_tokens
from spinrank.sources import upserts
from tests.helpers import Stopped, fail_on_call
from tests.llm.corpora import (
    to_documents,
    collect_row_counts,
    make_dataframe,
    make_edge_case_texts,
    with_conflicting_columns,
    write_corpus,
)


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], name))


def compute_reference_totals(docs: list[tuple]) -> Counter:
    """Return the expected document, token and byte totals per source and language.

    Uses a different library and a different file of the same vocabulary as an independent check.
    """
    encoder = tokenizers.Tokenizer.from_buffer(
        load_tokenizer("byte_bpe_50k.json").content
    )
    counts_by_group = {}
    for _, text, lang, source, _ in docs:
        counts = 1, len(encoder.encode(text or "").ids), len((text or "").encode())
        counts_by_group.setdefault((source, lang), []).append(counts)
    return Counter(
        (*group, *map(sum, zip(*counts))) for group, counts in counts_by_group.items()
    )


def test_token_totals_handles_edge_cases_and_is_idempotent(spark, odd_corpus, out_dir):
    expected = compute_reference_totals(to_documents(make_edge_case_texts()))
    for _ in range(2):
        assert (
            collect_row_counts(
                jobs.token_totals(spark, odd_corpus, out_dir).drop("tokenizer")
            )
            == expected
        )


def test_token_totals_reflects_in_place_corpus_updates(spark, tmp_path, out_dir):
    for texts in ([(1, "aaaa aaaa"), (2, "gone")], [(1, "q z j x v"), (3, "new")], []):
        data_dir = write_corpus(tmp_path, docs := to_documents(texts))
        totals = jobs.token_totals(spark, data_dir, out_dir)
        assert collect_row_counts(totals.drop("tokenizer")) == compute_reference_totals(
            docs
        )


def test_sync_tokenizes_only_changed_documents(spark, out_dir, monkeypatch):
    def sync(batch_id, docs, tokenizer_name="byte_bpe_50k.tiktoken"):
        docs_df = with_conflicting_columns(
            make_dataframe(spark, docs, tables.DOCUMENTS_SCHEMA)
        )
        return rollup.sync(batch_id, [load_tokenizer(tokenizer_name)], docs_df)

    def count_tokens_spy(docs, tokenizer):
        tokenized_ids.append(collect_row_counts(docs, "doc_id"))
        return count_tokens(docs, tokenizer)

    rollup = TokenRollup(spark, out_dir)
    tokenized_ids = []
    monkeypatch.setattr(token_counts, "count_tokens", count_tokens_spy)
    unchanged = to_documents([(1, "stays"), (2, None), (3, "twice"), (3, "twice")])
    before = unchanged + to_documents(
        [(None, "no id"), (4, "a twin"), (4, "a twin"), (5, "moves")]
    )
    after = (
        unchanged
        + to_documents([(None, "edited"), (4, "a twin")])
        + [(5, "moves", "de", "x", 5)]
    )
    assert sync("first", before) and sync("second", after)
    assert not sync("third", after) and not sync("second", before)
    assert tokenized_ids[1:] == [Counter([(None,), (4,), (5,)])]
    assert collect_row_counts(
        rollup.totals().drop("tokenizer")
    ) == compute_reference_totals(after)

    assert sync("other vocabulary", after, "byte_bpe_50k.json")
    assert set(collect_row_counts(rollup.totals(), "tokenizer")) == {
        (load_tokenizer("byte_bpe_50k.json").version,)
    }


def test_incremental_totals_match_full_recount(spark, out_dir, monkeypatch):
    def make_docs_df(docs):
        return with_conflicting_columns(
            make_dataframe(spark, docs, tables.DOCUMENTS_SCHEMA)
        )

    monkeypatch.setattr(upserts, "MAX_SEGMENTS", 2)
    rollup = TokenRollup(spark, out_dir)
    tokenizer_list = [load_tokenizer("byte_bpe_50k.tiktoken")]
    docs = to_documents(make_edge_case_texts())
    assert rollup.commit("load", tokenizer_list, inserts=make_docs_df(docs))

    deleted_ids = [doc[0] for doc in docs if doc[3] == "Books"] + [None, 12345]
    revised_docs = [
        (600, "Now elsewhere", "de", "moved", 13),
        (777, "Never seen", None, None, 10),
    ]
    changes = {
        "revisions": make_docs_df(revised_docs),
        "deletes": make_dataframe(spark, zip(deleted_ids * 2), "doc_id long"),
    }
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_call(patch, Location, "rename_to", 1)
        rollup.commit("change", tokenizer_list, **changes)
    assert collect_row_counts(
        rollup.totals().drop("tokenizer")
    ) == compute_reference_totals(docs)

    assert rollup.commit("change", tokenizer_list, **changes) and not rollup.commit(
        "change", tokenizer_list, **changes
    )
    assert rollup.commit("delete again", deletes=changes["deletes"])
    remaining_docs = [
        doc for doc in docs if doc[0] not in [*deleted_ids, 600]
    ] + revised_docs
    assert collect_row_counts(
        rollup.totals().drop("tokenizer")
    ) == compute_reference_totals(remaining_docs)
    assert rollup.batches() == ["load", "change", "delete again"]
    with pytest.raises(ValueError, match="tokenizer"):
        rollup.commit("no tokenizer", inserts=make_docs_df(docs))


def test_each_tokenizer_format_is_counted_under_its_own_version(spark, out_dir):
    text = "Hello <|endoftext|> wörld"
    names = ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
    tokenizer_list = [load_tokenizer(name) for name in names]
    rollup = TokenRollup(spark, out_dir)
    rollup.commit(
        "load",
        tokenizer_list,
        inserts=make_dataframe(
            spark, to_documents([(1, text)]), tables.DOCUMENTS_SCHEMA
        ),
    )
    counts = dict(rollup.totals().select("tokenizer", "n_tokens").collect())
    piece_ids = sentencepiece.SentencePieceProcessor(
        model_proto=tokenizer_list[2].content
    ).encode(text)
    assert [counts[tokenizer.version] for tokenizer in tokenizer_list] == [
        11,
        11,
        len(piece_ids),
    ]
    assert Tokenizer(names[0], tokenizer_list[0].content[:-1]).version not in counts


def test_long_runs_of_repeated_characters_are_fully_counted(spark):
    docs = to_documents(
        [(1, " " * 2_000_000), (2, "\n" * 2_000_000 + "x"), (3, "a" * 2_000_000)]
    )
    tokenizer = load_tokenizer("byte_bpe_50k.tiktoken")
    rows = sorted(
        count_tokens(
            make_dataframe(spark, docs, tables.DOCUMENTS_SCHEMA), tokenizer
        ).collect()
    )
    assert [row.n_tokens for row in rows] == [2_000_000, 1_000_002, 500_000]
