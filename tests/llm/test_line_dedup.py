from collections import Counter

import pytest

from spinrank.files import Location
from spinrank.llm import line_dedup
from spinrank.llm.line_dedup import dedup_batch, dedup_lines, hash_lines
from spinrank.llm.line_runs import LineCountStore
from tests.helpers import Stopped, fail_on_call, get_executed_plan, record_calls
from tests.llm.corpora import (
    collect_row_counts,
    make_dataframe,
    with_conflicting_columns,
)


def make_batch(spark, batch_idx: int):
    return make_dataframe(
        spark, [(2 * batch_idx + n, f"own {batch_idx} {n}\n Footer ") for n in range(2)]
    )


def is_footer_common(store: LineCountStore) -> bool:
    return store.common_among(hash_lines(make_batch(store.spark, 0))).count() == 1


def test_drops_common_lines_without_python_udfs(spark, monkeypatch):
    docs = [
        (1, "Menu\n\nkeep\nmenu \r"),
        (2, "\tMENU"),
        (3, "twice\ntwice"),
        (3, "twice\ntwice"),
    ]
    stored_calls = record_calls(monkeypatch, line_dedup, "stored")
    result = dedup_lines(
        with_conflicting_columns(make_dataframe(spark, [*docs, (None, None)])),
        2,
        batches=3,
    )
    assert collect_row_counts(
        result, "doc_id", "text", "n_lines", "n_dropped", "lines"
    ) == Counter(
        [
            (1, "\nkeep", 4, 2, "mine"),
            (2, "", 1, 1, "mine"),
            *[(3, "twice\ntwice", 2, 0, "mine")] * 2,
            (None, "", 1, 0, "mine"),
        ]
    )
    plans = "".join(get_executed_plan(df) for df, in [*stored_calls, (result,)])
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))


def test_counts_accumulate_across_batches_and_compaction_levels(spark, out_dir):
    store = LineCountStore(spark, out_dir, min_documents=5, fanout=2)
    assert not is_footer_common(store)
    for batch_idx, levels, n_dropped in [
        (0, [0], 0),
        (1, [1], 0),
        (1, [1], 0),
        (2, [1, 0], 1),
    ]:
        deduped_df = dedup_batch(
            make_batch(spark, batch_idx), store, f"crawl {batch_idx}"
        )
        assert (store.levels(), collect_row_counts(deduped_df, "n_dropped")) == (
            levels,
            {(n_dropped,): 2},
        )
    store.add("crawl 3", hash_lines(make_batch(spark, 3)))
    assert store.levels() == [2] and is_footer_common(store)

    below_threshold_df = store.open_counts(hash_lines(make_batch(spark, 4)))
    plan = get_executed_plan(below_threshold_df)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert collect_row_counts(below_threshold_df, "documents") == {(1,): 2}
    with pytest.raises(ValueError, match="min_documents=5"):
        LineCountStore(spark, out_dir, min_documents=9).levels()


@pytest.mark.parametrize("stopped_commit", [1, 2], ids=["adding", "compacting"])
def test_interrupted_batch_is_counted_once_on_retry(
    spark, out_dir, monkeypatch, stopped_commit
):
    store = LineCountStore(spark, out_dir, min_documents=5, fanout=2)
    store.add("first", hash_lines(make_batch(spark, 0)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_call(patch, Location, "rename_to", stopped_commit)
        store.add("second", hash_lines(make_batch(spark, 1)))
    store.add("second", hash_lines(make_batch(spark, 1)))
    assert store.levels() == [1] and not is_footer_common(store)
    store.add("third", hash_lines(make_batch(spark, 2).limit(1)))
    assert is_footer_common(store)
