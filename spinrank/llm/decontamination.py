"""Detect training documents that contain a benchmark's test items.

Every passage of every text is a query against a BM25 index of the items. All items above a score
threshold are retrieved, with no top-k limit, and then verified by word overlap. The corpus is not
shuffled: it is scanned once per index shard. A shard holds a million words of items and is built
only after the previous shard's scan is materialized, so memory does not grow with the benchmark.

Items have ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose last sentence is
treated as the answer. Null and empty items match nothing, and duplicate items count once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    make_valid_utf8,
    sort_array,
)

from spinrank.llm.benchmark_index import (
    IndexShard,
    build_index_shards,
    hash_normalized_words,
)
from spinrank.llm.common.arrays import sizes_to_offsets, expand_ranges
from spinrank.llm.common.frames import (
    skew_safe_join,
    stored,
    union_all,
    unwrap_documents,
    wrap_documents,
)
from spinrank.llm.common.groups import ddl_to_arrow_schema
from spinrank.llm.common.texts import slices
from spinrank.runtime import scratch_scope
from spinrank.sources.records import records_to_dataframe

_CONTAMINATION_SCHEMA = """doc_id long, row_key binary, item_id long, first_word long, score double,
    question_overlap double, answer_overlap double"""


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage starts every ``stride`` words and is twice that long, so any ``stride`` consecutive
    words fall within one passage. An item is retrieved if its BM25 score, normalized by its score
    against itself, reaches ``min_score``. The overlap of a question or answer is the fraction of
    its words covered by n-grams of ``gram_words`` words found in or near the passage; a shorter
    part must match in full. The parts that reach ``min_overlap`` must have at least ``min_words``
    matched words in total.
    """

    stride: int = 64
    min_score: float = 0.5
    gram_words: int = 4
    min_overlap: float = 0.7
    min_words: int = 8

    def __post_init__(self):
        if min(self.stride, self.min_score, self.gram_words, self.min_words) <= 0:
            raise ValueError(
                "stride, min_score, gram_words and min_words must be positive"
            )


DEFAULT_CRITERIA = ContaminationCriteria()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return one row per matching (document row, item) pair, describing its best-scoring passage.

    The columns are doc_id, row_key, item_id, the passage's ``first_word`` and ``score``, and
    ``question_overlap`` and ``answer_overlap``, which are null where an item lacks that part.
    """
    texts = wrap_documents(docs).drop("row").withColumn("text", make_valid_utf8("text"))
    schema = ddl_to_arrow_schema(_CONTAMINATION_SCHEMA)

    def search_shard(shard: IndexShard) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                if batch_matches := _find_batch_contamination(batch, shard, criteria):
                    yield pa.RecordBatch.from_pylist(batch_matches, schema)

        return stored(texts.mapInArrow(scan_partition, _CONTAMINATION_SCHEMA))

    with scratch_scope() as scope:
        shard_matches = [
            search_shard(shard) for shard in build_index_shards(items, criteria.stride)
        ]
        matches = union_all(
            shard_matches
            or [records_to_dataframe(docs.sparkSession, [], _CONTAMINATION_SCHEMA)]
        )
        return scope.keep(matches if len(shard_matches) == 1 else stored(matches))


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return every row with a ``contaminated`` flag and its sorted non-null ``item_ids``."""
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    items_per_row = (
        find_contamination(docs, items, criteria).groupBy("row_key").agg(item_ids)
    )
    return unwrap_documents(
        skew_safe_join(wrap_documents(docs), items_per_row, "row_key"),
        contaminated=col("item_ids").isNotNull(),
        item_ids=coalesce("item_ids", array()),
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    contaminated_keys = (
        find_contamination(docs, items, criteria).select("row_key").distinct()
    )
    return unwrap_documents(
        skew_safe_join(wrap_documents(docs), contaminated_keys, "row_key", "anti")
    )


def _find_batch_contamination(
    batch: pa.RecordBatch, shard: IndexShard, criteria: ContaminationCriteria
) -> list[dict]:
    words, offsets = hash_normalized_words(batch["text"].to_pylist())
    matches = {}
    for row, first_word, item_row, score in _retrieve_candidates(
        words, offsets, shard, criteria
    ):
        if (row, item_row) in matches and matches[row, item_row]["score"] >= score:
            continue
        item = shard.items[item_row]
        parts = [
            np.frombuffer(item[part], np.int64).tolist()
            for part in ("question", "answer")
        ]
        margin = sum(map(len, parts))
        window = slice(
            max(0, first_word - margin), first_word + 2 * criteria.stride + margin
        )
        context_words = words[offsets[row] : offsets[row + 1]][window].tolist()
        match_counts = [
            _count_matched_words(part, context_words, criteria.gram_words)
            for part in parts
        ]
        overlaps = [
            count / len(part) if part else None
            for count, part in zip(match_counts, parts)
        ]
        verified_counts = [
            n
            for n, overlap in zip(match_counts, overlaps)
            if n and overlap >= criteria.min_overlap
        ]
        if sum(verified_counts) >= criteria.min_words:
            matches[row, item_row] = {
                "doc_id": batch["doc_id"][row].as_py(),
                "row_key": batch["row_key"][row].as_py(),
                "item_id": item["item_id"],
                "first_word": first_word,
                "score": score,
                "question_overlap": overlaps[0],
                "answer_overlap": overlaps[1],
            }
    return list(matches.values())


def _retrieve_candidates(
    words: np.ndarray,
    offsets: np.ndarray,
    shard: IndexShard,
    criteria: ContaminationCriteria,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (text index, passage's first word offset, item index, score) in passage order."""
    sizes, stride = np.diff(offsets), criteria.stride
    # Each text starts a new stride, and passage p spans strides p and p + 1 of the same text.
    stride_offsets = sizes_to_offsets(-(-sizes // stride))
    is_text_start = np.zeros(stride_offsets[-1] + 1, bool)
    is_text_start[stride_offsets] = True
    codes = shard.index.codes(words)
    in_vocab = np.flatnonzero(codes >= 0)
    codes = codes[in_vocab]
    stride_ids = expand_ranges(stride_offsets[:-1] * stride, sizes)[in_vocab] // stride
    in_first_half = (is_text_start[:-1] | ~is_text_start[1:])[stride_ids]
    in_second_half = ~is_text_start[stride_ids]
    passages = np.concatenate(
        [stride_ids[in_first_half], stride_ids[in_second_half] - 1]
    )
    terms = np.concatenate([codes[in_first_half], codes[in_second_half]])
    for passage, entry, score in sorted(
        shard.index.search(passages, terms, criteria.min_score)
    ):
        row = int(np.searchsorted(stride_offsets, passage, "right")) - 1
        first_word = (passage - int(stride_offsets[row])) * stride
        yield row, first_word, int(shard.item_of_entry[entry]), round(score, 9)


def _count_matched_words(
    part_words: list[int], context_words: list[int], ngram_size: int
) -> int:
    width = min(ngram_size, len(part_words))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(width)))

    context_ngrams = set(iter_ngrams(context_words))
    starts = (
        start
        for start, ngram in enumerate(iter_ngrams(part_words))
        if ngram in context_ngrams
    )
    return len({start + offset for start in starts for offset in range(width)})
