"""BM25 index of benchmark test items. Weights are computed on Spark; search runs per shard."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from spinrank.llm.common.arrays import to_binary
from spinrank.llm.common.frames import text_or_empty, stored
from spinrank.llm.common.texts import Texts, find_mask_runs
from spinrank.llm.wand import BlockMaxIndex
from spinrank.operators.skew import skew_join

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Target number of words per shard, which takes about 50 MB in a task.
SHARD_WORDS = 1_000_000

_SENTENCE_BREAK = re.compile(r"[.?!\n]\s*(?<=\s)(?=\S)")


def hash_normalized_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets into them, ignoring case and punctuation."""
    batch = Texts([text.casefold().encode() for text in texts])
    data = batch.data
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # UTF-8 lead bytes of U+0080 to U+00BF and U+2000 to U+2FFF: spaces, punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    starts, ends = find_mask_runs(in_word)
    return batch.hash_spans(starts, ends).view(np.int64), batch.bounds(starts)


def split_question_answer(text: str) -> tuple[str, str]:
    """Split off the last sentence as the answer. Single-sentence text gets an empty answer."""
    answer_start = max(
        (match.end() for match in _SENTENCE_BREAK.finditer(text)), default=len(text)
    )
    return text[:answer_start], text[answer_start:]


@dataclass(frozen=True)
class IndexShard:
    """An index, a mapping from its entries to rows of ``items``, and those items' word hashes."""

    index: BlockMaxIndex
    item_of_entry: np.ndarray
    items: list[dict]


def build_index_shards(items: DataFrame, entry_words: int) -> Iterator[IndexShard]:
    """Index (item_id, question, answer), or else (item_id, text), in shards of bounded size.

    Items are split into entries of up to ``entry_words`` words. Impacts are BM25 weights based on
    statistics over all items, normalized by the entry's self-score so that scores are in [0, 1].
    """
    hashed_df = stored(
        _hash_benchmark_items(items).withColumn("item", monotonically_increasing_id())
    )
    n_entries, n_words = hashed_df.agg(
        F.sum(ceil(size("words") / entry_words)), F.sum(size("words"))
    ).first()
    if not n_words:
        return
    postings = stored(_postings(hashed_df, entry_words, n_entries, n_words / n_entries))
    n_shards = math.ceil(n_words / SHARD_WORDS)
    for shard_id in range(n_shards):
        in_shard = pmod(xxhash64("item"), lit(n_shards)) == shard_id
        shard_items = hashed_df.filter(in_shard).drop("words").toArrow().sort_by("item")
        if len(shard_items):
            yield _shard(shard_items, postings.filter(in_shard).toArrow())


def _hash_benchmark_items(items: DataFrame) -> DataFrame:
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = zip(*(batch[name].to_pylist() for name in text_cols))
            qa_pairs = [
                row if len(row) == 2 else split_question_answer(*row) for row in records
            ]
            words, bounds = hash_normalized_words(
                [text for pair in qa_pairs for text in pair]
            )
            packed = to_binary(words, bounds)
            item_words = pa.ListArray.from_arrays(bounds[::2].astype(np.int32), words)
            columns = [batch["item_id"], packed[0::2], packed[1::2], item_words]
            yield pa.record_batch(columns, ["item_id", "question", "answer", "words"])

    cleaned_df = items.select(
        col("item_id").cast("long").alias("item_id"),
        *(make_valid_utf8(text_or_empty(name)).alias(name) for name in text_cols),
    )
    schema = "item_id long, question binary, answer binary, words array<long>"
    return cleaned_df.distinct().mapInArrow(hash_items, schema)


def _postings(
    hashed_df: DataFrame, entry_words: int, n_entries: int, mean_length: float
) -> DataFrame:
    """Build (item, part, term, impact) postings, splitting long items into near-equal entries."""
    words_df = hashed_df.select("item", size("words").alias("n"), posexplode("words"))
    part = floor(col("pos") * ceil(col("n") / entry_words) / col("n"))
    term_freqs = words_df.groupBy(
        "item", part.alias("part"), col("col").alias("term")
    ).count()
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("entries"))

    entry_window = Window.partitionBy("item", "part")
    tf = col("count")
    length = F.sum("count").over(entry_window)
    idf = log1p((n_entries - col("entries") + 0.5) / (col("entries") + 0.5))
    weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))
    weighted_df = skew_join(term_freqs, doc_freqs, "term").withColumn("weight", weight)
    impact = col("weight") / F.sum("weight").over(entry_window)
    return weighted_df.select("item", "part", "term", impact.alias("impact"))


def _shard(items: pa.Table, postings: pa.Table) -> IndexShard:
    item, part, term, impact = (column.to_numpy() for column in postings.columns)
    rows = np.searchsorted(items["item"].to_numpy(), item)
    entry_keys, entry_ids = np.unique(rows << 32 | part, return_inverse=True)
    return IndexShard(
        BlockMaxIndex(term, entry_ids, impact), entry_keys >> 32, items.to_pylist()
    )
