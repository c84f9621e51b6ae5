"""Compute the document frequency of each text's hashed keys, with hundreds of keys per text.

One row per key would take several times the corpus size. Instead, each block of texts sends one
packed request (eight bytes per key) to each hash bucket, which responds only for shared keys.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinrank.llm.common.arrays import (
    occurrence_counts,
    from_binary,
    batch_by_weight,
    mix64,
    run_offsets,
    to_binary,
)
from spinrank.llm.common.texts import slices
from spinrank.runtime import freeze_worker_gc

BLOCK_KEYS = 1_000_000
BUCKET_KEYS = 1_000_000

# An entry's low 32 bits hold the key's index within its block. The high 32 bits hold the key in a
# request and the count in a response. Only a block's metadata message has ids and sizes.
_MESSAGE_SCHEMA = "bucket long, block long, entries binary, ids binary, sizes binary"
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def count_key_frequencies(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    summarize: Callable[[np.ndarray], bytes | None],
    *,
    expected_keys: int,
    ceiling: int,
) -> DataFrame:
    """Return (text_id, n_keys, summary) for each row of the materialized ``texts`` (text_id, text).

    ``extract_keys`` returns each text's distinct 64-bit keys and their offsets. ``summarize``
    receives one text's counts in the order of its keys. Counts are capped at ``ceiling`` (at most
    255), so a block sends even a hot key at most that many times. Keys with the same bucket and low
    32 bits collide and are counted together: a count is rarely too high, never too low, and the
    same for all texts that contain the key.
    """
    buckets = max(1, math.ceil(expected_keys / BUCKET_KEYS))

    def extract_batch_keys(batch: pa.RecordBatch) -> tuple[int, tuple]:
        keys, offsets = extract_keys(batch["text"])
        return len(keys) + len(batch), (
            batch["text_id"].to_numpy(),
            np.diff(offsets),
            keys,
        )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for block in batch_by_weight(
            map(extract_batch_keys, slices(batches)), BLOCK_KEYS
        ):
            yield from _build_count_requests(
                *map(np.concatenate, zip(*block)), buckets, ceiling
            )

    requests = texts.select("text_id", "text").mapInArrow(
        emit_requests, _MESSAGE_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        lambda messages: _build_count_responses(messages, ceiling), _MESSAGE_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(
        lambda messages: _read(messages, summarize),
        "text_id long, n_keys long, summary binary",
    )


def _build_messages(
    buckets, blocks, entries: pa.Array, ids=None, sizes=None
) -> pa.RecordBatch:
    nulls = pa.nulls(len(entries), pa.binary())
    columns = [buckets, blocks, entries, ids or nulls, sizes or nulls]
    return pa.record_batch(columns, ["bucket", "block", "entries", "ids", "sizes"])


def _assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _build_count_requests(
    ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, buckets: int, ceiling: int
) -> Iterator[pa.RecordBatch]:
    indices = np.argsort(keys)
    keys = keys[indices]
    indices = indices.view(np.uint64)
    over_ceiling = np.zeros(len(keys), bool)
    over_ceiling[ceiling:] = keys[ceiling:] == keys[:-ceiling]
    capped_entries = to_binary(indices[over_ceiling] | np.uint64(ceiling << 32))
    block_id = ids[:1]
    yield _build_messages(
        _assign_buckets(mix64(block_id), buckets),
        block_id,
        capped_entries,
        to_binary(ids),
        to_binary(sizes),
    )

    keys = keys[~over_ceiling]
    indices = indices[~over_ceiling]
    bucket_ids = _assign_buckets(keys, buckets)
    offsets = run_offsets(bucket_ids)
    entries = to_binary(keys << 32 | indices, offsets)
    yield _build_messages(
        bucket_ids[offsets[:-1]], block_id.repeat(len(entries)), entries
    )


def _build_count_responses(messages: pa.Table, ceiling: int) -> pa.Table:
    metadata = messages.filter(messages["ids"].is_valid())
    requests = messages.filter(messages["ids"].is_null())
    entries, offsets = from_binary(requests["entries"], np.uint64)
    counts = np.minimum(occurrence_counts(entries >> 32), ceiling).view(np.uint64)
    shared_indices = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    response_entries = to_binary(
        counts[shared_indices] << 32 | entries[shared_indices] & _LOW_32_BITS_MASK,
        offsets,
    )
    column_index = requests.column_names.index("entries")
    responses = requests.set_column(
        column_index, "entries", response_entries.cast(requests[column_index].type)
    )
    return pa.concat_tables([metadata, responses.filter(np.diff(offsets) > 0)])


def _read(messages: pa.Table, summarize: Callable) -> pa.Table:
    ids, _ = from_binary(messages["ids"].drop_null(), np.int64)
    sizes, _ = from_binary(messages["sizes"].drop_null(), np.int64)
    entries, _ = from_binary(messages["entries"], np.uint64)
    counts = np.ones(sizes.sum(), np.uint8)
    counts[entries & _LOW_32_BITS_MASK] = entries >> 32
    summaries = [
        summarize(text_counts)
        for text_counts in np.split(counts, np.cumsum(sizes)[:-1])
    ]
    return pa.table(
        {"text_id": ids, "n_keys": sizes, "summary": pa.array(summaries, pa.binary())}
    )
