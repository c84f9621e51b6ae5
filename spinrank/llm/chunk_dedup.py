"""Substring deduplication with content-defined chunking: remove chunks that occurred earlier.

A rolling gear hash is computed over each text, and a chunk ends where the hash is the minimum
within ``radius`` bytes on either side. Boundaries depend only on nearby bytes, so an insertion
affects only nearby boundaries, and a repeated passage yields the same chunks at any offset. Chunks
average about ``2 * radius`` bytes, with far less size variance than mask-based chunking.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    inline,
    octet_length,
    size,
)

from spinrank.llm.common.arrays import (
    expand_ranges,
    merge_spans,
    mix64,
    offsets_to_row_indices,
    sliding_min,
)
from spinrank.llm.common.frames import (
    skew_safe_join,
    nulls_last_key,
    stored,
    unwrap_documents,
    wrap_documents,
)
from spinrank.llm.common.spans import remove_spans, encode_span
from spinrank.llm.common.texts import Texts, slices
from spinrank.operators.skew import skew_join
from spinrank.runtime import scratch_scope

# Each byte shifts the hash by one bit, so the hash depends only on this many trailing bytes.
GEAR_WINDOW = 16
# Maximum chunk size in radii, for text with no local minimum, such as a run of one character.
MAX_CHUNK_RADII = 16

_GEAR_TABLE = (mix64(np.arange(1, 257)) >> 48).astype(np.uint16)
_CHUNK_TYPE = (
    "struct<start: int, end: int, digest_high: long, digest_low: long, echo: boolean>"
)
_CHUNKS_SCHEMA = f"doc_id long, row_key binary, chunks array<{_CHUNK_TYPE}>"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at each byte, doubling the window each pass."""
    hashes, window = _GEAR_TABLE.take(data), 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _find_chunk_starts(texts: Texts, radius: int) -> np.ndarray:
    hashes = gear_hashes(texts.data)
    window_mins = sliding_min(hashes, radius)
    centers = hashes[radius:-radius]
    is_local_min = (centers < window_mins[: len(centers)]) & (
        centers <= window_mins[radius + 1 :]
    )
    boundaries = np.flatnonzero(is_local_min) + radius + 1
    # Drop boundaries near either end of a text, as they depend on adjacent texts in the batch.
    rows = offsets_to_row_indices(texts.bounds(boundaries))
    boundaries = boundaries[: len(rows)]
    is_interior = boundaries >= texts.starts[rows] + GEAR_WINDOW + radius
    is_interior &= boundaries <= texts.ends[rows] - radius
    starts = np.sort(
        np.concatenate(
            [texts.starts[texts.ends > texts.starts], boundaries[is_interior]]
        )
    )

    max_chunk_bytes = MAX_CHUNK_RADII * radius
    n_parts = -((starts - _find_chunk_ends(texts, starts)) // max_chunk_bytes)
    starts = np.repeat(starts, n_parts) + max_chunk_bytes * expand_ranges(0, n_parts)
    for _ in range(3):
        starts -= (texts.data[starts] >> 6 == 2) & (texts.data[starts - 1] >= 0x80)
    return starts


def _find_chunk_ends(texts: Texts, starts: np.ndarray) -> np.ndarray:
    next_starts = np.append(starts, len(texts.data))[1:]
    return np.minimum(next_starts, np.repeat(texts.ends, texts.count(starts)))


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    starts = _find_chunk_starts(texts, radius)
    ends = _find_chunk_ends(texts, starts)
    bounds = texts.bounds(starts)
    rows = offsets_to_row_indices(bounds)
    content = texts.data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(content[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(high.astype(np.uint64) ^ mix64(rows), return_index=True)[1]
    ] = False
    offsets = [
        (offset - texts.starts[rows]).astype(np.int32) for offset in (starts, ends)
    ]
    names = ["start", "end", *_DIGEST_COLUMNS, "echo"]
    chunks = pa.StructArray.from_arrays([*offsets, high, low, is_duplicate], names)
    chunk_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), chunks)
    return batch.select(["doc_id", "row_key"]).append_column("chunks", chunk_lists)


def chunk_documents(docs: DataFrame, radius: int = 24) -> DataFrame:
    """Return (doc_id, row_key, chunks) per row, with byte offsets and a 128-bit digest per chunk.

    ``echo`` flags a duplicate of an earlier chunk in the same text. Chunks cover the entire text
    and never split a character. Empty text has no chunks.
    """
    if radius < 4:
        raise ValueError("radius must be at least 4 bytes")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_chunk_batch(batch, radius) for batch in slices(batches))

    return wrap_documents(docs).drop("row").mapInArrow(chunk_partition, _CHUNKS_SCHEMA)


def dedup_chunks(docs: DataFrame, radius: int = 24, min_bytes: int = 50) -> DataFrame:
    """Remove chunks that also occur in a document with a smaller id, or earlier in the same text.

    Adjacent duplicate chunks are merged into spans. Spans under ``min_bytes`` are kept, as they
    are mostly common phrases. Rows with the same id are not deduplicated against each other.
    Returns the rows with the remaining ``text`` (never null), the removed byte ``spans``,
    ``n_bytes`` (the original size) and ``n_removed``.
    """
    with scratch_scope() as scope:
        duplicate_spans_df = scope.keep(
            stored(_find_duplicate_spans(docs, radius, min_bytes))
        )
    joined_df = skew_safe_join(wrap_documents(docs), duplicate_spans_df, "row_key")
    joined_df = joined_df.withColumn("cut", remove_spans(col("text"), col("spans")))
    n_bytes = octet_length("text").cast("long")
    return unwrap_documents(
        joined_df,
        text=col("cut.kept").cast("string"),
        spans=col("cut.spans"),
        n_bytes=n_bytes,
        n_removed=n_bytes - octet_length("cut.kept"),
    )


def _find_duplicate_spans(docs: DataFrame, radius: int, min_bytes: int) -> DataFrame:
    """Return (row_key, spans) for rows with at least one span to remove."""
    chunked_df = stored(chunk_documents(docs, radius))
    chunks_df = chunked_df.select(
        "row_key", nulls_last_key().alias("place"), inline("chunks")
    )
    id_ranges_df = chunks_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    shared_df = stored(id_ranges_df.filter(col("first") < col("last")).drop("last"))
    spans_df = chunks_df.withColumn("at", encode_span(col("start"), col("end"))).drop(
        "start", "end"
    )
    cross_doc_df = skew_join(
        spans_df.filter(~col("echo")), shared_df, _DIGEST_COLUMNS
    ).filter("place > first")
    duplicates_df = cross_doc_df.select("row_key", "at").union(
        spans_df.filter("echo").select("row_key", "at")
    )

    def merge_and_filter_spans(span_lists: pa.Array) -> pa.Array:
        merged = (
            merge_spans(*np.divmod(np.sort(spans.values.to_numpy()), 2**32))
            for spans in span_lists
        )
        long_spans = [
            (starts << 32 | ends)[ends - starts >= min_bytes] for starts, ends in merged
        ]
        return pa.array(long_spans, pa.list_(pa.int64()))

    merge_spans_udf = arrow_udf(
        merge_and_filter_spans, "array<long>"
    ).asNondeterministic()
    row_spans_df = duplicates_df.groupBy("row_key").agg(
        collect_set("at").alias("spans")
    )
    return row_spans_df.withColumn("spans", merge_spans_udf("spans")).filter(
        size("spans") > 0
    )
