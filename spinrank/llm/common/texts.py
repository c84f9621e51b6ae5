"""Vectorized tokenization and hashing over a batch of texts stored in a single byte array."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinrank.llm.common.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    expand_ranges,
    mix64,
    run_offsets,
)

# Texts are processed in slices of about this size so that their arrays fit in the CPU cache.
SLICE_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        split_points = run_offsets(starts // SLICE_BYTES).tolist()
        for start, end in zip(split_points, split_points[1:]):
            yield batch.slice(start, end - start)


def sliding_int_view(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return a strided view of overlapping integers, one starting at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start. ``length`` must be at least 8."""
    uint64_view = sliding_int_view(data, np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= uint64_view[offset:][starts]
        hashes = mix64(hashes)
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine every ``width`` consecutive word hashes into one n-gram hash."""
    count = max(0, len(hashes) - width + 1)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, width):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


class Texts:
    """UTF-8 texts concatenated in ``data``, with a line feed before and after each."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b"\n".join([b"", *texts, b"\n" * 8]), np.uint8)
        self.edges = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.starts, self.ends = self.edges[:-1], self.edges[1:] - 1

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        return cls(column.cast(pa.large_binary()).to_pylist())

    def non_space(self) -> np.ndarray:
        """Return a mask of bytes that are not ASCII whitespace (space, tab through carriage return)."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that group ascending byte positions by text."""
        return np.searchsorted(positions, self.edges)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the ascending byte positions fall within each text."""
        return np.diff(self.bounds(positions))

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span that depends only on its content."""
        uint64_view = sliding_int_view(self.data, np.uint64)
        lengths = ends - starts

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(content + remaining.view(np.uint64) * HASH_MULTIPLIER)

        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        chunk_starts = np.repeat(starts[long_spans], n_tail_chunks) + 8 * expand_ranges(
            1, n_tail_chunks
        )
        tail_hashes = hash_chunks(
            chunk_starts, np.repeat(ends[long_spans], n_tail_chunks) - chunk_starts
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes


def find_mask_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values. The first and last value must be false."""
    transitions = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return transitions[0::2].copy(), transitions[1::2].copy()
