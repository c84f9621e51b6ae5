"""NumPy helpers for the tasks. A ragged array is flat values plus the ``bounds`` of its rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the SplitMix64 finalizer)."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size - 1``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def _to_radix_digits(columns: Sequence[np.ndarray], bits: int) -> list[np.ndarray]:
    """The tuples as numbers in digits of ``bits`` bits, the least significant first."""
    digits = [np.zeros(len(columns[0]), np.uint64)]
    used = 0
    for column in reversed(columns):
        column = column.astype(np.uint64)
        column -= column.min(initial=2**64 - 1)
        width = int(column.max(initial=0)).bit_length()
        while used + width > bits:
            room = bits - used
            digits[-1] |= (column & (2**room - 1)) << used
            digits.append(np.zeros_like(column))
            column = column >> room
            width = width - room
            used = 0
        column <<= used
        digits[-1] |= column
        used += width
    return digits


def argsort_tuples(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of tuples of unsigned numbers, and in that order their ``run_heads``.

    Each digit is sorted with its place in its low bits, which is much faster than ``argsort``.
    """
    places = np.arange(len(columns[0]), dtype=np.uint64)
    place_bits, order = len(places).bit_length(), None
    digits = _to_radix_digits(columns, 64 - place_bits)
    for digit in digits:
        keys = (digit if order is None else digit.take(order)) << place_bits
        keys |= places
        keys.sort()
        moved = (keys & (2**place_bits - 1)).view(np.int64)
        order = moved if order is None else order.take(moved)
    heads = run_start_mask(keys >> place_bits)
    for digit in digits[:-1]:
        heads |= run_start_mask(digit.take(order))
    return order, heads


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """For each value, how often it occurs."""
    order = np.argsort(values)
    sizes = np.diff(run_offsets(values[order]))
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(sizes, sizes)
    return counts


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and their bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    heads = run_start_mask(values)
    heads[bounds[bounds < len(values)]] = True
    kept = np.flatnonzero(heads)
    return values[kept], np.searchsorted(kept, bounds)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, in log2(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as maximal spans. ``starts`` must be ascending."""
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def to_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """A binary column with the bytes of each row; without bounds, of one row."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    offsets = bounds.astype(np.int64) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that ``to_binary`` packed."""
    entries = column.to_pylist()
    values = np.frombuffer(b"".join(entries), dtype)
    return (
        values,
        sizes_to_offsets([len(entry) for entry in entries]) // values.itemsize,
    )


def batch_by_weight(
    weighted: Iterable[tuple[int, object]], limit: int
) -> Iterator[list]:
    """Gathers (weight, item) pairs into lists of items that end on reaching ``limit``."""
    chunk, filled = [], 0
    for weight, item in weighted:
        chunk.append(item)
        filled += weight
        if filled >= limit:
            yield chunk
            chunk, filled = [], 0
    if chunk:
        yield chunk
