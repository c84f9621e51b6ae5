"""Distributed sample sort over string positions, with results mapped back to those positions.

The input table holds one string per ``block``. Each position is encoded as a packed record of a few
bytes. Records are range-partitioned by sampled splitters, each range is sorted in one task, and the
results are regrouped by block. Records that tie with splitters are spread across all eligible
ranges, which prevents partition skew regardless of the text.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinrank.llm.common.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    run_offsets,
    to_binary,
)
from spinrank.llm.common.frames import stored, union_all
from spinrank.runtime import freeze_worker_gc

RANGE_RECORDS = 500_000
# The splitter sample is collected to the driver, so past this limit ranges grow in size instead.
MAX_RANGES = 2**17
SAMPLES_PER_RANGE = 32
_MIN_RANK_BITS = 16


@dataclass(frozen=True)
class BlockPositions:
    """The positions to sort in one block.

    ``leads`` are integer prefix keys, which determine the order wherever they differ. ``records``
    builds the full records for the given indices, each with the ``slot`` in the block that its
    result is written to.
    """

    leads: np.ndarray
    records: Callable[[np.ndarray], np.ndarray]


class Ordering(ABC):
    """Defines how a sort builds and compares records, and what it returns for each."""

    dtype: np.dtype

    @abstractmethod
    def positions(self, block: dict) -> BlockPositions:
        """Return the positions to sort for one row of the table."""

    @abstractmethod
    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Return, for each record, the number of smaller records."""

    def answers(self, records: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Return each record's result, given its dense rank within the range in ``names``.

        Zero results are not shuffled back to the blocks.
        """
        return names


@dataclass(frozen=True)
class Splitters:
    """The boundary records between ranges, in sorted order."""

    records: np.ndarray
    leads: np.ndarray
    first_equal: np.ndarray
    range_records: int


def unsigned_dtype(bits: int) -> np.dtype:
    return np.min_scalar_type(2**bits - 1)


def map_blocks(
    table: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Return the columns ``func`` produces for each row, converting one row at a time to Python."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for batch in batches:
            for i in range(len(batch)):
                yield pa.record_batch(func(batch.slice(i, 1).to_pylist()[0]))

    return table.mapInArrow(map_batches, schema)


def choose_splitters(
    table: DataFrame, ordering: Ordering, max_records: int
) -> Splitters:
    """Sample splitters for up to about ``max_records`` records.

    The sample affects only load balancing, not correctness.
    """
    range_records = max(RANGE_RECORDS, math.ceil(max_records / MAX_RANGES))

    def sample_block(block: dict) -> dict:
        positions = ordering.positions(block)
        rng = np.random.default_rng(block["block"])
        size = rng.poisson(len(positions.leads) * SAMPLES_PER_RANGE / range_records)
        indices = rng.integers(len(positions.leads), size=size)
        bounds = np.unique([0, size])
        records = positions.records(indices)
        prefix_keys = positions.leads[indices]
        return {
            "records": to_binary(records, bounds),
            "leads": to_binary(prefix_keys, bounds),
        }

    samples = map_blocks(table, sample_block, "records binary, leads binary")
    rows = samples.collect() if max_records > range_records else []
    records = np.frombuffer(b"".join(row.records for row in rows), ordering.dtype)
    prefix_keys = np.frombuffer(b"".join(row.leads for row in rows), np.uint64)
    ranks = ordering.ranks(records)
    indices = np.argsort(ranks)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    first_equal = np.searchsorted(ranks[indices], ranks[indices])
    return Splitters(records[indices], prefix_keys[indices], first_equal, range_records)


def sort_in_waves(
    table: DataFrame, ordering: Ordering, splitters: Splitters, wave_records: int
) -> list[DataFrame]:
    """Sort all ranges and materialize one result table per wave of about ``wave_records`` records.

    Only one wave's shuffle files are on disk at a time.
    """
    n_ranges = len(splitters.records) + 1
    n_waves = min(
        n_ranges, max(1, math.ceil(n_ranges * splitters.range_records / wave_records))
    )

    def sort_wave(wave: int) -> DataFrame:
        wave_ranges = range(
            wave * n_ranges // n_waves, (wave + 1) * n_ranges // n_waves
        )
        chunks = map_blocks(
            table,
            lambda block: _partition_by_range(block, ordering, splitters, wave_ranges),
            "range long, block long, records binary",
        )
        return chunks.groupBy("range").applyInArrow(
            lambda group: _sort_range(group, ordering, splitters),
            "block long, range long, names long, slots binary, answers binary",
        )

    return [stored(sort_wave(wave)) for wave in range(n_waves)]


def compute_rank_offsets(waves: list[DataFrame], splitters: Splitters) -> np.ndarray:
    """Return each range's offset from local to global dense ranks, followed by the maximum rank.

    Each range ranks its distinct records from 1, including its two splitters, so its last rank maps
    to the next range's first. Global ranks therefore have no gaps and use as few bits as possible.
    """
    # An empty range advances the rank only if its two splitters differ.
    increments = np.append(np.diff(splitters.first_equal, prepend=0) > 0, 0)
    for range_id, max_rank in (
        union_all(waves).groupBy("range").agg(F.max("names")).collect()
    ):
        increments[range_id] = max_rank - 1
    increments[-1] += 1
    return sizes_to_offsets(increments)


def required_rank_bits(offsets: np.ndarray) -> int:
    return max(_MIN_RANK_BITS, int(offsets[-1]).bit_length())


def gather_block_results(
    waves: list[DataFrame],
    beside: DataFrame,
    column: str,
    offsets: np.ndarray | None = None,
) -> DataFrame:
    """Return ``beside``, a table keyed by block, with each block's per-slot results in ``column``.

    If the results are dense ranks, pass the ``offsets`` from ``compute_rank_offsets``.
    """
    cogrouped = beside.groupBy("block").cogroup(
        union_all(waves).drop("names").groupBy("block")
    )
    schema = f"{beside.schema.toDDL()}, {column} binary"
    return cogrouped.applyInArrow(
        lambda row, chunks: _gather(row, chunks, column, offsets), schema
    )


def _partition_by_range(
    block: dict, ordering: Ordering, splitters: Splitters, wave: range
) -> dict:
    positions = ordering.positions(block)
    key_bounds = np.concatenate(
        [np.zeros(1, np.uint64), splitters.leads, ~np.zeros(1, np.uint64)]
    )
    low = key_bounds[wave.start]
    high = key_bounds[wave.stop]
    candidates = np.flatnonzero((positions.leads >= low) & (positions.leads <= high))
    records = positions.records(candidates)
    prefix_keys = positions.leads[candidates]
    range_ids = np.searchsorted(splitters.leads, prefix_keys)

    tied = np.flatnonzero(key_bounds[range_ids + 1] == prefix_keys)
    ranks = ordering.ranks(np.concatenate([records.take(tied), splitters.records]))
    splitter_ranks = np.sort(ranks[len(tied) :])
    first, last = (
        np.searchsorted(splitter_ranks, ranks[: len(tied)], side)
        for side in ("left", "right")
    )
    range_ids[tied] = first + mix64(candidates[tied] + block["block"]).view(
        np.int64
    ) % (last - first + 1)

    in_wave = np.flatnonzero((range_ids >= wave.start) & (range_ids < wave.stop))
    in_wave = in_wave[
        np.argsort(
            range_ids[in_wave].astype(np.min_scalar_type(wave.stop)), kind="stable"
        )
    ]
    bounds = run_offsets(range_ids[in_wave])
    return {
        "range": range_ids[in_wave[bounds[:-1]]],
        "block": np.full(len(bounds) - 1, block["block"]),
        "records": to_binary(records.take(in_wave), bounds),
    }


def _sort_range(chunks: pa.Table, ordering: Ordering, splitters: Splitters) -> pa.Table:
    range_id = chunks["range"][0].as_py()
    input_records, bounds = from_binary(chunks["records"], ordering.dtype)
    splitter_slice = slice(max(0, range_id - 1), range_id + 1)
    records = np.concatenate([input_records, splitters.records[splitter_slice]])
    ranks = ordering.ranks(records)
    is_rank_used = np.zeros(len(records), bool)
    is_rank_used[ranks] = True
    dense_ranks = np.cumsum(is_rank_used, dtype=np.uint32)

    results = ordering.answers(records, dense_ranks[ranks])[: len(input_records)]
    nonzero = np.flatnonzero(results)
    bounds = np.searchsorted(nonzero, bounds)
    return pa.table(
        {
            "block": chunks["block"],
            "range": chunks["range"],
            "names": np.full(len(chunks), dense_ranks[-1], np.int64),
            "slots": to_binary(
                _delta_encode(input_records["slot"][nonzero], bounds), bounds
            ),
            "answers": to_binary(results[nonzero], bounds),
        }
    )


def _delta_encode(slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Delta-encode each chunk's slots. They are ascending, so the small deltas compress well."""
    deltas = np.diff(slots, prepend=slots[:1])
    chunk_starts = bounds[bounds < len(slots)]
    deltas[chunk_starts] = slots[chunk_starts]
    return deltas


def _gather(
    row: pa.Table, chunks: pa.Table, column: str, offsets: np.ndarray | None
) -> pa.Table:
    """Append a block's results, indexed by slot. Trailing slots without a result are omitted."""
    deltas, bounds = from_binary(chunks["slots"], np.uint32)
    prefix_sums = np.concatenate([[0], np.cumsum(deltas, dtype=np.int64)])
    slots = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    packed, _ = from_binary(chunks["answers"], np.uint8)
    results = packed.view(f"u{len(packed) // len(slots)}") if len(slots) else packed
    if offsets is not None:
        chunk_offsets = offsets[chunks["range"].to_numpy()].astype(
            unsigned_dtype(required_rank_bits(offsets))
        )
        results = np.repeat(chunk_offsets, np.diff(bounds)) + results.astype(
            chunk_offsets.dtype
        )
    by_slot = np.zeros(slots.max(initial=-1) + 1, results.dtype)
    by_slot[slots] = results
    return row.append_column(column, to_binary(by_slot))
