"""Suffix sorting on Spark with the difference cover {1, 2} modulo 3 (DC3, Kärkkäinen and Sanders).

The triples at the sampled positions of all strings are sorted and replaced by their dense ranks
(lexicographic names). This gives reduced strings of two thirds the length, whose suffixes are
ranked recursively. Any two suffixes both reach a sampled position after the same shift of at most
two symbols, so the sample ranks are enough to merge all suffixes.

Recursion stops as soon as the order is correct for the first ``depth`` symbols. Suffixes that share
a prefix of that length are adjacent, in arbitrary order. Symbols are positive, and 0 is the
end-of-string sentinel.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spinrank.llm.common.arrays import argsort_tuples
from spinrank.llm.common.frames import stored
from spinrank.llm.suffixes.range_sort import (
    Ordering,
    BlockPositions,
    choose_splitters,
    gather_block_results,
    required_rank_bits,
    compute_rank_offsets,
    sort_in_waves,
    unsigned_dtype,
)
from spinrank.runtime import ScratchScope

# Up to this many symbols, one direct sort shuffles less than the three sorts needed to recurse.
_SYMBOL_FIELDS = ("first", "second", "third", "fourth", "fifth", "sixth")


@dataclass(frozen=True)
class Level:
    """Decodes the strings of one recursion level from the rows of a table.

    ``symbols`` returns a row's symbols, each ``bits`` wide. ``wanted`` returns the mask of suffixes
    selected for ranking, derived from the ``wanted`` column written by ``pack_suffix_mask``.
    """

    bits: int
    symbols: Callable[[dict], np.ndarray]
    wanted: Callable[[dict], np.ndarray]

    def of_names(self, bits: int) -> "Level":
        """Return the next level, whose ``symbols`` column holds the sampled triples' ranks."""
        return Level(
            bits,
            lambda row: np.frombuffer(row["symbols"], unsigned_dtype(bits)),
            self._needed,
        )

    def of_packed_triples(self) -> "Level":
        """Return the next level for narrow symbols, bit-packing the triples to avoid a sort."""

        def pack_triples(row: dict) -> np.ndarray:
            symbols = self.symbols(row)
            padded = np.pad(symbols, (0, 3)).astype(np.uint32)
            triples = (padded[:-2] << self.bits | padded[1:-1]) << self.bits | padded[
                2:
            ]
            return select_sample_positions(triples) + 1

        return Level(3 * self.bits + 1, pack_triples, self._needed)

    def _needed(self, row: dict) -> np.ndarray:
        """Return the mask of sampled suffixes at most two symbols after a selected suffix."""
        padded = np.pad(self.wanted(row), (2, 1))
        return select_sample_positions(padded[2:] | padded[1:-1] | padded[:-2])

    def leads(
        self, symbols: np.ndarray, starts: np.ndarray, max_symbols: int
    ) -> np.ndarray:
        """Return a prefix key per start, packing up to ``max_symbols`` symbols into 64 bits."""
        count = min(max_symbols, 64 // self.bits)
        padded = np.pad(symbols, (0, count))
        prefix_keys = padded.take(starts).astype(np.uint64)
        for offset in range(1, count):
            prefix_keys <<= self.bits
            prefix_keys |= padded[offset:].take(starts)
        return prefix_keys


def pack_suffix_mask(mask: np.ndarray) -> bytes:
    """Pack the mask as one bit per suffix, followed by a sentinel bit that marks the end."""
    return np.packbits(np.append(mask, True)).tobytes()


def _unpack_suffix_mask(row: dict) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(row["wanted"], np.uint8)).view(bool)
    return bits[: np.flatnonzero(bits[-8:])[-1] - 8]


BYTE_LEVEL = Level(
    bits=9,
    symbols=lambda row: np.frombuffer(row["symbols"], np.uint8).astype(np.uint16) + 1,
    wanted=_unpack_suffix_mask,
)


@dataclass(frozen=True)
class BlockStrings:
    """A materialized table with one string per ``block``, and their approximate total length."""

    table: DataFrame
    level: Level
    length: int


def select_sample_positions(values: np.ndarray) -> np.ndarray:
    """Return the values at positions 1 modulo 3, followed by those at positions 2 modulo 3.

    ``values`` has one entry per string position, plus one for the end of the string. The end is
    eligible only for the first part, so that part's last triple always includes the sentinel.
    """
    return np.concatenate([values[1::3], values[2:-1:3]])


def _sort_and_rank(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the tuples' sort order and, in that order, each one's count of smaller tuples."""
    order, is_run_start = argsort_tuples(columns)
    return order, np.maximum.accumulate(is_run_start * np.arange(len(order)))


class TripleOrdering(Ordering):
    """Orders positions by their next ``count`` symbols.

    Sorts the sampled positions if ``sampled`` is true, and the selected positions otherwise.
    """

    def __init__(self, level: Level, sampled: bool, count: int = 3):
        self._level = level
        self._sampled = sampled
        self._fields = _SYMBOL_FIELDS[:count]
        symbol_dtype = unsigned_dtype(level.bits)
        self.dtype = np.dtype(
            [*((field, symbol_dtype) for field in self._fields), ("slot", np.uint32)]
        )

    def positions(self, block: dict) -> BlockPositions:
        symbols = self._level.symbols(block)
        if self._sampled:
            starts = select_sample_positions(np.arange(len(symbols) + 1))
        else:
            starts = np.flatnonzero(self._level.wanted(block))
        padded = np.pad(symbols, (0, len(self._fields)))

        def build_records(indices: np.ndarray) -> np.ndarray:
            records = np.empty(len(indices), self.dtype)
            pos = starts[indices]
            records["slot"] = indices if self._sampled else pos
            for offset, field in enumerate(self._fields):
                records[field] = padded[offset:][pos]
            return records

        return BlockPositions(
            self._level.leads(symbols, starts, len(self._fields)), build_records
        )

    def ranks(self, records: np.ndarray) -> np.ndarray:
        order, sorted_ranks = _sort_and_rank([records[field] for field in self._fields])
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        return ranks


class SuffixOrdering(Ordering):
    """Orders the selected suffixes using the ``ranks`` of the sampled suffixes.

    Each record holds two symbols and the ranks of the next positions that are 1 and 2 modulo 3.
    """

    def __init__(
        self, level: Level, rank_bits: int, depth: int, extra_fields: Sequence = ()
    ):
        self._level = level
        self._rank = unsigned_dtype(rank_bits)
        self._depth = depth
        symbol_fields = [
            (field, unsigned_dtype(level.bits)) for field in _SYMBOL_FIELDS[:2]
        ]
        rank_fields = [("at_one", self._rank), ("at_two", self._rank)]
        self.dtype = np.dtype(
            [*symbol_fields, *rank_fields, ("slot", np.uint32), *extra_fields]
        )

    def positions(self, block: dict) -> BlockPositions:
        symbols = self._level.symbols(block)
        starts = np.flatnonzero(self._level.wanted(block))
        padded = np.pad(symbols, (0, 1))
        n_mod1 = (len(symbols) + 2) // 3
        parts = np.split(np.frombuffer(block["ranks"], self._rank), [n_mod1])
        mod1_ranks, mod2_ranks = (
            np.pad(part, (0, n_mod1 + 1 - len(part))) for part in parts
        )

        def build_records(indices: np.ndarray) -> np.ndarray:
            records = np.empty(len(indices), self.dtype)
            pos = starts[indices]
            records["slot"], records["first"], records["second"] = (
                pos,
                padded[pos],
                padded[1:][pos],
            )
            records["at_one"], records["at_two"] = (
                mod1_ranks[(pos + 1) // 3],
                mod2_ranks[pos // 3],
            )
            return records

        return BlockPositions(
            self._level.leads(symbols, starts, self._depth), build_records
        )

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Rank the records by comparing, at each shift, the two residue classes then sampled."""
        ranks = np.zeros(len(records), np.int64)
        residues = (records["slot"] % 3).astype(np.uint8)
        for shift in range(3):
            indices = np.flatnonzero(residues != -shift % 3)
            subset, is_mod2 = (
                records.take(indices),
                residues[indices] == (2 - shift) % 3,
            )
            sample_ranks = np.where(is_mod2, subset["at_two"], subset["at_one"])
            symbols = [subset[field] for field in _SYMBOL_FIELDS[:shift]]
            order, n_smaller = _sort_and_rank([*symbols, sample_ranks])
            # Count smaller records of the same class only once: at the shift to residue 1.
            is_mod2 = is_mod2[order]
            ranks[indices[order]] += (
                n_smaller - is_mod2 * (np.cumsum(is_mod2) - is_mod2)[n_smaller]
            )
        return ranks


@dataclass(frozen=True)
class SuffixSorter:
    """Runs the DC3 recursion, releasing each level's tables from ``scope`` after their last use."""

    scope: ScratchScope
    wave_records: int

    def rank_sample(self, strings: BlockStrings, depth: int) -> tuple[DataFrame, int]:
        """Return the table with the ``ranks`` of the sampled suffixes, and the rank bit width."""
        level = strings.level
        length = strings.length * 2 // 3
        block_columns = ["block", "wanted"]
        if 3 * level.bits < 32:
            table = strings.table.select(*block_columns, "symbols")
            level = level.of_packed_triples()
        else:
            waves, offsets = self._sort(
                strings.table, TripleOrdering(level, sampled=True), length
            )
            table = self._gather(
                waves, offsets, strings.table.select(block_columns), "symbols"
            )
            level = level.of_names(required_rank_bits(offsets))
        reduced = BlockStrings(table, level, length)
        ranked = self.rank_suffixes(reduced, math.ceil(depth / 3), beside=strings.table)
        self.scope.release(strings.table)
        return ranked

    def rank_suffixes(
        self, strings: BlockStrings, depth: int, beside: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return ``beside`` with the ``ranks`` of the selected suffixes, and the rank bit width."""
        if depth <= len(_SYMBOL_FIELDS):
            table = strings.table
            ordering = TripleOrdering(strings.level, sampled=False, count=depth)
        else:
            table, sample_bits = self.rank_sample(strings, depth)
            ordering = SuffixOrdering(strings.level, sample_bits, depth)
        waves, offsets = self._sort(table, ordering, strings.length)
        self.scope.release(table)
        return self._gather(waves, offsets, beside, "ranks"), required_rank_bits(
            offsets
        )

    def _sort(
        self, table: DataFrame, ordering: Ordering, max_records: int
    ) -> tuple[list, np.ndarray]:
        splitters = choose_splitters(table, ordering, max_records)
        waves = sort_in_waves(table, ordering, splitters, self.wave_records)
        return waves, compute_rank_offsets(waves, splitters)

    def _gather(
        self,
        waves: list[DataFrame],
        offsets: np.ndarray,
        beside: DataFrame,
        column: str,
    ) -> DataFrame:
        gathered = stored(gather_block_results(waves, beside, column, offsets))
        self.scope.release(*waves)
        return gathered
