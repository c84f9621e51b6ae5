"""Block-max WAND over an inverted index, vectorized across a batch of queries.

All posting lists share the same block boundaries. A query's block maxima can therefore be summed
before any posting is read, and cursors only scan the blocks whose sum reaches the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from spinrank.llm.common.arrays import (
    expand_ranges,
    offsets_to_row_indices,
    run_offsets,
)

BLOCK_ENTRIES = 4
# Queries are processed in groups that touch about this many blocks in total, to bound memory usage.
GROUP_BLOCKS = 200_000
# Ensures that a score equal to the threshold passes regardless of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-7


class BlockMaxIndex:
    """Inverted index built from postings: term hashes, zero-based entry ids and positive impacts."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        vocabulary, term_codes = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._n_blocks = int(entries.max()) // BLOCK_ENTRIES + 1
        self._n_entries = self._n_blocks * BLOCK_ENTRIES

        order = np.lexsort((entries, term_codes))
        self._postings = term_codes[order] * self._n_entries + entries[order]
        self._impacts = impacts[order]
        self._block_postings = run_offsets(self._postings // BLOCK_ENTRIES)
        block_starts = self._block_postings[:-1]
        block_keys = self._postings[block_starts] // BLOCK_ENTRIES
        block_terms, self._block_numbers = divmod(block_keys, self._n_blocks)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._term_blocks = run_offsets(block_terms)

    def codes(self, terms: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each term hash, or -1 for unknown terms."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_codes: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) whose score is at least ``threshold`` (must be positive).

        A query is the set of ``term_codes`` that share a query id. An entry's score is the sum of
        its impacts for those terms.
        """
        packed_keys = np.sort(query_ids << 32 | term_codes)
        query_ids, term_codes = np.divmod(
            packed_keys[run_offsets(packed_keys)[:-1]], 2**32
        )
        first_blocks = self._term_blocks[term_codes]
        n_blocks = self._term_blocks[term_codes + 1] - first_blocks
        offsets = run_offsets(query_ids)
        query_costs = np.add.reduceat(n_blocks, offsets[:-1]) + self._n_blocks
        group_offsets = run_offsets(np.cumsum(query_costs) // GROUP_BLOCKS).tolist()
        threshold *= 1 - _ROUNDING_TOLERANCE
        for start, end in zip(group_offsets, group_offsets[1:]):
            group = slice(offsets[start], offsets[end])
            blocks = expand_ranges(first_blocks[group], n_blocks[group])
            keys = np.repeat(
                offsets_to_row_indices(offsets[start : end + 1]) * self._n_blocks,
                n_blocks[group],
            )
            keys += self._block_numbers[blocks]
            candidates = np.flatnonzero(
                (np.bincount(keys, self._block_max[blocks]) >= threshold)[keys]
            )
            hits = self._walk(
                keys[candidates] // self._n_blocks, blocks[candidates], threshold
            )
            for query, entry, score in hits:
                yield int(query_ids[offsets[start + query]]), entry, score

    def _walk(
        self, query_ids: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run the WAND traversal with one cursor per (query, term, block).

        With a query's cursors sorted by entry, the pivot is the first entry at which the cumulative
        block maxima reach the threshold, so no earlier entry can match. If the first cursor is at
        the pivot, the pivot is scored. Otherwise the lagging cursors skip ahead to it.
        """
        cursors = self._block_postings[blocks]
        while len(cursors):
            positions = (
                query_ids * self._n_entries + self._postings[cursors] % self._n_entries
            )
            order = np.argsort(positions)
            positions = positions[order]
            query_ids = query_ids[order]
            blocks, cursors = blocks[order], cursors[order]
            offsets = run_offsets(positions // BLOCK_ENTRIES)
            upper_bounds = np.cumsum(self._block_max[blocks])
            pivot_idx = np.searchsorted(
                upper_bounds, np.append(0.0, upper_bounds)[offsets[:-1]] + threshold
            )
            group_ids = offsets_to_row_indices(offsets)
            pivots = np.where(
                pivot_idx < offsets[1:], positions.take(pivot_idx, mode="clip"), -1
            )[group_ids]
            aligned = positions[offsets[:-1]][group_ids] == pivots

            scored = np.flatnonzero(aligned & (positions == pivots))
            run_starts = run_offsets(positions[scored])[:-1]
            scores = np.add.reduceat(self._impacts[cursors[scored]], run_starts)
            is_match = scores >= threshold
            for position, score in zip(
                positions[scored[run_starts[is_match]]].tolist(), scores[is_match]
            ):
                yield *divmod(position, self._n_entries), float(score)

            skips = pivots + aligned - positions
            lagging = np.flatnonzero(skips > 0)
            targets = self._postings[cursors[lagging]] + skips[lagging]
            cursors[lagging] = np.searchsorted(self._postings, targets)
            is_active = (pivots >= 0) & (cursors < self._block_postings[blocks + 1])
            query_ids = query_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
