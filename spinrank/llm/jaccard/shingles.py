"""Word shingling and the Jaccard similarity threshold for matching shingle sets."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinrank.llm.common.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    expand_ranges,
    mix64,
)
from spinrank.llm.common.texts import Texts, hash_ngrams, find_mask_runs


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``width``-word shingles match if their Jaccard similarity is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that matching uses exact integer arithmetic."""
        return Fraction(round(self.threshold * 10**6), 10**6)

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return float(1 - self.ratio)

    def min_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any matching set."""
        return math.ceil(self.ratio * size)

    def linked(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        ratio = self.ratio
        return intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator

    def shingles(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the row offsets.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
        ``width`` words yields a single shingle, and a text with no words yields none.
        """
        texts = Texts.of(pc.ascii_lower(column))
        starts, ends = find_mask_runs(texts.non_space())
        n_words = texts.count(starts)
        # Zero-pad each text so that short texts still produce a full-width shingle.
        padded_offsets = sizes_to_offsets(n_words + self.width)
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[expand_ranges(padded_offsets[:-1], n_words)] = texts.hash_spans(
            starts, ends
        )
        n_shingles = np.maximum(n_words - self.width + 1, n_words > 0)
        shingle_hashes = hash_ngrams(word_hashes, self.width)[
            expand_ranges(padded_offsets[:-1], n_shingles)
        ]
        return distinct_per_row(mix64(shingle_hashes), sizes_to_offsets(n_shingles))


def unpack_shingles(row: dict) -> np.ndarray:
    """Decode a row's binary ``shingles`` column into an array of hashes."""
    return np.frombuffer(row["shingles"], np.uint64)
