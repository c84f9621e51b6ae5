"""Prefilter a corpus to the candidate segments that may contain duplicate substrings.

Sorting shuffles about fifty bytes per suffix, and most text is unique. Anchors are substrings
selected by their content, densely enough that every window contains one (closed syncmers). A window
with an anchor that occurs in no other text cannot be a duplicate and is skipped, so the filter has
no false negatives.

The remaining windows are split into segments by content-defined chunking, so a passage that occurs
in many documents yields the same segments each time and is sorted only once.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinrank.llm.common.arrays import (
    distinct_per_row,
    expand_ranges,
    run_start_mask,
    sliding_min,
)
from spinrank.llm.common.frames import skew_safe_join, digest, stored
from spinrank.llm.common.tally import count_key_frequencies
from spinrank.llm.common.texts import Texts, hash_windows, sliding_int_view, slices

# An anchor found in n texts starts a segment with probability n**2 / CUT_SAMPLING_INTERVAL. Each
# cut adds a window of overlap, which is more likely to pay off with more copies to deduplicate.
CUT_SAMPLING_INTERVAL = 512
COUNT_CEILING = 8
MAX_PIECE_WINDOWS = 2**16


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for windows of ``window`` bytes, which must be at least 16."""

    window: int

    @property
    def length(self) -> int:
        return math.ceil(self.window * 2 / 3)

    @property
    def spacing(self) -> int:
        """The number of possible anchor offsets in a window. At least one of them has an anchor."""
        return self.window - self.length + 1

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the anchors.

        A substring is an anchor if, among its leading 4-grams, the first or last hashes lowest.
        """
        gram_hashes = sliding_int_view(texts.data, np.uint32) * np.uint32(0x9E3779B1)
        minima = sliding_min(gram_hashes, self.spacing + 1)
        starts = np.flatnonzero(
            np.minimum(gram_hashes[: len(minima)], gram_hashes[self.spacing :])
            == minima
        )
        bounds = texts.bounds(starts)
        starts = starts[bounds[0] : bounds[-1]]
        starts = starts[starts + self.length <= np.repeat(texts.ends, np.diff(bounds))]
        return starts, hash_windows(texts.data, starts, self.length)

    def distinct(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(column)
        starts, hashes = self.find(texts)
        return distinct_per_row(hashes, texts.bounds(starts))


def find_candidate_segments(texts: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return (text_key, first_id, start, piece, piece_key) for each candidate segment.

    ``texts`` is the output of ``deduplicate_texts``, and ``n_bytes`` is its total size. Every
    window that also occurs in another text is contained in a segment.
    """
    selector = AnchorSelector(window)

    def compress_if_shared(counts: np.ndarray) -> bytes | None:
        return zlib.compress(counts, 1) if (counts > 1).any() else None

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_segments(batch, selector) for batch in slices(batches))

    expected_anchors = 2 * n_bytes // (selector.spacing + 1)
    counts = count_key_frequencies(
        texts,
        selector.distinct,
        compress_if_shared,
        expected_keys=expected_anchors,
        ceiling=COUNT_CEILING,
    )
    counts = stored(counts.filter(col("summary").isNotNull()).drop("n_keys"))
    joined = skew_safe_join(texts.drop("copies", "n_bytes"), counts, "text_id", "inner")
    segments = joined.mapInArrow(
        segment_batches, "text_key binary, first_id long, start long, piece binary"
    )
    return segments.withColumn("piece_key", digest("piece"))


def _extract_segments(
    batch: pa.RecordBatch, selector: AnchorSelector
) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    anchor_starts, hashes = selector.find(texts)
    distinct_hashes, _ = distinct_per_row(hashes, texts.bounds(anchor_starts))
    counts = np.frombuffer(
        b"".join(map(zlib.decompress, batch["summary"].to_pylist())), np.uint8
    )
    counts = counts[pc.index_in(hashes, pa.array(distinct_hashes)).to_numpy()].astype(
        np.uint64
    )

    run_starts, run_ends = _find_candidate_ranges(
        texts, anchor_starts[counts == 1], selector
    )
    # The edges of a run overlap text that differs between copies, so split them off long runs.
    is_long = run_ends - run_starts > 2 * selector.window
    first_anchors = anchor_starts[np.searchsorted(anchor_starts, run_starts[is_long])]
    last_anchors = anchor_starts[
        np.searchsorted(anchor_starts, run_ends[is_long] + selector.spacing - 1) - 1
    ]
    n_chunks = -((run_starts - run_ends) // MAX_PIECE_WINDOWS)
    cuts = [
        np.repeat(run_starts, n_chunks)
        + MAX_PIECE_WINDOWS * expand_ranges(0, n_chunks),
        first_anchors,
        last_anchors - selector.spacing + 2,
        anchor_starts[hashes % CUT_SAMPLING_INTERVAL < counts**2],
        run_ends,
    ]
    cuts = np.sort(np.concatenate(cuts))
    cuts = cuts[run_start_mask(cuts)]
    in_run = np.searchsorted(run_starts, cuts, "right") > np.searchsorted(
        run_ends, cuts, "right"
    )
    starts = cuts[in_run]
    ends = cuts[np.roll(in_run, 1)] + selector.window - 1

    row_indices = np.searchsorted(texts.starts, starts, "right") - 1
    content = texts.data.tobytes()
    segments = [
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    result = batch.select(["text_key", "first_id"]).take(row_indices)
    result = result.append_column("start", pa.array(starts - texts.starts[row_indices]))
    return result.append_column("piece", pa.array(segments, pa.binary()))


def _find_candidate_ranges(
    texts: Texts, unique_anchors: np.ndarray, selector: AnchorSelector
) -> tuple[np.ndarray, np.ndarray]:
    """Return half-open runs of starts for windows that fit in a text and have no unique anchor."""
    has_window = texts.ends - texts.starts >= selector.window
    left_sentinels = texts.starts[has_window] - 1
    right_sentinels = texts.ends[has_window] - selector.length + 1
    starts = np.sort(np.concatenate([left_sentinels, unique_anchors])) + 1
    ends = (
        np.sort(np.concatenate([unique_anchors, right_sentinels]))
        - selector.spacing
        + 1
    )
    return starts[starts < ends], ends[starts < ends]
