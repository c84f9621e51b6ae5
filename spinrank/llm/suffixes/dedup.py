"""Removing every byte string of a given length that a document with a smaller id holds too.

The ``pieces`` of the corpus that can hold a repeat are packed into blocks, and their suffixes are
sorted by the ``difference_cover`` algorithm. Equal windows then stand next to each other. In each
run of them, the windows of all but the first document are repeats.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from spinrank.llm.common.arrays import (
    sizes_to_offsets,
    expand_ranges,
    batch_by_weight,
    merge_spans,
    run_offsets,
    argsort_tuples,
    to_binary,
)
from spinrank.llm.common.frames import (
    skew_safe_join,
    digest,
    deduplicate_texts,
    nulls_last_key,
    stored,
    sum_column,
    unwrap_documents,
    wrap_documents,
)
from spinrank.llm.common.spans import remove_spans, encode_span
from spinrank.llm.common.texts import hash_windows
from spinrank.llm.suffixes.difference_cover import (
    BYTE_LEVEL,
    BlockStrings,
    SuffixOrdering,
    SuffixSorter,
    pack_suffix_mask,
)
from spinrank.llm.suffixes.pieces import find_candidate_segments
from spinrank.llm.suffixes.range_sort import (
    BlockPositions,
    Splitters,
    choose_splitters,
    gather_block_results,
    map_blocks,
    sort_in_waves,
)
from spinrank.operators.skew import skew_join
from spinrank.runtime import ScratchScope, scratch_scope

BLOCK_BYTES = 1_000_000
# A wave of a sort takes one record for so many bytes of the corpus, and so shuffles about as many
# bytes as the corpus has. Smaller waves than the minimum would not be worth a job.
CORPUS_BYTES_PER_WAVE_RECORD = 24
MIN_WAVE_RECORDS = 10_000_000

_BLOCK_SCHEMA = """symbols binary, wanted binary, piece_keys binary, sizes binary, owners binary,
    n_bytes long"""


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each byte that lies in a ``window``-byte string of a document with a smaller id.

    Texts are taken as UTF-8 bytes, and strings are judged on the input. Repeats within a document,
    or between rows with the same id, stay. Returns the rows with ``n_bytes``, ``n_removed``, the
    maximal removed ``spans``, and the ``kept`` bytes, in which a character may be cut in two.
    Adjacent suffixes are compared by a 64-bit hash of their windows.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    with scratch_scope() as scope:
        repeats = scope.keep(stored(_find_duplicate_spans_by_text(docs, window, scope)))
    rows = skew_safe_join(
        wrap_documents(docs).withColumn("text_key", digest("text")), repeats, "text_key"
    )
    n_bytes = octet_length("text").cast("long")
    is_later_copy = nulls_last_key() > col("first_id")
    spans = when(is_later_copy, array(encode_span(lit(0), n_bytes))).otherwise(
        col("spans")
    )
    return unwrap_documents(
        rows.withColumn("cut", remove_spans(col("text"), spans)),
        n_bytes=n_bytes,
        n_removed=n_bytes - octet_length("cut.kept"),
        spans=col("cut.spans"),
        kept=col("cut.kept"),
    )


def _find_duplicate_spans_by_text(
    docs: DataFrame, window: int, scope: ScratchScope
) -> DataFrame:
    """(text_key, first_id, spans) for texts of which some copy loses bytes; spans of the first."""
    texts = deduplicate_texts(docs)
    n_bytes = sum_column(texts, "n_bytes")
    copied = texts.filter((col("copies") > 1) & (col("n_bytes") >= window))
    copied = stored(copied.select("text_key", "first_id"))
    pieces = stored(find_candidate_segments(texts, n_bytes, window))
    scope.release(texts)

    wave_records = max(MIN_WAVE_RECORDS, n_bytes // CORPUS_BYTES_PER_WAVE_RECORD)
    verdicts = stored(
        _find_duplicate_spans_by_segment(
            pieces, window, SuffixSorter(scope, wave_records)
        )
    )
    judged = skew_join(pieces.drop("piece"), verdicts, "piece_key")
    whole = array(encode_span(lit(0), col("size")))
    within = when(col("first_id") > col("owner"), whole).otherwise(col("spans"))
    found = judged.select(
        "text_key", "first_id", "start", explode(within).alias("span")
    )
    found = found.withColumn(
        "span", col("span") + encode_span(col("start"), col("start"))
    )
    listed = found.unionByName(copied, allowMissingColumns=True)
    return listed.groupBy("text_key", "first_id").agg(
        collect_list("span").alias("spans")
    )


def _find_duplicate_spans_by_segment(
    pieces: DataFrame, window: int, sorter: SuffixSorter
) -> DataFrame:
    """(piece_key, owner, size, spans): each distinct piece, and what its first holder loses."""
    distinct = pieces.groupBy("piece_key", "piece").agg(
        F.min("first_id").alias("owner")
    )
    blocks = distinct.mapInArrow(lambda rows: _pack_blocks(rows, window), _BLOCK_SCHEMA)
    blocks = stored(blocks.withColumn("block", monotonically_increasing_id()))
    n_bytes = sum_column(blocks, "n_bytes")

    ranked, rank_bits = sorter.rank_sample(
        BlockStrings(blocks, BYTE_LEVEL, n_bytes), window
    )
    windows = DuplicateWindowOrdering(rank_bits, window)
    splitters = _with_first_owners(
        choose_splitters(ranked, windows, n_bytes), ranked, windows
    )
    repeats = sort_in_waves(ranked, windows, splitters, sorter.wave_records)
    marked = gather_block_results(
        repeats, ranked.select("block", "piece_keys", "sizes", "owners"), "repeated"
    )
    schema = "piece_key binary, owner long, size long, spans array<long>"
    # Unless they are stored in between, the two steps take two Python workers per task.
    return map_blocks(
        stored(marked), lambda block: _build_segment_spans(block, window), schema
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Only the suffixes that have a whole window within their piece are wanted."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for block in batch_by_weight(((len(row[1]), row) for row in rows), BLOCK_BYTES):
        keys, pieces, owners = zip(*block)
        sizes = np.array([len(piece) for piece in pieces])
        yield pa.record_batch(
            {
                "symbols": [b"".join(pieces)],
                "wanted": [pack_suffix_mask(expand_ranges(-sizes, sizes) <= -window)],
                "piece_keys": [b"".join(keys)],
                "sizes": to_binary(sizes),
                "owners": to_binary(np.array(owners, np.int64)),
                "n_bytes": [sizes.sum()],
            }
        )


def _unpack_sizes_and_owners(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["sizes"], np.int64), np.frombuffer(
        block["owners"], np.int64
    )


class DuplicateWindowOrdering(SuffixOrdering):
    """The last merge. A suffix learns if neighbours that start alike have an earlier owner."""

    def __init__(self, rank_bits: int, window: int):
        super().__init__(
            BYTE_LEVEL, rank_bits, window, [("prefix", np.uint64), ("owner", np.int64)]
        )

    def positions(self, block: dict) -> BlockPositions:
        suffixes = super().positions(block)
        sizes, owners = _unpack_sizes_and_owners(block)
        owners, data = np.repeat(owners, sizes), np.frombuffer(
            block["symbols"], np.uint8
        )

        def records(chosen: np.ndarray) -> np.ndarray:
            built = suffixes.records(chosen)
            starts = built["slot"].astype(np.int64)
            built["prefix"] = hash_windows(data, starts, self._depth)
            built["owner"] = owners[starts]
            return built

        return BlockPositions(suffixes.leads, records)

    def answers(self, records: np.ndarray, names: np.ndarray) -> np.ndarray:
        order, _ = argsort_tuples([names])
        runs = run_offsets(records["prefix"][order])
        owners = records["owner"][order]
        repeated = np.empty(len(records), np.uint8)
        repeated[order] = owners > np.repeat(
            np.minimum.reduceat(owners, runs[:-1]), np.diff(runs)
        )
        return repeated


def _with_first_owners(
    splitters: Splitters, table: DataFrame, windows: DuplicateWindowOrdering
) -> Splitters:
    """Gives each splitter the first owner of its window, whose run may cross several ranges."""
    if not len(splitters.records):
        return splitters

    def owners(block: dict) -> dict:
        positions = windows.positions(block)
        near = splitters.leads.take(
            np.searchsorted(splitters.leads, positions.leads), mode="clip"
        )
        records = positions.records(np.flatnonzero(near == positions.leads))
        records = records[np.isin(records["prefix"], splitters.records["prefix"])]
        return {
            "prefix": records["prefix"].astype(np.int64),
            "owner": records["owner"].copy(),
        }

    found = map_blocks(table, owners, "prefix long, owner long")
    first = dict(found.groupBy("prefix").agg(F.min("owner")).collect())
    records = splitters.records.copy()
    records["owner"] = [
        first[prefix] for prefix in records["prefix"].astype(np.int64).tolist()
    ]
    return replace(splitters, records=records)


def _build_segment_spans(block: dict, window: int) -> dict:
    sizes, owners = _unpack_sizes_and_owners(block)
    bounds = sizes_to_offsets(sizes)
    starts = np.flatnonzero(np.frombuffer(block["repeated"], np.uint8))
    # Counted from far apart origins, the spans of neighbouring pieces do not merge.
    origins = np.arange(len(bounds)) << 32
    starts += np.repeat(
        (origins - bounds)[:-1], np.diff(np.searchsorted(starts, bounds))
    )
    starts, ends = merge_spans(starts, starts + window)
    spans = (starts % 2**32) << 32 | ends % 2**32
    return {
        "piece_key": to_binary(
            np.frombuffer(block["piece_keys"], "V16"), np.arange(len(bounds))
        ),
        "owner": owners,
        "size": sizes,
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(starts, origins).astype(np.int32), spans
        ),
    }
