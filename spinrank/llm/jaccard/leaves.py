"""Exact similarity join within each leaf region, without materializing all of its pairs.

A region's core consists of its non-replicated sets (``guest`` is 0) within half the distance
threshold of the pivot. By the triangle inequality they are all linked, so they are counted rather
than compared, regardless of core size. The remaining sets, the rim, are compared with each other
and with the core in tiles of bounded size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spinrank.llm.common.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from spinrank.llm.common.components import label_local_components
from spinrank.llm.common.frames import skew_safe_join, stored
from spinrank.llm.common.groups import map_sorted_groups
from spinrank.llm.jaccard.regions import DISTANCE_TOLERANCE
from spinrank.llm.jaccard.shingles import SimilarityConfig, unpack_shingles

# Approximate limits per tile: bytes of shingles and number of sets.
TILE_BYTES = 2**22
TILE_SETS = 512
_MATRIX_COLUMNS = 4096


def join_within_regions(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (text_id, root, links), possibly with several rows per text.

    A text's ``links`` sum to the total ``copies`` of all texts linked to it. The (text_id, root)
    edges form the same connected components as the full set of links.
    """
    in_core = (col("guest") == 0) & (
        col("radius") <= max(similarity.reach / 2 - DISTANCE_TOLERANCE, 0)
    )
    tile_fraction = greatest(octet_length("shingles") / TILE_BYTES, lit(1 / TILE_SETS))
    region_stats = members.groupBy("region").agg(
        ceil(F.sum(when(in_core, 0).otherwise(tile_fraction))).alias("rim_tiles"),
        ceil(F.sum(when(in_core, tile_fraction).otherwise(0))).alias("core_tiles"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("text_id"))).alias("root"),
    )
    members = skew_safe_join(members, stored(region_stats), "region", "inner")
    core_link_count = (col("core_copies") - col("copies")).alias("links")
    core_links = members.filter(in_core).select("text_id", "root", core_link_count)

    rim_tiles = col("rim_tiles")
    core_tiles = col("core_tiles")
    id_hash = xxhash64("text_id")
    tile = when(in_core, rim_tiles + pmod(id_hash, core_tiles)).otherwise(
        pmod(id_hash, rim_tiles)
    )
    n_partner_tiles = rim_tiles + when(in_core, 0).otherwise(core_tiles)
    replicated = members.filter(rim_tiles > 0).select(
        *("region", "text_id", "copies", "guest", "shingles"),
        tile.alias("tile"),
        explode(sequence(lit(0), n_partner_tiles - 1)).alias("partner"),
    )
    rim_links = map_sorted_groups(
        replicated.withColumns(
            {"a": least("tile", "partner"), "b": greatest("tile", "partner")}
        ),
        ["region", "a", "b"],
        ["text_id"],
        lambda rows: _join_tiles(list(rows), similarity),
        "text_id long, root long, links long",
    )
    return core_links.unionByName(rim_links)


def _join_tiles(rows: list[dict], similarity: SimilarityConfig) -> Iterator[dict]:
    sets = [unpack_shingles(row) for row in rows]
    sizes = np.array([len(shingles) for shingles in sets])
    tile, replica_mask, copies = (
        np.array([row[k] for row in rows]) for k in ("tile", "guest", "copies")
    )
    left = np.flatnonzero(tile == rows[0]["a"])
    right = np.flatnonzero(tile == rows[0]["b"])

    intersection_sizes = _intersections(sets, left, right)
    linked = similarity.linked(
        intersection_sizes, sizes[left, None] + sizes[right] - intersection_sizes
    )
    linked &= replica_mask[left, None] & replica_mask[right] == 0
    src, dst = np.nonzero(
        np.triu(linked, 1) if rows[0]["a"] == rows[0]["b"] else linked
    )
    src, dst = left[src], right[dst]

    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = label_local_components(len(rows), src, dst)
    for row, root, n_links in zip(rows, roots.tolist(), link_counts.tolist()):
        if n_links:
            yield {
                "text_id": row["text_id"],
                "root": rows[root]["text_id"],
                "links": n_links,
            }


def _intersections(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = offsets_to_row_indices(
        sizes_to_offsets([len(shingle_set) for shingle_set in sets])
    )[order]
    doc_freq = np.diff(run_offsets(shingles[order]))
    set_ids = set_ids[np.repeat(doc_freq > 1, doc_freq)]
    offsets = sizes_to_offsets(doc_freq[doc_freq > 1])
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(offsets) - 1, _MATRIX_COLUMNS):
        chunk_offsets = offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            set_ids[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_row_indices(chunk_offsets),
        ] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes
