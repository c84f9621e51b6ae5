"""Recursive Voronoi partitioning of shingle sets around pivots.

Each set's home cell is that of its nearest pivot. Outliers, which are far from all pivots, share
one extra cell that is ordered last. If ``x`` has home cell ``i`` and matches ``y`` in a later cell,
then by the triangle inequality ``y`` is at most twice the maximum match distance (``reach``)
farther from pivot ``i`` than from its nearest pivot. Sets within that window are therefore
replicated into cell ``i``.

Bit ``n`` of the ``guest`` bitmask marks a row as a replica created at level ``n``. A matching pair
has disjoint bitmasks in exactly one leaf region, and is counted only there.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from spinrank.llm.common.arrays import expand_ranges
from spinrank.llm.common.frames import skew_safe_join, stored, union_all
from spinrank.llm.common.groups import map_sorted_groups
from spinrank.llm.jaccard.shingles import SimilarityConfig, unpack_shingles
from spinrank.runtime import get_shuffle_partitions

# A cell with more sets than this is split again, provided the last split shrank it enough.
LEAF_SETS = 256
MAX_REMAINING_SHARE = 0.9
# Each level uses one bit of the guest bitmask. Cells still large at this depth are joined as is.
MAX_LEVELS = 63
MAX_PIVOTS = 64
# Large regions are assigned to cells in shards of at least this many sets, a few shards per task.
SHARE_SETS = 256
# Widens replication windows and narrows cell cores, so rounding cannot miss or add a match.
DISTANCE_TOLERANCE = 1e-9

_CELL_SCHEMA = """region string, text_id long, copies long, shingles binary, guest long,
    radius double, population long"""


def partition_regions(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Partition (region, text_id, copies, shingles) until regions are small or stop shrinking.

    Adds the ``guest`` bitmask and ``radius``, the distance to the region's pivot (1 if it has none).
    """
    members = members.withColumn("guest", lit(0).cast("long"))
    regions_to_split = stored(
        members.groupBy("region").agg(F.count("*").alias("population"))
    )
    leaf_dfs = []
    for level in count():
        cells = stored(
            _split_regions(
                skew_safe_join(members, regions_to_split, "region", "inner"),
                level,
                similarity,
            )
        )
        cell_sizes = cells.groupBy("region").agg(
            F.count("*").alias("population"),
            (F.max("population") * MAX_REMAINING_SHARE).alias("limit"),
            bit_and("guest").alias("all_guests"),
        )
        cell_sizes = stored(
            cell_sizes.filter((col("population") > 1) & (col("all_guests") == 0))
        )
        should_split = col("population").between(LEAF_SETS + 1, col("limit"))
        should_split &= lit(level + 1 < MAX_LEVELS)
        members = cells.drop("population")
        leaf_dfs.append(
            skew_safe_join(
                members,
                cell_sizes.filter(~should_split).select("region"),
                "region",
                "semi",
            )
        )
        regions_to_split = cell_sizes.filter(should_split).select(
            "region", "population"
        )
        if regions_to_split.isEmpty():
            return union_all(leaf_dfs)


def _split_regions(
    members: DataFrame, level: int, similarity: SimilarityConfig
) -> DataFrame:
    """Assign sets to cells. Every shard of a region reads the same pivot candidates before its sets."""
    population = col("population")
    num_partitions = get_shuffle_partitions(members.sparkSession)
    num_shards = least(ceil(population / SHARE_SETS), lit(4 * num_partitions))
    hash_bucket = pmod(xxhash64("text_id", lit(level)), population)
    candidates = members.filter(
        hash_bucket < least(2 * sqrt(population), lit(MAX_PIVOTS))
    ).select(
        "*",
        explode(sequence(lit(0), num_shards - 1)).alias("share"),
        lit(False).alias("dealt"),
    )
    sharded_members = members.withColumns(
        {"share": hash_bucket % num_shards, "dealt": lit(True)}
    )

    def assign_cells(rows: Iterator[dict]) -> Iterator[dict]:
        candidate_sets, pivots = [], None
        for row in rows:
            if not row["dealt"]:
                candidate_sets.append(unpack_shingles(row))
                continue
            pivots = pivots or Pivots.among(candidate_sets, similarity)
            for cell, radius, is_replica in pivots.cells(unpack_shingles(row)):
                replica_mask = row["guest"] | is_replica << level
                yield row | {
                    "region": f"{row['region']}/{cell}",
                    "radius": radius,
                    "guest": replica_mask,
                }

    rows = candidates.unionByName(sharded_members)
    return map_sorted_groups(
        rows, ["region", "share"], ["dealt", "text_id"], assign_cells, _CELL_SCHEMA
    )


class Pivots:
    """The pivots of one region, with their shingles indexed in a single sorted array."""

    def __init__(self, similarity: SimilarityConfig):
        self._reach = similarity.reach
        # Cap the radius so the replication window excludes unrelated sets at distance 1.
        self._cell_radius = (1 - self._reach) * 2 / 3
        self._shingles = np.empty(0, np.uint64)
        self._holders = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)

    @classmethod
    def among(
        cls, candidates: Sequence[np.ndarray], similarity: SimilarityConfig
    ) -> "Pivots":
        """Cluster candidates whose replication windows would coincide and build one pivot per cluster.

        A pivot need not be an actual text. It consists of the shingles found in at least half of
        its cluster. For near-duplicates this recovers the original, which is half as far from each
        of them as they are from one another.
        """
        leaders = cls(similarity)
        clusters = []
        pivots = cls(similarity)
        for shingles in candidates:
            distances = leaders.distances(shingles)
            if (distances > leaders._cell_radius + leaders._reach).all():
                leaders._add(shingles)
                clusters.append([shingles])
            elif distances.min() <= leaders._cell_radius:
                clusters[distances.argmin()].append(shingles)
        for cluster in clusters:
            shingles, counts = np.unique(np.concatenate(cluster), return_counts=True)
            pivots._add(shingles[counts >= min(len(cluster) / 2, counts.max())])
        return pivots

    def _add(self, shingles: np.ndarray) -> None:
        insert_indices = np.searchsorted(self._shingles, shingles)
        self._shingles = np.insert(self._shingles, insert_indices, shingles)
        self._holders = np.insert(self._holders, insert_indices, len(self._sizes))
        self._sizes = np.append(self._sizes, len(shingles))

    def distances(self, shingles: np.ndarray) -> np.ndarray:
        low, high = (
            np.searchsorted(self._shingles, shingles, side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            self._holders[expand_ranges(low, high - low)], minlength=len(self._sizes)
        )
        return 1 - overlaps / (len(shingles) + self._sizes - overlaps)

    def cells(self, shingles: np.ndarray) -> Iterator[tuple[int, float, bool]]:
        """Yield (cell, distance to its pivot, is_replica) for each cell the set is assigned to."""
        distances = self.distances(shingles).tolist()
        min_distance = min(distances, default=1.0)
        is_outlier = min_distance > self._cell_radius
        home_cell = len(distances) if is_outlier else distances.index(min_distance)
        yield home_cell, 1.0 if is_outlier else min_distance, False
        window = (
            min(min_distance + self._reach, self._cell_radius)
            + self._reach
            + DISTANCE_TOLERANCE
        )
        for cell, distance in enumerate(distances[:home_cell]):
            if distance <= window:
                yield cell, distance, True
