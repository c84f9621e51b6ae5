"""Approximate nearest-neighbour search over tracks by cosine, using an inverted file (IVF) index.

Each track is assigned to the cell of its nearest centroid, and searches only its ``nprobe`` nearest
cells. ``nprobe`` is tuned to the target recall using the exact neighbours of a sample of tracks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
)

from spinrank.functions.columns import DEFAULT_SEED, TIE_DECIMALS, random_key
from spinrank.functions.matrices import to_arrays, to_matrix
from spinrank.functions.selection import Ranking
from spinrank.models import directions
from spinrank.models.factors import FactorModel
from spinrank.runtime import materialize
from spinrank.search import exact
from spinrank.search.scoring import score_visits, slices_for
from spinrank.sources.records import records_to_dataframe

KMEANS_ITERATIONS = 4


@dataclass(frozen=True)
class CellSearchConfig:
    """IVF settings: one cell per ``cell_tracks`` tracks, up to ``max_cells``; then cells grow."""

    cell_tracks: int = 200
    max_cells: int = 32_768
    recall: float = 0.97
    probes: int = 500
    seed: int = DEFAULT_SEED

    def nearest(self, tracks: DataFrame, k: int) -> DataFrame:
        """Return each track's ``k`` neighbours as (track_id, rank, similar_track_id, similarity).

        All-zero vectors are dropped. Lists are always complete: a track whose probed cells yield
        too few neighbours falls back to exact search.
        """
        tracks = materialize(
            directions.normalize_features(tracks).withColumn("bias", lit(0.0))
        )
        schema = "user_id string, rank int, track_id string, score double"
        neighbours = records_to_dataframe(tracks.sparkSession, [], schema)
        if track_count := tracks.count():
            cell_count = min(self.max_cells, math.ceil(track_count / self.cell_tracks))
            centroids = self._centres(tracks, cell_count)
            indexed = materialize(
                tracks.withColumn("cell", _find_nearest_cells(centroids, 1)[0])
            )
            neighbours = materialize(
                _visit_cells(indexed, centroids, self._reach(indexed, centroids, k), k)
            )
            complete = neighbours.filter(col("rank") == min(k, track_count - 1)).select(
                "user_id"
            )
            incomplete = materialize(
                _tracks_as_users(tracks).join(complete, "user_id", "left_anti")
            )
            if not incomplete.isEmpty():
                neighbours = neighbours.join(complete, "user_id").unionByName(
                    _find_exact_neighbours(incomplete, tracks, k)
                )
        return neighbours.select("user_id", "rank", "track_id", "score").toDF(
            "track_id", "rank", "similar_track_id", "similarity"
        )

    def _centres(self, tracks: DataFrame, count: int) -> np.ndarray:
        centroids = directions.sample_centroids(tracks, count, self.seed)
        for _ in range(KMEANS_ITERATIONS):
            centroids = directions.l2_normalize(
                directions.sum_by_centroid(tracks, centroids) + centroids
            )
        return centroids

    def _reach(self, indexed: DataFrame, centroids: np.ndarray, k: int) -> int:
        """Estimate ``nprobe``, the number of cells to search per track for the target recall."""
        sample_key = random_key(self.seed, "probes", col("track_id"))
        sample = materialize(
            _tracks_as_users(indexed.orderBy(sample_key).limit(self.probes))
        )
        neighbours = _find_exact_neighbours(sample, indexed, k).join(
            indexed.select("track_id", "cell"), "track_id"
        )
        neighbour_cells = neighbours.groupBy("user_id").agg(
            collect_list("cell").alias("cells")
        )
        cell_ranks = [1]
        for row in sample.join(neighbour_cells, "user_id").collect():
            cosines = centroids @ row.features
            cell_ranks.extend((cosines >= cosines[row.cells, None]).sum(axis=1))
        return math.ceil(np.quantile(cell_ranks, self.recall))


def _tracks_as_users(tracks: DataFrame) -> DataFrame:
    return tracks.select(col("track_id").alias("user_id"), "features", "bias")


def _find_exact_neighbours(users: DataFrame, tracks: DataFrame, k: int) -> DataFrame:
    self_pairs = users.select("user_id", col("user_id").alias("track_id"))
    return exact.recommend_top_tracks(FactorModel.of(users, tracks), k, self_pairs)


def _find_nearest_cells(centroids: np.ndarray, count: int) -> Column:
    def find_nearest(features: pa.Array) -> pa.Array:
        return to_arrays(
            directions.nearest_centroids(to_matrix(features), centroids, count)
        )

    return arrow_udf(find_nearest, "array<int>")("features")


def _visit_cells(
    indexed: DataFrame, centroids: np.ndarray, nprobe: int, k: int
) -> DataFrame:
    """Search each track's own cell first, and use its k-th score as a threshold for other cells."""
    ranking = Ranking(k, TIE_DECIMALS)
    cell = col("cell")
    queries = indexed.withColumnRenamed("track_id", "user_id")
    queries = materialize(
        queries.withColumn("cells", _find_nearest_cells(centroids, nprobe))
    )
    local_queries = queries.filter(array_contains("cells", cell))
    local_results = _search_cells(
        indexed, local_queries.withColumn("floor", lit(None).cast("double")), ranking
    )
    local_results = materialize(local_results)
    thresholds = local_results.groupBy("user_id").agg(
        F.max(get("entries", k - 1)["score"]).alias("floor")
    )
    other_queries = materialize(queries.join(thresholds, "user_id", "left"))
    other_results = _search_cells(
        indexed, other_queries.withColumn("cell", explode(_get_other_cells())), ranking
    )
    entries = local_results.unionByName(other_results).select(
        "user_id", inline("entries")
    )
    return exact.best_per_user(entries, ranking)


def _get_other_cells() -> Column:
    return array_except("cells", array("cell"))


def _search_cells(
    indexed: DataFrame, queries: DataFrame, ranking: Ranking
) -> DataFrame:
    """Score each query against its cell. Large cells are sharded and their queries sliced."""
    query_counts = dict(queries.groupBy("cell").count().collect())
    layout, tile_count = [], 0
    for cell, cell_size in indexed.groupBy("cell").count().collect():
        shards = math.ceil(cell_size / exact.MAX_SHELF_TRACKS)
        slices = slices_for(query_counts.get(cell, 1), ranking.k)
        layout.append(
            {"cell": cell, "start": tile_count, "shelves": shards, "slices": slices}
        )
        tile_count += shards * slices
    schema = "cell int, start int, shelves int, slices int"
    layout = broadcast(records_to_dataframe(indexed.sparkSession, layout, schema))

    def assign_tiles(df: DataFrame, shard_id: Column) -> DataFrame:
        sharded = df.join(layout, "cell").withColumn("shelf", shard_id)
        return sharded.withColumn(
            "first_tile", col("start") + col("shelf") * col("slices")
        )

    null_score = lit(None).cast("double")
    shards = assign_tiles(indexed, pmod(F.hash("track_id"), col("shelves")))
    queries = assign_tiles(queries, explode(sequence(lit(0), col("shelves") - 1)))
    self_exclusion = {
        "user_id": col("track_id"),
        "wanted": lit(False),
        "score": null_score,
    }
    return score_visits(
        queries, shards, shards.withColumns(self_exclusion), tile_count, ranking
    )
