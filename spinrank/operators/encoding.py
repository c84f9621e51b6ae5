"""Dense integer indices for user and track ids, stored as tables so they scale to any size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from spinrank.operators.numbering import number_rows
from spinrank.operators.skew import join_by_popularity, star_join
from spinrank.runtime import map_concurrently
from spinrank.sources import snapshots

USER, TRACK = KINDS = ("user", "track")


@dataclass(frozen=True)
class IdIndex:
    """User and track lookup tables with columns (id, pairs, idx). ``idx`` is contiguous from 0."""

    users: DataFrame
    tracks: DataFrame

    @classmethod
    def by_frequency(
        cls, pairs: DataFrame, extra_ids: DataFrame | None = None
    ) -> "IdIndex":
        """Index ids by descending pair count, breaking ties by id.

        ``extra_ids`` holds (kind, id) rows that are indexed even if they have no pairs.
        """
        return cls._numbered(pairs, [desc("pairs"), "id"], extra_ids)

    @classmethod
    def by_id(cls, pairs: DataFrame) -> "IdIndex":
        """Index ids in bytewise order."""
        return cls._numbered(pairs, ["id"])

    @classmethod
    def _numbered(
        cls, pairs: DataFrame, order_by: list, extra_ids: DataFrame | None = None
    ) -> "IdIndex":
        def build_lookup(kind: str) -> DataFrame:
            ids = pairs.select(col(f"{kind}_id").alias("id"), lit(1).alias("pairs"))
            if extra_ids is not None:
                ids = ids.union(
                    extra_ids.filter(col("kind") == kind).select("id", lit(0))
                )
            pair_counts = ids.groupBy("id").agg(F.sum("pairs").alias("pairs"))
            return number_rows(pair_counts, order_by, "idx")[0]

        return cls.of_each_kind(pairs.sparkSession, build_lookup)

    @classmethod
    def of_each_kind(
        cls, spark: SparkSession, build_fn: Callable[[str], DataFrame]
    ) -> "IdIndex":
        return cls(*map_concurrently(spark, build_fn, KINDS))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IdIndex":
        snapshot = snapshots.load(spark, folder)
        return cls(snapshot.read("user_index"), snapshot.read("track_index"))

    def tables(self) -> dict[str, DataFrame]:
        """Return the lookup tables, keyed by the names that ``load`` expects."""
        return {"user_index": self.users, "track_index": self.tracks}

    def save(self, folder: str) -> "IdIndex":
        """Write the lookup tables and return an index backed by the saved copies."""
        snapshots.publish(folder, self.tables())
        return IdIndex.load(self.users.sparkSession, folder)

    def of_kind(self, kind: str) -> DataFrame:
        return self.users if kind == USER else self.tracks

    def rows(self) -> DataFrame:
        """Return the union of both lookup tables as (kind, id, pairs, idx)."""
        users, tracks = (
            self.of_kind(kind).select(lit(kind).alias("kind"), "*") for kind in KINDS
        )
        return users.unionByName(tracks)

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Add user_idx and track_idx to materialized pairs, dropping those with an unindexed id."""
        users = self.users.select("id", "idx").toDF("user_id", "user_idx")
        tracks = self.tracks.select("id", "idx", "pairs").toDF(
            "track_id", "track_idx", "_pairs"
        )
        with_tracks = join_by_popularity(pairs, tracks, "track_id", "_pairs")
        encoded = star_join(with_tracks, [(users, "user_id")], keyed_like=pairs)
        return encoded.select(*pairs.columns, "user_idx", "track_idx")


def append_new_ids(folder: str, updates: DataFrame) -> IdIndex:
    """Assign the next free indices to ids in ``updates`` that are missing from the saved index.

    New ids are ordered by earliest ``received_at``, then by id, and have 0 pairs. Existing rows are
    neither changed nor rewritten, so saved models stay valid.
    """
    spark = updates.sparkSession
    saved_index = IdIndex.load(spark, folder)

    def index_new_ids(kind: str) -> DataFrame:
        existing = saved_index.of_kind(kind)
        ids = updates.groupBy(col(f"{kind}_id").alias("id"))
        new_ids = ids.agg(F.min("received_at").alias("arrival")).join(
            existing, "id", "left_anti"
        )
        numbered, _ = number_rows(new_ids, ["arrival", "id"], "idx")
        idx = col("idx") + existing.count()
        return numbered.select(
            "id", lit(0).cast("bigint").alias("pairs"), idx.alias("idx")
        )

    delta = IdIndex.of_each_kind(spark, index_new_ids)
    snapshots.publish(
        folder, delta.tables(), keep=snapshots.load(spark, folder).segments
    )
    return IdIndex.load(spark, folder)
