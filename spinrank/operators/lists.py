"""Normalize recommendation lists from any source into a common format."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from spinrank.operators.numbering import number_rows_by_key
from spinrank.operators.pairs import PAIR_KEYS
from spinrank.operators.skew import build_hot_key_filter

LIST_KEYS = ["algorithm", "user_id"]


def deduplicate_entries(df: DataFrame) -> DataFrame:
    """Drop null tracks and deduplicate each list, keeping the lowest ``rank`` per track."""
    non_null = df.filter(col("track_id").isNotNull())
    return non_null.groupBy(*LIST_KEYS, "track_id").agg(F.min("rank").alias("rank"))


@dataclass(frozen=True)
class RankedLists:
    """One recommendation list per algorithm and user.

    ``entries`` has one row per recommended track, with a contiguous 1-based ``position``.
    ``owners`` has one row per list. ``hot`` is a filter matching the lists that are too long for
    one task, or None if there are none.
    """

    entries: DataFrame
    owners: DataFrame
    hot: Column | None = None

    @classmethod
    def from_rows(cls, df: DataFrame) -> "RankedLists":
        """Build lists from raw (algorithm, user_id, track_id, rank) rows.

        The input may contain nulls, duplicates, rank gaps and ties.
        """
        list_keys_df = (
            df.filter(col("track_id").isNotNull()).select(*LIST_KEYS).distinct()
        )
        hot_filter = build_hot_key_filter(df, LIST_KEYS)
        if hot_filter is None:
            # With no hot keys, deduplication and row numbering can share a single shuffle.
            df = df.repartition(*LIST_KEYS)
        order_by = ["rank", "track_id"]
        entries = number_rows_by_key(
            deduplicate_entries(df), LIST_KEYS, order_by, "position", hot_filter
        )
        return cls(
            entries.select(*LIST_KEYS, "position", "track_id"), list_keys_df, hot_filter
        )

    def top(self, k: int) -> "RankedLists":
        """Truncate each list to its top ``k`` entries."""
        entries = self.entries.filter(col("position") <= k)
        return RankedLists(entries, self.owners)

    def without(self, pairs: DataFrame) -> DataFrame:
        """Exclude ``pairs`` and renumber ``position``, keeping the original as ``old_position``."""
        remaining = self.entries.join(pairs, PAIR_KEYS, "left_anti")
        remaining = remaining.select(
            *LIST_KEYS, "track_id", col("position").alias("old_position")
        )
        return number_rows_by_key(
            remaining, LIST_KEYS, ["old_position"], "position", self.hot
        )

    def labelled(self, truth: DataFrame) -> DataFrame:
        """Label each entry with ``hit`` (present in ``truth``) and ``gain`` (its plays, or 0)."""
        return self.entries.join(truth, PAIR_KEYS, "left").select(
            *self.entries.columns,
            col("plays").isNotNull().alias("hit"),
            coalesce("plays", lit(0)).alias("gain"),
        )

    def as_arrays(self) -> DataFrame:
        """Return one row per list, with ``track_ids`` ordered by position."""
        sorted_entries = sort_array(collect_list(struct("position", "track_id")))
        return self.entries.groupBy(*LIST_KEYS).agg(
            sorted_entries["track_id"].alias("track_ids")
        )


def collect_sorted_tracks() -> Column:
    """Aggregate deduplicated pairs into an ascending array of track ids."""
    return sort_array(collect_list("track_id"))
