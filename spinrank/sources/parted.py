"""Large static tables, hash-bucketed by key so that a small batch scans only a few partitions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spinrank.sources import snapshots
from spinrank.sources.origins import fingerprint_files

BUCKET_COLUMN = "part"
PART_ROWS = 100_000
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class PartedTable:
    """A table stored as one partition folder per bucket, sorted by ``keys`` within each bucket."""

    rows: DataFrame
    keys: Sequence[str]
    parts: int

    @classmethod
    def kept_in(
        cls,
        folder: str,
        source: DataFrame,
        keys: Sequence[str],
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
        **settings,
    ) -> "PartedTable":
        """Load ``derive(source)``, rebuilding it if the source files or ``settings`` changed."""
        origin = {"files": fingerprint_files(source), "keys": list(keys), **settings}
        snapshot = snapshots.get_latest_snapshot(source.sparkSession, folder)
        if (
            snapshot is None
            or origin["files"] is None
            or snapshot.properties["origin"] != origin
        ):
            bucket_count = min(
                MAX_BUCKETS, max(1, math.ceil(source.count() / PART_ROWS))
            )
            bucketed = derive(source).withColumn(
                BUCKET_COLUMN, _get_bucket_id(keys, bucket_count)
            )
            # Adaptive query execution splits a hot key's bucket across several writers.
            ordered = bucketed.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
                BUCKET_COLUMN, *keys
            )
            properties = {"origin": origin, "parts": bucket_count}
            snapshot = snapshots.publish(
                folder, {"rows": ordered}, properties, partition_by=BUCKET_COLUMN
            )
        return cls(snapshot.read("rows"), keys, snapshot.properties["parts"])

    @property
    def part(self) -> Column:
        """The bucket id expression for any row that has the key columns."""
        return _get_bucket_id(self.keys, self.parts)

    def touched_by(self, batch: DataFrame) -> Column:
        """Return a partition-pruning filter for the buckets that can hold the keys of ``batch``."""
        buckets = batch.select(self.part).distinct().collect()
        return col(BUCKET_COLUMN).isin([bucket_id for (bucket_id,) in buckets])

    def near(self, batch: DataFrame) -> DataFrame:
        """Return all rows in the buckets that can hold the keys of ``batch``."""
        return self.rows.filter(self.touched_by(batch)).drop(BUCKET_COLUMN)


def _get_bucket_id(keys: Sequence[str], parts: int) -> Column:
    return pmod(xxhash64(*keys), lit(parts)).cast("int")
