"""Segmented tables that support incremental upserts without a full rewrite.

Each batch is published as a new segment of every table, so write cost scales with the batch size
rather than the table size. Rows that share a key are merged on read. When too many segments
accumulate, the small recent ones are compacted into one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinrank.files import Location
from spinrank.sources import snapshots
from spinrank.sources.records import records_to_dataframe

MAX_SEGMENTS = 12


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key columns and the aggregate function that merges each value column.

    The aggregates must be associative. A table without keys is append-only.
    """

    schema: str
    keys: Sequence[str] = ()
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def merged(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in self.merge.items()]
        return rows.groupBy(*self.keys).agg(*agg_exprs)


@dataclass(frozen=True)
class UpsertStore:
    """A set of tables under ``root`` that are updated together in one atomic commit per batch."""

    spark: SparkSession
    root: str
    tables: Mapping[str, TableSpec]
    partition_by: str | None = None

    def exists(self) -> bool:
        return snapshots.get_latest_snapshot(self.spark, self.root) is not None

    def properties(self) -> dict:
        """Return the properties stored with the last committed batch."""
        snapshot = snapshots.get_latest_snapshot(self.spark, self.root)
        return snapshot.properties if snapshot else {}

    def read(self, table: str) -> DataFrame:
        """Read the table as of the last committed batch, with one row per key."""
        spec = self.tables[table]
        snapshot = snapshots.get_latest_snapshot(self.spark, self.root)
        if snapshot is None:
            return records_to_dataframe(self.spark, [], spec.schema)
        df = snapshot.read(table)
        return spec.merged(df) if len(snapshot.segments[table]) > 1 else df

    def upsert(
        self, changes: Mapping[str, DataFrame], properties: Mapping | None = None
    ) -> None:
        """Upsert one DataFrame into each table. Duplicate keys and extra columns are allowed."""
        snapshot = snapshots.get_latest_snapshot(self.spark, self.root)
        new_segments, retained = {}, {}
        for name, spec in self.tables.items():
            df = changes[name].to(StructType.fromDDL(spec.schema))
            retained[name] = snapshot.segments[name] if snapshot else []
            if len(retained[name]) >= MAX_SEGMENTS:
                compact_from = self._first_small_segment(retained[name])
                df = snapshot.read(name, compact_from).unionByName(df)
                retained[name] = retained[name][:compact_from]
            new_segments[name] = spec.merged(df)
            if self.partition_by in df.columns:
                # Rebalance to write few files per partition; AQE still splits large partitions.
                new_segments[name] = new_segments[name].hint(
                    "rebalance", self.partition_by
                )
        snapshots.publish(
            self.root,
            new_segments,
            properties,
            partition_by=self.partition_by,
            keep=retained,
        )

    def _first_small_segment(self, segments: list[str]) -> int:
        """Return the index of the oldest segment no larger than all later segments combined.

        Compaction starts there, since the larger segments before it are not worth rewriting.
        """
        sizes = [
            Location(self.spark, f"{self.root}/{segment}").size()
            for segment in segments
        ]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        return next(candidates, len(sizes) - 1)
