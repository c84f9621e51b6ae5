"""Publish several Parquet tables and their properties atomically, as a versioned snapshot.

A job writes its tables to a new folder ``<root>/data-<id>/`` and then commits a numbered manifest
to ``<root>/_versions/``. Readers use the latest manifest, so a rerun replaces the output without
deleting anything, and partial writes are never visible. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from spinrank.files import Location, parquet_writer
from spinrank.runtime import map_concurrently, writing


@dataclass(frozen=True)
class Snapshot:
    """One published version. A table is the union of its segments, oldest first."""

    spark: SparkSession
    root: str
    version: int
    schemas: dict[str, dict]
    segments: dict[str, list[str]]
    properties: dict

    def read(self, table: str, first_segment: int = 0) -> DataFrame:
        schema = StructType.fromJson(self.schemas[table])
        segment_dfs = [
            self.spark.read.schema(schema).parquet(f"{self.root}/{segment}")
            for segment in self.segments[table][first_segment:]
        ]
        return reduce(DataFrame.unionByName, segment_dfs).select(schema.fieldNames())


def _get_manifest_location(spark: SparkSession, root: str, version: int) -> Location:
    return Location(spark, f"{root}/_versions/{version:08d}.json")


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Binary-search for the latest version. Versions are contiguous from 1, so none are listed."""

    def is_missing(version: int) -> bool:
        return not _get_manifest_location(spark, root, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def get_latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """Return the latest committed snapshot under ``root``, or None if there is none."""
    version = _find_latest_version(spark, root)
    if version == 0:
        return None
    manifest = json.loads(_get_manifest_location(spark, root, version).read_text())
    return Snapshot(spark, root, version, **manifest)


def load(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest committed snapshot under ``root``, or raise FileNotFoundError."""
    snapshot = get_latest_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no complete output under {root}")
    return snapshot


def publish(
    root: str,
    tables: Mapping[str, DataFrame],
    properties: Mapping | None = None,
    *,
    partition_by: str | None = None,
    keep: Mapping[str, list[str]] | None = None,
    options: Mapping | None = None,
) -> Snapshot:
    """Write ``tables`` and commit them as the current version of ``root``.

    Tables that have the column ``partition_by`` are partitioned by it. ``keep`` lists segments of
    the previous version to retain in each table, which turns the write into an append.
    ``options`` are passed to the Parquet writer.
    """
    spark = next(iter(tables.values())).sparkSession
    version = _find_latest_version(spark, root) + 1
    folder = f"data-{version:08d}-{uuid.uuid4().hex[:12]}"

    def write_table(name: str) -> list[str]:
        writer = parquet_writer(tables[name]).options(**(options or {}))
        if partition_by in tables[name].columns:
            writer = writer.partitionBy(partition_by)
        segment = f"{folder}/{name}.parquet"
        with writing(spark):
            writer.save(f"{root}/{segment}")
        return [*(keep or {}).get(name, []), segment]

    manifest = {
        "segments": dict(zip(tables, map_concurrently(spark, write_table, tables))),
        "schemas": {name: table.schema.jsonValue() for name, table in tables.items()},
        "properties": dict(properties or {}),
    }
    return _commit(spark, root, version, manifest)


def publish_properties(spark: SparkSession, root: str, properties: Mapping) -> Snapshot:
    """Publish a metadata-only version, whose properties can reference files the caller wrote."""
    manifest = {"segments": {}, "schemas": {}, "properties": dict(properties)}
    return _commit(spark, root, _find_latest_version(spark, root) + 1, manifest)


def _commit(spark: SparkSession, root: str, version: int, manifest: dict) -> Snapshot:
    temp_file = Location(
        spark, f"{root}/_versions/{version:08d}-{uuid.uuid4().hex[:12]}.draft"
    )
    temp_file.write_text(json.dumps(manifest, indent=1))
    temp_file.rename_to(_get_manifest_location(spark, root, version))
    return Snapshot(spark, root, version, **manifest)


def publish_table(root: str, name: str, table: DataFrame, **options) -> DataFrame:
    """Publish one table and read it back from storage."""
    return publish(root, {name: table}, **options).read(name)


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent digest, to check whether saved results came from the same data.

    The rows must be distinct.
    """
    count, digest = df.agg(F.count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{count}:{digest}"
