"""Incremental document counts per line hash, stored as LSM-style levels of sorted runs.

Each run is a Parquet table bucketed and sorted by the hash, so Spark can merge-join a batch with it
without shuffling or sorting the run. A line's count is the sum across runs. Once a line reaches the
threshold within a single run, later batches skip it. A manifest lists the current runs, so a
partially written batch or compaction is never visible. Superseded runs stay on disk for readers of
older snapshots.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from spinrank.llm.common.frames import stored
from spinrank.runtime import get_shuffle_partitions, temporary_settings
from spinrank.sources import snapshots

HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high long, hash_low long, documents long"
_SORTED_BUCKET_SCAN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


@dataclass(frozen=True)
class LineCountStore:
    """Line counts stored under ``root``. A line in at least ``min_documents`` documents is common.

    Every ``fanout`` runs at one level are compacted into a single run at the next. The bucket count
    is fixed at the session's shuffle partition count when the first batch is added.
    """

    spark: SparkSession
    root: str
    min_documents: int = 10
    fanout: int = 4

    def __post_init__(self):
        if self.min_documents < 1 or self.fanout < 2:
            raise ValueError("min_documents must be at least 1, and fanout at least 2")

    def add(self, batch: str, lines: DataFrame) -> None:
        """Add counts for the output of ``hash_lines``. Idempotent for a given ``batch`` name."""
        state = self._state()
        if batch not in state["batches"]:
            state["runs"].append(
                self._write(self.open_counts(lines), 0, state["buckets"])
            )
            state["batches"].append(batch)
            snapshots.publish_properties(self.spark, self.root, state)
        self._compact(state)

    def open_counts(self, lines: DataFrame) -> DataFrame:
        """Count a batch's documents per line, excluding lines already common in any single run."""
        state = self._state()
        counts = lines.groupBy(*HASH_COLUMNS).agg(
            count_distinct("row_key").alias("documents")
        )
        for run in state["runs"]:
            common_hashes = self._common(self._read(run, state["buckets"]))
            counts = counts.join(common_hashes.hint("merge"), HASH_COLUMNS, "anti")
        return counts

    def common_among(self, lines: DataFrame) -> DataFrame:
        """Materialize the distinct hashes in ``lines`` that are common across all batches so far."""
        state = self._state()
        counts = lines.select(*HASH_COLUMNS).distinct().withColumn("documents", lit(0))
        for run in state["runs"]:
            run_counts = (
                self._read(run, state["buckets"])
                .toDF(*HASH_COLUMNS, "more")
                .hint("merge")
            )
            total = (col("documents") + zeroifnull("more")).alias("documents")
            counts = counts.join(run_counts, HASH_COLUMNS, "left").select(
                *HASH_COLUMNS, total
            )
        with temporary_settings(self.spark, _SORTED_BUCKET_SCAN_SETTINGS):
            return stored(self._common(counts))

    def levels(self) -> list[int]:
        """Return the level of each current run, oldest first."""
        return [run["level"] for run in self._state()["runs"]]

    def _state(self) -> dict:
        snapshot = snapshots.get_latest_snapshot(self.spark, self.root)
        if snapshot is None:
            num_buckets = get_shuffle_partitions(self.spark)
            return dict(
                min_documents=self.min_documents,
                buckets=num_buckets,
                runs=[],
                batches=[],
            )
        if (
            stored_threshold := snapshot.properties["min_documents"]
        ) != self.min_documents:
            raise ValueError(
                f"the runs in {self.root} were made with min_documents={stored_threshold}"
            )
        return snapshot.properties

    def _compact(self, state: dict) -> None:
        """Compact full levels. Newer runs never have a higher level, so a full level is at the end."""
        runs = state["runs"]
        num_buckets = state["buckets"]
        while (
            len(level_runs := [r for r in runs if r["level"] == runs[-1]["level"]])
            >= self.fanout
        ):
            # Read as plain Parquet: Spark 4.1 does not aggregate across a union of bucketed scans.
            paths = [f"{self.root}/{run['name']}" for run in level_runs]
            counts = self.spark.read.schema(_RUN_SCHEMA).parquet(*paths)
            runs[-len(level_runs) :] = [
                self._write(counts, level_runs[0]["level"] + 1, num_buckets)
            ]
            snapshots.publish_properties(self.spark, self.root, state)

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("documents") >= self.min_documents).select(
            *HASH_COLUMNS
        )

    def _write(self, counts: DataFrame, level: int, num_buckets: int) -> dict:
        """Sum the counts per hash and write them as a new run.

        Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        partitioned = counts.repartition(num_buckets, *HASH_COLUMNS)
        totals = partitioned.groupBy(*HASH_COLUMNS).agg(
            F.sum("documents").alias("documents")
        )
        writer = totals.write.bucketBy(num_buckets, HASH_COLUMNS).sortBy(HASH_COLUMNS)
        with temporary_settings(self.spark, _SORTED_BUCKET_SCAN_SETTINGS):
            writer.saveAsTable(table_name, "parquet", path=f"{self.root}/{table_name}")
        self.spark.sql(f"DROP TABLE {table_name}")
        return {"name": table_name, "level": level}

    def _read(self, run: dict, num_buckets: int) -> DataFrame:
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_cols = ", ".join(HASH_COLUMNS)
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({_RUN_SCHEMA})
            USING parquet CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS
            LOCATION {{folder}}""",
            folder=f"{self.root}/{run['name']}",
        )
        run_df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return run_df
