"""Read play updates as a stream and apply each micro-batch to stored tables exactly once."""

import re
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spinrank.files import Location
from spinrank.runtime import materialize, scratch_scope
from spinrank.sources.tables import SCHEMAS, read_table
from spinrank.sources.upserts import UpsertStore

UPDATES_TABLE = "play_updates"
# This also bounds how many duplicates of one update a single task can receive.
MAX_BATCH_BYTES = 4 << 30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class FeedConfig:
    """Trigger and batch size options for the update stream.

    By default, a run processes all files that have arrived since the previous run and then stops.
    With ``interval``, such as "1 minute", it keeps polling for new files. ``files_per_batch``
    replaces the default byte limit per micro-batch with a file count limit.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The updates in ``<data_dir>/play_updates.parquet``, one file or a growing folder."""
        if Location(spark, f"{data_dir}/{UPDATES_TABLE}.parquet").size() > 0:
            # Validate the schema with the batch reader; a stream reads missing columns as null.
            read_table(spark, data_dir, UPDATES_TABLE)
        # The default maxFileAge would skip files that are much older than the newest one.
        reader = spark.readStream.schema(SCHEMAS[UPDATES_TABLE]).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        # The file source accepts a single file only if the path is a glob pattern.
        escaped_dir = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", str(data_dir))
        return reader.parquet(f"{escaped_dir}/{{{UPDATES_TABLE}.parquet}}")

    def maintain(
        self,
        store: UpsertStore,
        stream_df: DataFrame,
        build_changes: Callable[[DataFrame, int], Mapping[str, DataFrame]],
    ) -> None:
        """Upsert ``build_changes(batch_df, batch_id)`` into ``store`` for every micro-batch.

        The batch ID is committed with the changes, which makes the write idempotent: a batch that
        Spark replays after a restart is detected and skipped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            last_commit = store.properties()
            if last_commit.get("query", query_id) != query_id:
                raise RuntimeError(
                    f"the tables in {store.root} belong to another stream checkpoint"
                )
            with scratch_scope():
                # Materialize even a replayed batch, because that advances the streaming state.
                # Move it to the caller's session, since AQE is disabled in the stream's session.
                batch_df = materialize(batch_df, store.spark)
                if batch_id > last_commit.get("batch", -1):
                    store.upsert(
                        build_changes(batch_df, batch_id),
                        {"query": query_id, "batch": batch_id},
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{store.root}/_stream"
        )
        _start(
            store.spark, writer.trigger(**trigger).foreachBatch(process_batch)
        ).awaitTermination()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the on-disk RocksDB state store, unless a provider is already set."""
    with _QUERY_START_LOCK:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
            return writer.start()
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, without a watermark as duplicates can be arbitrarily late."""
    return updates_df.dropDuplicates(["update_id"])


def deduplicate_updates_and_keys(updates_df: DataFrame, *key_cols: str) -> DataFrame:
    """Emit one row per update (``is_update`` true) and one per distinct key (``is_update`` false).

    A single stateful operator thus provides the input for both sums and distinct counts, and both
    become plain sums that can be added to a stored table.
    """
    is_update = col("is_update")
    exploded_df = updates_df.withColumn("is_update", explode(lit([True, False])))
    dedup_cols = {
        "_update": when(is_update, col("update_id")),
        **{f"_{name}": when(~is_update, col(name)) for name in key_cols},
    }
    return (
        exploded_df.withColumns(dedup_cols)
        .dropDuplicates(list(dedup_cols))
        .drop(*dedup_cols)
    )
