"""Incrementally merge play updates into the stored training table."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from spinrank.operators.pairs import PAIR_KEYS, deduplicate_updates, filter_valid_rows
from spinrank.runtime import materialize, resolve_output_folder, releases_scratch
from spinrank.sources.origins import validate_origin
from spinrank.sources.records import records_to_dataframe
from spinrank.sources.tables import TRAIN, read_split, read_table
from spinrank.sources.upserts import TableSpec, UpsertStore

_TABLE_SPECS = {
    "plays": TableSpec(
        "user_id string, track_id string, plays bigint, added_plays bigint",
        keys=PAIR_KEYS,
        merge={"plays": F.sum, "added_plays": F.sum},
    ),
    "applied": TableSpec("update_id bigint"),
}


class TrainingTable:
    """A stored table of training pairs that applies each update exactly once.

    Applied update IDs are committed atomically with the plays they add, so a batch can be
    replayed, split differently or interrupted without losing or double-counting an update.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = UpsertStore(spark, folder, _TABLE_SPECS)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table from the raw training rows if it does not exist yet.

        Raises a StaleStateError if it was initialized from different rows.
        """
        validate_origin(self._store.root, filter_valid_rows(rows))
        if not self._store.exists():
            zero_added_plays = lit(0).cast("bigint").alias("added_plays")
            plays = filter_valid_rows(rows).select(
                *PAIR_KEYS, col("count").alias("plays"), zero_added_plays
            )
            applied_ids = records_to_dataframe(
                rows.sparkSession, [], _TABLE_SPECS["applied"].schema
            )
            self._store.upsert({"plays": plays, "applied": applied_ids})

    def merge(self, updates: DataFrame) -> None:
        """Add the play counts from updates that have not been applied yet."""
        applied_ids = self._store.read("applied")
        new_updates = materialize(
            deduplicate_updates(updates).join(applied_ids, "update_id", "left_anti")
        )
        plays = new_updates.select(
            *PAIR_KEYS, col("count").alias("plays"), col("count").alias("added_plays")
        )
        self._store.upsert({"plays": plays, "applied": new_updates.select("update_id")})

    def read(self) -> DataFrame:
        """Return (user_id, track_id, plays, added_plays) as of the last committed merge."""
        return self._store.read("plays")


def _split_by_arrival_time(updates: DataFrame, batches: int) -> list[DataFrame]:
    """Split the updates into batches that cover equal intervals of ``received_at``."""
    micros = unix_micros("received_at")
    min_micros, max_micros = updates.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return []
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * batch // batches
        for batch in range(batches + 1)
    ]
    timestamps = [timestamp_micros(lit(bound)) for bound in bounds]
    received_at = col("received_at")
    return [
        updates.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(timestamps)
    ]


@releases_scratch
def merge_play_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Merge play updates into the stored training table before the next training run.

    Updates are applied in ``batches`` commits, so an interruption loses at most one batch of work.
    Returns the table with each pair's ``status``: inserted, updated or unchanged.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    table = TrainingTable(
        spark, resolve_output_folder(spark, out_dir, "merge_play_updates")
    )
    updates = read_table(spark, data_dir, "play_updates").drop("played_at")
    table.start_from(read_split(spark, data_dir, TRAIN))
    for batch in _split_by_arrival_time(updates, batches):
        table.merge(batch)
    status = (
        when(col("added_plays") == 0, "unchanged")
        .when(col("added_plays") == col("plays"), "inserted")
        .otherwise("updated")
    )
    return table.read().withColumn("status", status)
