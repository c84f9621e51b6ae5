"""Streaming job entry points.

Each job stores its tables and checkpoint in ``out_dir``, resumes from there on the next run, and
returns the stored result. ``feed`` takes the options of FeedConfig. Late updates are never dropped,
and results do not depend on micro-batch boundaries or arrival order.

Static lookup tables are bucketed and written once to ``<out_dir>/static``, and each micro-batch
reads only the buckets it needs. An output directory that was initialized from different training
data is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from spinrank.functions.columns import TIE_DECIMALS, utc_date
from spinrank.functions.selection import Ranking
from spinrank.models import bias
from spinrank.models.factors import read_model
from spinrank.operators.lists import RankedLists
from spinrank.operators.metrics import CUTOFF
from spinrank.operators.pairs import (
    PAIR_KEYS,
    filter_by_users,
    pairs_by_user,
    filter_rejected_rows,
    users_of,
    filter_valid_rows,
)
from spinrank.operators.skew import skew_join
from spinrank.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    releases_scratch,
)
from spinrank.search.exact import Shelves, search
from spinrank.sources.origins import validate_origin
from spinrank.sources.parted import BUCKET_COLUMN, PartedTable
from spinrank.sources.tables import SCHEMAS, TRAIN, read_split, read_table
from spinrank.sources.upserts import TableSpec, UpsertStore
from spinrank.streaming.feed import (
    UPDATES_TABLE,
    FeedConfig,
    deduplicate_updates,
    deduplicate_updates_and_keys,
)

PLAY_COUNTS_SPECS = {
    "play_counts": TableSpec(
        "user_id string, track_id string, plays bigint, updates bigint, last_played_at timestamp",
        keys=PAIR_KEYS,
        merge={"plays": F.sum, "updates": F.sum, "last_played_at": F.max},
    ),
    "quarantine": TableSpec(f"{SCHEMAS[UPDATES_TABLE]}, reason string"),
}
TRACK_TOTALS_SPECS = {
    "track_totals": TableSpec(
        "track_id string, pairs bigint, plays bigint",
        keys=["track_id"],
        merge={"pairs": F.sum, "plays": F.sum},
    )
}
DAILY_PLAYS_SPECS = {
    "daily_plays": TableSpec(
        "play_date date, track_id string, plays bigint, listeners bigint, late_updates bigint",
        keys=["play_date", "track_id"],
        merge={"plays": F.sum, "listeners": F.sum, "late_updates": F.sum},
    )
}
LIST_HITS_SPECS = {
    "list_hits": TableSpec(
        "algorithm string, received_date date, updates bigint, hits bigint",
        keys=["algorithm", "received_date"],
        merge={"updates": F.sum, "hits": F.sum},
    )
}
REFRESHED_LISTS_SPECS = {
    "lists": TableSpec(
        """user_id string, entries array<struct<rank: int, track_id: string, score: double>>,
            batch bigint""",
        keys=["user_id"],
        merge={"entries": lambda name: max_by(name, "batch"), "batch": F.max},
    ),
    "heard": TableSpec(f"user_id string, track_id string, {BUCKET_COLUMN} int"),
}


@releases_scratch
def stream_play_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **feed
) -> DataFrame:
    """Maintain play counts per user and track, and quarantine invalid updates with a reason."""
    feed_config = FeedConfig(**feed)
    store = UpsertStore(
        spark,
        resolve_output_folder(spark, out_dir, "stream_play_counts"),
        PLAY_COUNTS_SPECS,
    )

    def build_changes(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        counts_df = filter_valid_rows(batch_df).withColumns(
            {
                "plays": col("count"),
                "updates": lit(1),
                "last_played_at": col("played_at"),
            }
        )
        return {"play_counts": counts_df, "quarantine": filter_rejected_rows(batch_df)}

    feed_config.maintain(
        store, deduplicate_updates(feed_config.read(spark, data_dir)), build_changes
    )
    return store.read("play_counts")


def read_current_track_biases(
    spark: SparkSession, folder: str, damping: float = bias.DAMPING
) -> DataFrame:
    """Read the ``stream_bias_tracks`` model in ``folder`` as of its last committed batch.

    Only totals are stored, and biases are computed on read. Every batch shifts the global mean and
    therefore every bias, but this way it only has to write the tracks it contains.
    """
    totals_df = UpsertStore(spark, folder, TRACK_TOTALS_SPECS).read("track_totals")
    mean, _ = bias.global_mean(totals_df)
    return totals_df.withColumns(
        {
            "global_mean": lit(mean).cast("double"),
            "bias": bias.track_bias(mean, damping),
        }
    )


@releases_scratch
def stream_bias_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    damping: float = bias.DAMPING,
    **feed,
) -> DataFrame:
    """Maintain the baseline's global mean and track biases, initialized from the training data."""
    feed_config = FeedConfig(**feed)
    store = UpsertStore(
        spark,
        resolve_output_folder(spark, out_dir, "stream_bias_tracks"),
        TRACK_TOTALS_SPECS,
    )
    train_df = filter_valid_rows(read_split(spark, data_dir, TRAIN))
    validate_origin(store.root, train_df)
    train_pairs = PartedTable.kept_in(
        f"{store.root}/static/pairs", train_df, ["user_id"], pairs_by_user
    )
    if not store.exists():
        store.upsert({"track_totals": bias.track_totals(train_pairs.rows)})

    def build_changes(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        batch_pairs_df = batch_df.filter("NOT is_update").select(PAIR_KEYS)
        # Semi-join the training pairs to the batch first, so a small batch does not shuffle them.
        known_pairs_df = train_pairs.near(batch_pairs_df).join(
            batch_pairs_df, PAIR_KEYS, "left_semi"
        )
        new_pairs_df = batch_pairs_df.join(
            known_pairs_df, PAIR_KEYS, "left_anti"
        ).select("track_id", lit(1), lit(0))
        new_plays_df = batch_df.filter("is_update").select("track_id", lit(0), "count")
        return {
            "track_totals": new_pairs_df.union(new_plays_df).toDF(
                "track_id", "pairs", "plays"
            )
        }

    updates_df = filter_valid_rows(feed_config.read(spark, data_dir)).select(
        "update_id", *PAIR_KEYS, "count"
    )
    feed_config.maintain(
        store, deduplicate_updates_and_keys(updates_df, *PAIR_KEYS), build_changes
    )
    return read_current_track_biases(spark, store.root, damping)


@releases_scratch
def stream_daily_track_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **feed
) -> DataFrame:
    """Maintain daily plays and exact listener counts per track, revising past days for late data.

    An update is assigned to the UTC date of ``played_at``, falling back to ``received_at``. The
    table is partitioned by date, and a batch writes only to the partitions it affects.
    """
    feed_config = FeedConfig(**feed)
    folder = resolve_output_folder(spark, out_dir, "stream_daily_track_plays")
    store = UpsertStore(spark, folder, DAILY_PLAYS_SPECS, partition_by="play_date")

    def build_changes(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        is_update = col("is_update")
        is_late = utc_date(col("received_at")) > col("play_date")
        delta_cols = {
            "plays": when(is_update, col("count")).otherwise(0),
            "listeners": (~is_update).cast("int"),
            "late_updates": (is_update & is_late).cast("int"),
        }
        return {"daily_plays": batch_df.withColumns(delta_cols)}

    updates_df = filter_valid_rows(feed_config.read(spark, data_dir))
    dated_df = updates_df.withColumn(
        "play_date", utc_date(coalesce("played_at", "received_at"))
    )
    feed_config.maintain(
        store,
        deduplicate_updates_and_keys(dated_df, "play_date", *PAIR_KEYS),
        build_changes,
    )
    return store.read("daily_plays")


@releases_scratch
def stream_list_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = CUTOFF,
    **feed,
) -> DataFrame:
    """Monitor each algorithm's daily hit rate on the users' top ``cutoff`` recommendations."""
    feed_config = FeedConfig(**feed)
    store = UpsertStore(
        spark,
        resolve_output_folder(spark, out_dir, "stream_list_hits"),
        LIST_HITS_SPECS,
    )
    top_recs = PartedTable.kept_in(
        f"{store.root}/static/list_heads",
        read_table(spark, data_dir, "rec_lists"),
        ["user_id"],
        lambda df: RankedLists.from_rows(df).top(cutoff).as_arrays(),
        cutoff=cutoff,
    )

    def build_changes(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        delta_cols = {
            "received_date": utc_date(col("received_at")),
            "updates": lit(1),
            "hits": array_contains("track_ids", col("track_id")).cast("int"),
        }
        return {
            "list_hits": skew_join(
                batch_df, top_recs.near(batch_df), "user_id"
            ).withColumns(delta_cols)
        }

    feed_config.maintain(
        store,
        deduplicate_updates(filter_valid_rows(feed_config.read(spark, data_dir))),
        build_changes,
    )
    return store.read("list_hits").withColumn("hit_rate", col("hits") / col("updates"))


@releases_scratch
def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = CUTOFF,
    **feed,
) -> DataFrame:
    """Recompute a user's recommendations as their plays arrive, excluding already played tracks."""
    feed_config = FeedConfig(**feed)
    folder = resolve_output_folder(spark, out_dir, "stream_refresh_recommendations")
    store = UpsertStore(
        spark, folder, REFRESHED_LISTS_SPECS, partition_by=BUCKET_COLUMN
    )
    model = read_model(spark, data_dir, model_dir)
    train_df = filter_valid_rows(read_split(spark, data_dir, TRAIN)).select(PAIR_KEYS)
    validate_origin(folder, train_df)
    train_pairs, user_factors, track_index = run_concurrently(
        spark,
        lambda: PartedTable.kept_in(
            f"{folder}/static/heard", train_df, ["user_id"], lambda df: df.distinct()
        ),
        lambda: PartedTable.kept_in(f"{folder}/static/users", model.users, ["user_id"]),
        lambda: Shelves.of(model),
    )

    def build_changes(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        users_df = materialize(
            user_factors.near(batch_df).join(users_of(batch_df), "user_id", "left_semi")
        )
        history_df = train_pairs.rows.unionByName(store.read("heard")).filter(
            train_pairs.touched_by(users_df)
        )
        played_df = filter_by_users(
            history_df.select(PAIR_KEYS).unionByName(batch_df), users_df
        ).distinct()
        entry = struct("rank", "track_id", "score")
        entries = sort_array(collect_list(entry)).alias("entries")
        recs_df = search(users_df, track_index, Ranking(k, TIE_DECIMALS), played_df)
        # A user who has now played every track gets a null list, overwriting the previous one.
        recs_df = users_df.join(
            recs_df.groupBy("user_id").agg(entries), "user_id", "left"
        )
        return {
            "lists": recs_df.withColumn("batch", lit(batch_id).cast("bigint")),
            "heard": batch_df.withColumn(BUCKET_COLUMN, train_pairs.part),
        }

    new_pairs_df = (
        filter_valid_rows(feed_config.read(spark, data_dir))
        .select(PAIR_KEYS)
        .dropDuplicates()
    )
    feed_config.maintain(store, new_pairs_df, build_changes)
    return store.read("lists").select("user_id", inline("entries"))
