"""Score users against shards of tracks, one bounded tile at a time.

A *shard* (``shelf`` in column names) is a bounded set of tracks, and a *query* (or visit) scores
one user against one shard. A shard's queries are hash-partitioned by user id into *slices*. A slice
and its shard form a *tile*, which is scored as a matrix product. The search algorithms built on
this module decide which users query which shards.

A tile whose shard is shuffled to it may hold more queries than fit in one matrix product. These are
then processed in batches.

Queries, flagged pairs and tracks identify their shard by ``first_tile`` and its ``slices`` count.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spinrank.functions.selection import (
    LABELLED_SCHEMA,
    LISTS_SCHEMA,
    Ranking,
    label_hits,
    rank_tile,
)
from spinrank.operators.pairs import PAIR_KEYS
from spinrank.runtime import freeze_worker_gc, get_task_count

MAX_TILE_USERS = 32_768
MAX_TILE_ENTRIES = 4_000_000
# A shuffled shard is serialized in up to this many parts, to spread its replication across tasks.
PARTS_PER_SHARD = 32


def _get_query_batch_size(entries_per_visit: int, max_size: int) -> int:
    return max(1, min(max_size, MAX_TILE_ENTRIES // entries_per_visit))


def slices_for(query_count: int, entries_per_visit: int) -> int:
    """Return the number of slices needed for one shard's queries."""
    return math.ceil(
        query_count / _get_query_batch_size(entries_per_visit, MAX_TILE_USERS)
    )


def get_batched_slice_count(
    query_count: int, pairs_per_query: int, shard_size: int
) -> int:
    """Return the lower slice count for batched queries, with slices about as large as the shard."""
    return math.ceil(query_count / _get_query_batch_size(pairs_per_query, shard_size))


def build_track_vector() -> Column:
    """Append (1, bias) to the features, so the dot product with a user vector adds both biases."""
    return concat("features", array(lit(1.0), "bias")).alias("vector")


def _build_user_vector() -> Column:
    return concat("features", array("bias", lit(1.0))).alias("vector")


def _get_tile_id() -> Column:
    tile = col("first_tile") + pmod(xxhash64("user_id"), col("slices"))
    return tile.cast("int").alias("tile")


def _packed(table: pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(column: pa.ChunkedArray) -> list[pa.Table]:
    return [
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in column.drop_null()
    ]


def pack_flagged_pairs(flagged_pairs: DataFrame) -> DataFrame:
    """Serialize flagged pairs for reuse across searches: one dictionary-encoded row per tile."""

    def serialize_tile(rows: pa.Table) -> pa.Table:
        columns = {name: rows[name].combine_chunks() for name in (*PAIR_KEYS, "wanted")}
        table = pa.table(
            columns | {name: columns[name].dictionary_encode() for name in PAIR_KEYS}
        )
        return pa.table({"tile": rows["tile"][:1], "packed": [_packed(table)]})

    by_tile = flagged_pairs.select(
        _get_tile_id(), "user_id", "track_id", "wanted"
    ).groupBy("tile")
    return by_tile.applyInArrow(serialize_tile, "tile int, packed binary")


def score_visits(
    queries: DataFrame,
    shelves: DataFrame | pa.Table,
    flagged_pairs: DataFrame | None,
    tile_count: int,
    ranking: Ranking,
    packed_pairs: DataFrame | None = None,
    entries_per_visit: int | None = None,
) -> DataFrame:
    """Return each query's top tracks as (user_id, entries), with (rank, track_id, score) entries.

    ``queries`` holds (user_id, features, bias, floor); tracks that score below ``floor`` may be
    omitted. ``shelves`` holds (track_id, features, bias), or is a single (track_id, vector) table
    shared by all queries and sent to each executor once. ``flagged_pairs`` holds (user_id,
    track_id, wanted, score); pairs with ``wanted`` false are excluded. ``tile_count`` is the total
    number of tiles. If ``entries_per_visit`` is given, it sets the batch size for the queries of a
    shuffled shard.
    """
    missing_columns = {
        "track_id": "string",
        "wanted": "boolean",
        "score": "double",
        "packed": "binary",
    }
    null_columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in missing_columns.items()
    ]
    requests = queries.select(
        _get_tile_id(), "user_id", _build_user_vector(), "floor", *null_columns
    )
    pair_rows = flagged_pairs and flagged_pairs.select(
        _get_tile_id(), "user_id", "track_id", "wanted", "score"
    )
    for pairs_df in filter(None, [pair_rows, packed_pairs]):
        # Pad with an empty vector, because a run of null arrays is very slow to convert to Arrow.
        padded = pairs_df.withColumn("vector", array())
        requests = requests.unionByName(padded, allowMissingColumns=True)

    def rank_requests(tile_rows: pa.Table, shard: pa.Table) -> pa.Table:
        freeze_worker_gc()
        plain_rows = tile_rows.drop_columns("packed").filter(
            tile_rows["packed"].is_null()
        )
        lists = rank_tile(
            plain_rows, shard, ranking, *_deserialize_tables(tile_rows["packed"])
        )
        if not ranking.labelled:
            return lists
        unscored = plain_rows.filter(plain_rows["score"].is_null())
        return label_hits(lists, unscored.filter(unscored["wanted"]))

    def rank_in_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile_rows = pa.Table.from_batches(list(record_batches))
        shard_parts = _deserialize_tables(tile_rows["shelf"])
        tile_rows = tile_rows.filter(tile_rows["shelf"].is_null())
        query_count = tile_rows["wanted"].null_count if shard_parts else 0
        batch_count = (
            math.ceil(query_count / batch_size) if batch_size else min(1, query_count)
        )
        for batch_index in range(batch_count):
            in_batch = tile_rows["lot"].to_numpy() % batch_count == batch_index
            in_batch |= tile_rows["packed"].is_valid().to_numpy()
            yield from rank_requests(
                tile_rows.filter(in_batch), pa.concat_tables(shard_parts)
            ).to_batches()

    schema = LABELLED_SCHEMA if ranking.labelled else LISTS_SCHEMA
    task_count = get_task_count(queries.sparkSession, tile_count)
    if isinstance(shelves, pa.Table):
        by_tile = requests.repartitionById(task_count, "tile").groupBy("tile")
        return by_tile.applyInArrow(
            lambda tile_rows: rank_requests(tile_rows, shelves), schema
        )
    batch_size = entries_per_visit and _get_query_batch_size(
        entries_per_visit, MAX_TILE_USERS
    )
    replicas = _replicate_shards(shelves).withColumn("vector", array())
    requests = requests.unionByName(replicas, allowMissingColumns=True).repartitionById(
        task_count, "tile"
    )
    by_tile = requests.withColumn("lot", F.hash("user_id")).groupBy("tile")
    return by_tile.applyInArrow(rank_in_batches, schema)


def _replicate_shards(shelves: DataFrame) -> DataFrame:
    """Compress each shard part once and replicate it to the shard's tiles, as (tile, shelf)."""

    def serialize_part(rows: pa.Table) -> pa.Table:
        payload = _packed(rows.select(["track_id", "vector"]).combine_chunks(), "zstd")
        return rows.select(["first_tile", "slices"])[:1].append_column(
            "shelf", [[payload]]
        )

    part_id = pmod(xxhash64("track_id"), least(lit(PARTS_PER_SHARD), "slices")).alias(
        "part"
    )
    tracks = shelves.select(
        "first_tile", "slices", part_id, "track_id", build_track_vector()
    )
    schema = f"{tracks.select('first_tile', 'slices').schema.toDDL()}, shelf binary"
    parts = tracks.groupBy("first_tile", "slices", "part").applyInArrow(
        serialize_part, schema
    )
    first_tile = col("first_tile")
    tile_ids = sequence(first_tile, first_tile + col("slices") - 1).cast("array<int>")
    return parts.select(explode(tile_ids).alias("tile"), "shelf")
