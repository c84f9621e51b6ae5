"""Per-id aggregations over pairs that need both the user and track vectors, such as gradient steps.

Joining both vectors onto every pair would shuffle a much wider pairs table at each step. Instead,
the pairs are partitioned once into *tiles* of bounded size, and the ids into as many *buckets*.
A step takes two shuffles: each bucket sends each tile the vectors it needs, and each tile returns
its partial sums for those ids. A popular track spans many tiles and gets one partial sum from each,
so no single task has to hold all of its listeners.

Users and tracks share a single id space here and are called *nodes*.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length, pmod, xxhash64

from spinrank.functions import parcels
from spinrank.functions.parcels import (
    PARCELS_SCHEMA,
    ROUTES_SCHEMA,
    TILES_SCHEMA,
    Step,
    Tile,
    Wire,
)
from spinrank.models.matrix import PlayMatrix
from spinrank.operators.encoding import KINDS, TRACK
from spinrank.operators.skew import skew_join
from spinrank.runtime import (
    materialize,
    materialize_without_aqe,
    scratch_scope,
    get_checkpoint_interval,
    task_slots,
    get_task_count,
)

# Approximate cap on the values in a tile's vectors, and likewise in its pairs. Bounds task memory.
MAX_TILE_VALUES = 16_000_000
# Memory used per pair while its tile is being packed, in values.
VALUES_PER_PAIR = 8
# Below this tile size, scheduling overhead outweighs the extra parallelism.
MIN_TILE_PAIRS = 20_000
# Maximum number of steps in one Spark plan before the lineage is truncated.
STEPS_PER_PLAN = 10

_SQL_TYPES = {"float32": "float", "float64": "double"}


def encode_node_id(kind: Column, idx: Column) -> Column:
    """Encode a kind and index as a node id: even for users, odd for tracks."""
    return (2 * idx + (kind == TRACK).cast("int")).alias("node")


def with_node_ids(ids: DataFrame) -> DataFrame:
    """Add a ``node`` column derived from ``kind`` and ``idx``."""
    return ids.select("*", encode_node_id(col("kind"), col("idx")))


def assign_tiles(matrix: PlayMatrix, num_tiles: int) -> DataFrame:
    """Assign each pair to a tile. Returns (tile, user, track, plays), with both ids as node ids.

    A user's pairs are colocated so that their vector is sent only once. Heavy users are salted
    across several tiles.
    """
    max_pairs = max(1, matrix.size // (8 * num_tiles))
    heavy_users = matrix.index.users.filter(col("pairs") > max_pairs)
    salt_counts = heavy_users.select("idx", ceil(col("pairs") / max_pairs)).toDF(
        "user_idx", "parts"
    )
    salt = pmod(xxhash64("track_idx"), coalesce("parts", lit(1)))
    return skew_join(matrix.cells, salt_counts, "user_idx", "left").select(
        pmod(F.hash("user_idx") + salt, lit(num_tiles)).cast("int").alias("tile"),
        *[encode_node_id(lit(kind), col(f"{kind}_idx")).alias(kind) for kind in KINDS],
        "plays",
    )


def estimate_tile_count(
    num_pairs: int, num_users: int, num_tracks: int, width: int
) -> int:
    """Estimate the minimum number of tiles for each tile to fit in one task.

    Fewer is better, as every extra tile needs another copy of most track vectors. A tile holds its
    share of the users, and no more tracks than its pair count or the total track count.
    """
    capacity = max(1, MAX_TILE_VALUES // width)
    tiles_for_vectors = (num_users + max(num_pairs, num_tracks)) / capacity
    if num_tracks < capacity:
        tiles_for_vectors = min(tiles_for_vectors, num_users / (capacity - num_tracks))
    return math.ceil(
        max(tiles_for_vectors, num_pairs * VALUES_PER_PAIR / MAX_TILE_VALUES)
    )


class Tiling:
    """A matrix partitioned into cached tiles. Use it as a context manager to release the cache.

    Its methods take ``states``: one (node, state) row per id in the matrix, where ``state`` is a
    numeric array.
    """

    def __init__(self, matrix: PlayMatrix, width: int):
        """Build and cache the tiles. ``width`` is the number of values a step sums per pair."""
        spark = matrix.cells.sparkSession
        self.size = matrix.size
        parallelism = min(task_slots(spark), matrix.size // MIN_TILE_PAIRS)
        num_users = matrix.index.users.count()
        num_tracks = matrix.index.tracks.count()
        min_tiles = max(
            2,
            parallelism,
            estimate_tile_count(matrix.size, num_users, num_tracks, width),
        )
        self._tasks = get_task_count(spark, min_tiles)
        self._count = num_tiles = self._tasks * math.ceil(min_tiles / self._tasks)
        cells = self._by("tile", assign_tiles(matrix, num_tiles))
        self._tiles = self._cached(
            "tile", cells.applyInArrow(parcels.pack_tile, TILES_SCHEMA)
        )
        routes = self._tiles.groupBy("tile").applyInArrow(
            lambda tile: parcels.routes_of(tile, num_tiles), ROUTES_SCHEMA
        )
        self._routes = self._cached("bucket", routes)
        self._routed = (
            self._routes.agg(F.sum(octet_length("nodes"))).first()[0] or 0
        ) // 8
        self._nodes = num_users + num_tracks

    def __enter__(self) -> "Tiling":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        self._routes.unpersist()
        self._tiles.unpersist()

    def step_bytes(self, wire: Wire) -> int:
        """Estimate the bytes shuffled per step.

        Each routed vector produces one partial sum. Each state is about twice as long as a vector
        and is shuffled twice.
        """
        return (
            (2 * self._routed + 4 * self._nodes)
            * wire.shared
            * np.dtype(wire.dtype).itemsize
        )

    def iterate(
        self, states: DataFrame, wire: Wire, steps: Sequence[Step]
    ) -> DataFrame:
        """Apply ``steps`` in order and return the final states.

        States are shuffled along with the vectors, so the plan is a linear chain of shuffles. When
        the shuffle data grows large, the states are checkpointed and all earlier files are deleted.
        """
        checkpoint_interval = get_checkpoint_interval(
            self.step_bytes(wire), STEPS_PER_PLAN
        )
        with scratch_scope() as scope:
            messages, checkpoint = self._send(states, wire), None
            for step_idx, step in enumerate(steps):
                partial_sums = self._answers(step, messages, wire)
                if step_idx and step_idx % checkpoint_interval == 0:
                    partial_sums = partial_sums.unionByName(checkpoint)
                update = partial(self._in_buckets, partial_sums, step, wire)
                if step_idx + 1 == len(steps):
                    schema = f"node bigint, state array<{_SQL_TYPES[wire.dtype]}>"
                    states = update(parcels.final_states, schema)
                elif (step_idx + 1) % checkpoint_interval:
                    messages = update(parcels.next_parcels, PARCELS_SCHEMA)
                else:
                    updated = update(parcels.held_state, PARCELS_SCHEMA)
                    previous, checkpoint = checkpoint, materialize_without_aqe(
                        updated, packed=True
                    )
                    scope.release(previous)
                    messages = self._along_routes(
                        checkpoint, wire, parcels.held_vectors
                    )
            if checkpoint:
                scope.keep(checkpoint)
        return states

    def total(
        self, states: DataFrame, wire: Wire, metric_fn: Callable[[Tile], float]
    ) -> float:
        """Return the sum of ``metric_fn`` over all tiles."""

        def evaluate_tile(messages: pa.Table, tile: pa.Table) -> pa.Table:
            value = (
                metric_fn(parcels.unpack_tile(messages, tile, wire))
                if tile.num_rows
                else 0.0
            )
            return pa.table({"value": [value]})

        values = self._in_tiles(self._send(states, wire), evaluate_tile, "value double")
        with scratch_scope():
            return materialize(values).agg(F.sum("value")).first()[0] or 0.0

    def _send(self, states: DataFrame, wire: Wire) -> DataFrame:
        bucket_expr = f"int(node DIV 2 % {self._count}) AS bucket"
        bucketed = states.selectExpr(bucket_expr, "node", "state")
        return self._along_routes(bucketed, wire, parcels.first_parcels)

    def _along_routes(self, df: DataFrame, wire: Wire, send_fn: Callable) -> DataFrame:
        buckets = self._by("bucket", df).cogroup(self._routes.groupBy("bucket"))
        return buckets.applyInArrow(
            lambda rows, routes: send_fn(rows, routes, wire), PARCELS_SCHEMA
        )

    def _answers(self, step: Step, messages: DataFrame, wire: Wire) -> DataFrame:
        num_buckets = self._count
        return self._in_tiles(
            messages,
            lambda rows, tile: parcels.answer(rows, tile, step, wire, num_buckets),
            PARCELS_SCHEMA,
        )

    def _in_buckets(
        self,
        partial_sums: DataFrame,
        step: Step,
        wire: Wire,
        update_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Complete a step by running ``update_fn(partial_sums, step, wire)`` on each bucket."""
        return self._by("bucket", partial_sums).applyInArrow(
            lambda rows: update_fn(rows, step, wire), schema
        )

    def _in_tiles(
        self, messages: DataFrame, tile_fn: Callable, schema: str
    ) -> DataFrame:
        tiles = self._by("tile", messages).cogroup(self._tiles.groupBy("tile"))
        return tiles.applyInArrow(tile_fn, schema)

    def _by(self, key: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._tasks, key).groupBy(key)

    def _cached(self, key: str, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._tasks, key).sortWithinPartitions(key).persist()
