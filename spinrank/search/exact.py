"""Exact top-k search in a factor model, without scoring every track for every user.

The catalog is sorted and sharded by score upper bound (the ``promise`` column), which follows from
a track's vector norm and bias. Every user first queries the head shard, which has the highest
bounds, and the k-th score found there becomes their threshold (the ``floor`` column). They then
query only the tail shards whose upper bound reaches that threshold. This is the norm-based pruning
of Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(2015).

Top-k lists are far larger than the model, so intermediate lists are neither stored nor shuffled.
The first pass keeps only the threshold. Tail candidates that reach it are merged in during a second
pass over the head shard.

Evaluation builds no lists. Each shard counts its tracks that outrank a held-out pair, and the
counts add up to the pair's rank. The threshold is then the lowest score among the user's pairs that
can still be hits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    row_number,
    sequence,
    size,
    when,
)

from spinrank.files import LIST_WRITE_OPTIONS
from spinrank.functions.columns import TIE_DECIMALS, norm, rounded_sort_key
from spinrank.functions.selection import PRUNING_MARGIN, Ranking
from spinrank.models.factors import FactorModel
from spinrank.operators.metrics import Scorecard, count_ground_truth
from spinrank.operators.numbering import number_rows
from spinrank.operators.pairs import PAIR_KEYS, filter_by_users
from spinrank.operators.skew import build_hot_key_filter, skew_join
from spinrank.runtime import run_concurrently, materialize, task_slots
from spinrank.search.scoring import (
    pack_flagged_pairs,
    score_visits,
    slices_for,
    get_batched_slice_count,
    build_track_vector,
)
from spinrank.sources.records import records_to_dataframe

MAX_SHELF_TRACKS = 131_072
MAX_SHARD_ELEMENTS = 8_000_000
# Below this many users, a separate task is not worth its overhead.
MIN_TILE_USERS = 256
# A head shard larger than SMALL_HEAD_TRACKS that serves at most MAX_HEAD_REPLICAS tiles is shuffled
# instead of collected, because collecting adds up over the many models of a hyperparameter search.
SMALL_HEAD_TRACKS = 32_768
MAX_HEAD_REPLICAS = 16
# Shards are pruned in geometrically growing tiers, with this many tiers per doubling of the
# catalog. Even a trillion tracks produce fewer than 200 tiers.
TIERS_PER_DOUBLING = 8
# A tail candidate carries both ids, so it uses as much memory as this many list entries.
EXTRA_CANDIDATE_WEIGHT = 4


@dataclass(frozen=True)
class Shelves:
    """A model's tracks, sharded once for reuse across searches.

    ``head`` is the first shard, of bounded size, and ``head_vectors`` holds its rows if collected.
    ``rest`` holds the tail tracks with their shard and tier ids, and ``tiers`` each tier's bounds.
    A catalog that fits in one shard has no tiers.
    """

    head: DataFrame
    head_vectors: pa.Table | None
    rest: DataFrame | None
    tiers: list[Row]

    @classmethod
    def of(cls, model: FactorModel, few_tiles: bool = False) -> "Shelves":
        def build_shards(
            head: DataFrame, tail: DataFrame | None, tiers: list[Row]
        ) -> "Shelves":
            if few_tiles and min(track_count, shard_size) > SMALL_HEAD_TRACKS:
                return cls(head, None, tail, tiers)
            return cls(
                head,
                head.select("track_id", build_track_vector()).toArrow(),
                tail,
                tiers,
            )

        track_count, rank = model.tracks.agg(
            count("*"), F.max(size("features"))
        ).first()
        shard_size = min(MAX_SHELF_TRACKS, MAX_SHARD_ELEMENTS // (rank or 1))
        if track_count <= shard_size:
            return build_shards(model.tracks, None, [])
        typical_norm = model.users.agg(avg(norm("features"))).first()[0] or 0.0
        tracks = _assign_shards(model.tracks, typical_norm, shard_size)
        head = tracks.filter(col("place") < shard_size)
        tail = tracks.filter(col("place") >= shard_size)
        tiers = tail.groupBy("tier", "typical_norm").agg(
            F.min("shelf").alias("first_shelf"),
            F.max("shelf").alias("last_shelf"),
            F.min("norm").alias("shortest"),
            F.max("norm").alias("longest"),
            F.max("bias").alias("bias"),
            F.max("promise").alias("promise"),
            lit(shard_size).alias("shelf_size"),
        )
        return build_shards(head, tail, tiers.collect())


def recommend_top_tracks(
    model: FactorModel,
    k: int,
    exclude: DataFrame | None = None,
    decimals: int | None = TIE_DECIMALS,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` tracks, omitting the pairs in ``exclude``.

    The columns are (user_id, rank, track_id, score). Scores equal to ``decimals`` places are
    ordered by track id. If the distinct pairs ``truth`` are given, a final ``hit`` column indicates
    whether each entry is among them.
    """
    return search(model.users, Shelves.of(model), Ranking(k, decimals), exclude, truth)


def search(
    users: DataFrame,
    shelves: Shelves,
    ranking: Ranking,
    exclude: DataFrame | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Run ``recommend_top_tracks`` on prebuilt shards for ``users`` (user_id, features, bias)."""
    _validate_k(ranking.k)
    flagged_pairs = exclude and _flag_pairs(exclude, wanted=False)
    spark = users.sparkSession
    user_count = users.count()
    slices = _get_head_slice_count(spark, user_count, ranking.k)
    candidates = None
    if shelves.tiers:
        flagged_pairs = flagged_pairs and materialize(flagged_pairs)
        candidates = _score_tail_candidates(
            users, shelves, flagged_pairs, slices, ranking
        )
        entries = ranking.k + EXTRA_CANDIDATE_WEIGHT * candidates.count() // max(
            1, user_count
        )
        slices = _get_head_slice_count(spark, user_count, entries)
    if truth:
        truth_pairs = _flag_pairs(truth, wanted=True)
        ranking = ranking._replace(labelled=True)
        flagged_pairs = _union_optional(flagged_pairs, truth_pairs)
        candidates = candidates and candidates.unionByName(
            truth_pairs.join(candidates, PAIR_KEYS, "left_semi")
        )
    return _explode_entries(
        _search_head_shard(users, shelves, flagged_pairs, slices, ranking, candidates)
    )


def _score_tail_candidates(
    users: DataFrame,
    shelves: Shelves,
    flagged_pairs: DataFrame | None,
    slices: int,
    ranking: Ranking,
) -> DataFrame:
    """Return scored, flagged pairs for the tail tracks that reach a user's head-shard threshold."""
    kth_entries = _search_head_shard(
        users, shelves, flagged_pairs, slices, ranking._replace(last_only=True)
    )
    thresholds = kth_entries.select(
        "user_id", get("entries", 0)["score"].alias("floor")
    )
    candidates = _search_tiers(
        users.join(thresholds, "user_id"),
        shelves,
        flagged_pairs,
        None,
        ranking,
        ranking.k,
    )
    candidates = materialize(
        _explode_entries(candidates).drop("rank"), options=LIST_WRITE_OPTIONS
    )
    return candidates.select(*PAIR_KEYS, lit(True).alias("wanted"), "score")


class HoldoutEvaluator:
    """Evaluates any number of factor models against held-out pairs that are prepared once.

    ``exclude`` holds the distinct pairs that must not be recommended. ``groups`` names columns of
    ``truth``, such as the split, whose values are evaluated separately.

    Flagged pairs are stored serialized per head-shard tile. Only the pairs of hot-key users stay as
    rows, so that each tile receives just those whose track is in its shard.
    """

    def __init__(
        self,
        truth: DataFrame,
        exclude: DataFrame | None = None,
        groups: Sequence[str] = (),
    ):
        spark = truth.sparkSession
        self._truth = truth
        self._groups = groups
        pairs = truth.select(PAIR_KEYS)
        self.sizes, self._pairs = run_concurrently(
            spark,
            lambda: materialize(count_ground_truth(truth, groups)),
            lambda: materialize(pairs.distinct()) if groups else pairs,
        )
        self._excluded = exclude and materialize(
            filter_by_users(exclude.select(PAIR_KEYS), self.sizes)
        )
        flagged_pairs = _flag_pairs(self._pairs, wanted=True)
        if self._excluded:
            flagged_pairs = flagged_pairs.union(
                _flag_pairs(self._excluded, wanted=False)
            )
        user_count, pairs, is_hot_key = run_concurrently(
            spark,
            self.sizes.count,
            flagged_pairs.count,
            lambda: build_hot_key_filter(flagged_pairs, ["user_id"]),
        )
        self._marks_per_user = pairs // max(1, user_count) + 1
        self._slices = _get_head_slice_count(spark, user_count, self._marks_per_user)
        self._heavy_marks = (
            None if is_hot_key is None else flagged_pairs.filter(is_hot_key)
        )
        regular_pairs = (
            flagged_pairs if is_hot_key is None else flagged_pairs.filter(~is_hot_key)
        )
        self._packed = materialize(
            pack_flagged_pairs(
                regular_pairs.withColumns(_get_head_tile_columns(self._slices))
            )
        )

    def scorecard(
        self, model: FactorModel, k: int, decimals: int | None = TIE_DECIMALS
    ) -> Scorecard:
        """Evaluate the top ``k`` tracks of each user in the model against their held-out pairs.

        If ``decimals`` is None, rounding errors may break ties between tracks in different shards.
        """
        _validate_k(k)
        users = model.users.join(self.sizes, "user_id", "left_semi")
        ranking = Ranking(k, decimals, wanted_only=True)
        shelves = Shelves.of(model, few_tiles=self._slices <= MAX_HEAD_REPLICAS)
        positions = self._positions(users, shelves, ranking)
        hits = self._truth.join(
            positions.select(*PAIR_KEYS, col("rank").alias("position")), PAIR_KEYS
        )
        return Scorecard(
            self.sizes.join(model.users, "user_id", "left_semi"), hits, self._groups
        )

    def _positions(
        self, users: DataFrame, shelves: Shelves, ranking: Ranking
    ) -> DataFrame:
        """Return the held-out pairs that are in the top k, with their ``rank``."""
        scored_pairs = (
            self._scored_beyond_head(users, shelves, ranking) if shelves.tiers else None
        )
        head_ranks = _search_head_shard(
            users,
            shelves,
            self._heavy_marks,
            self._slices,
            ranking,
            scored_pairs,
            self._packed,
        )
        candidates = _explode_entries(head_ranks).filter(col("rank") <= ranking.k)
        if not shelves.tiers:
            return candidates

        candidates = materialize(candidates)
        thresholds = candidates.groupBy("user_id").agg(F.min("score").alias("floor"))
        excluded = self._excluded and materialize(
            filter_by_users(self._excluded, thresholds)
        )
        excluded = excluded and _flag_pairs(excluded, wanted=False)
        scored_pairs = candidates.select(*PAIR_KEYS, lit(True).alias("wanted"), "score")
        users = users.join(thresholds, "user_id")
        entries = min(ranking.k, self._marks_per_user)
        tail_ranks = _search_tiers(
            users, shelves, excluded, scored_pairs, ranking, entries
        )
        shard_ranks = candidates.unionByName(
            _explode_entries(tail_ranks).filter(col("rank") > 1)
        )
        rank = (F.sum(col("rank") - 1) + 1).cast("int").alias("rank")
        return (
            shard_ranks.groupBy(*PAIR_KEYS).agg(rank).filter(col("rank") <= ranking.k)
        )

    def _scored_beyond_head(
        self, users: DataFrame, shelves: Shelves, ranking: Ranking
    ) -> DataFrame:
        """Score and flag the held-out pairs in tail shards. Only a user's top k can be hits."""
        pairs = self._pairs
        if self._excluded:
            pairs = pairs.join(self._excluded, PAIR_KEYS, "left_anti")
        scored = FactorModel.of(users, shelves.rest).score(
            pairs, keyed_like=self._pairs
        )
        scored = best_per_user(scored, ranking)
        return scored.select(*PAIR_KEYS, lit(True).alias("wanted"), "score")


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"a list must hold at least one track, not {k}")


def _flag_pairs(pairs: DataFrame, wanted: bool) -> DataFrame:
    null_score = lit(None).cast("double").alias("score")
    return pairs.select(*PAIR_KEYS, lit(wanted).alias("wanted"), null_score)


def _union_optional(
    first: DataFrame | None, second: DataFrame | None
) -> DataFrame | None:
    if first is None or second is None:
        return first or second
    return first.unionByName(second)


def _explode_entries(lists: DataFrame) -> DataFrame:
    return lists.select("user_id", inline("entries"))


def best_per_user(scored: DataFrame, ranking: Ranking) -> DataFrame:
    sort_order = [rounded_sort_key(col("score"), ranking.decimals).desc(), "track_id"]
    rank = row_number().over(Window.partitionBy("user_id").orderBy(*sort_order))
    return scored.withColumn("rank", rank).filter(col("rank") <= ranking.k)


def _get_head_slice_count(
    spark: SparkSession, users: int, entries_per_user: int
) -> int:
    parallelism = min(task_slots(spark), users // MIN_TILE_USERS)
    return max(2, parallelism, slices_for(users, entries_per_user))


def _get_head_tile_columns(slices: int) -> dict[str, Column]:
    return {"first_tile": lit(0), "slices": lit(slices)}


def _search_head_shard(
    users: DataFrame,
    shelves: Shelves,
    flagged_pairs: DataFrame | None,
    slices: int,
    ranking: Ranking,
    scored_pairs: DataFrame | None = None,
    packed_pairs: DataFrame | None = None,
) -> DataFrame:
    """Query the head shard for all users. It is bounded, so it and its ids can be broadcast."""
    if flagged_pairs:
        flagged_pairs = flagged_pairs.join(
            broadcast(shelves.head.select("track_id")), "track_id", "left_semi"
        )
    flagged_pairs = _union_optional(flagged_pairs, scored_pairs)
    tile_columns = _get_head_tile_columns(slices)
    queries = users.withColumns(tile_columns | {"floor": lit(None).cast("double")})
    flagged_pairs = flagged_pairs and flagged_pairs.withColumns(tile_columns)
    head = (
        shelves.head.withColumns(tile_columns)
        if shelves.head_vectors is None
        else shelves.head_vectors
    )
    return score_visits(queries, head, flagged_pairs, slices, ranking, packed_pairs)


def _assign_shards(
    tracks: DataFrame, typical_norm: float, shard_size: int
) -> DataFrame:
    """Assign each track a shard and tier by its score upper bound for a user of typical norm."""
    upper_bound = col("typical_norm") * col("norm") + col("bias")
    tracks = tracks.withColumns(
        {"norm": norm("features"), "typical_norm": lit(typical_norm)}
    )
    sort_order = [desc("promise"), "track_id"]
    numbered, _ = number_rows(
        tracks.withColumn("promise", upper_bound), sort_order, "place"
    )
    sharded = numbered.withColumn("shelf", floor(col("place") / shard_size))
    return sharded.withColumn(
        "tier", floor(TIERS_PER_DOUBLING * log2(col("shelf") + 1))
    )


def _can_reach_threshold(tier: Row, ranking: Ranking) -> Column:
    """Test whether any track in the tier could reach a user's threshold, by Cauchy-Schwarz."""
    norm_delta = col("norm") - tier.typical_norm
    adjusted_bound = tier.promise + greatest(
        norm_delta * tier.longest, norm_delta * tier.shortest
    )
    upper_bound = least(adjusted_bound, col("norm") * tier.longest + tier.bias) + col(
        "bias"
    )
    margin = PRUNING_MARGIN * (1 + F.abs(upper_bound)) + ranking.tie_width
    return col("floor").isNull() | (upper_bound + margin >= col("floor"))


def _search_tiers(
    users: DataFrame,
    shelves: Shelves,
    flagged_pairs: DataFrame | None,
    scored_pairs: DataFrame | None,
    ranking: Ranking,
    entries_per_visit: int,
) -> DataFrame:
    """For each user, query all shards of the tiers that could reach the user's threshold.

    A flagged pair is routed to its track's shard, and a scored pair to every shard that its user
    queries. The shard is replicated per slice, so slices are large and are processed in batches.
    """
    tiers = {tier.tier: tier for tier in shelves.tiers}
    reachable = array(
        *[
            when(_can_reach_threshold(tiers[tier_id], ranking), tier_id)
            for tier_id in tiers
        ]
    )
    users = users.withColumn("norm", norm("features"))
    non_empty_tiers = explode(
        F.filter(array(array_compact(reachable)), lambda ids: size(ids) > 0)
    )
    tier_users = materialize(users.withColumn("tiers", non_empty_tiers).drop("norm"))
    tier_users = tier_users.withColumn("tier", explode("tiers"))

    layout, tile_count = [], 0
    for tier_id, user_count in tier_users.groupBy("tier").count().collect():
        tier = tiers[tier_id]
        min_slices = get_batched_slice_count(
            user_count, entries_per_visit if scored_pairs else 1, tier.shelf_size
        )
        slots_per_tier = task_slots(users.sparkSession) // len(tiers)
        slices = min(
            slices_for(user_count, entries_per_visit), max(min_slices, slots_per_tier)
        )
        layout.append(tier.asDict() | {"slices": slices, "tier_start": tile_count})
        tile_count += slices * (tier.last_shelf - tier.first_shelf + 1)
    schema = "tier int, first_shelf int, last_shelf int, slices int, tier_start int"
    layout = broadcast(records_to_dataframe(users.sparkSession, layout, schema))

    first_tile = col("tier_start") + (col("shelf") - col("first_shelf")) * col("slices")
    shard_ids = explode(sequence("first_shelf", "last_shelf"))
    queries = tier_users.join(layout, "tier").withColumn("shelf", shard_ids)
    queries = queries.withColumn("first_tile", first_tile)
    tracks = shelves.rest.join(layout, "tier").withColumn("first_tile", first_tile)
    tile_columns = ["first_tile", "slices"]
    flagged_pairs = flagged_pairs and skew_join(
        flagged_pairs, tracks.select("track_id", *tile_columns), "track_id"
    )
    scored_pairs = scored_pairs and scored_pairs.join(
        queries.select("user_id", *tile_columns), "user_id"
    )
    flagged_pairs = _union_optional(flagged_pairs, scored_pairs)
    return score_visits(
        queries,
        tracks,
        flagged_pairs,
        tile_count,
        ranking,
        entries_per_visit=entries_per_visit,
    )
