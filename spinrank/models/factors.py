"""Latent factor model with a vector and a bias for every user and track."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, element_at, lit, size

from spinrank.functions.columns import dot
from spinrank.operators.encoding import KINDS, TRACK, USER
from spinrank.operators.skew import star_join
from spinrank.runtime import map_concurrently, materialize
from spinrank.sources import snapshots
from spinrank.sources.tables import read_table

DEFAULT_RANK = 10


def to_factor_vectors(factors: DataFrame, kind: str) -> DataFrame:
    """Convert (<kind>_id, features, bias) rows to the ``FactorModel.vectors`` schema."""
    return factors.select(
        lit(kind).alias("kind"),
        col(f"{kind}_id").alias("id"),
        col("features").cast("array<double>"),
        col("bias").cast("double"),
    )


def concat_features_and_bias() -> Column:
    """Concatenate ``features`` and ``bias`` into one array, with the bias last."""
    return concat(col("features"), array("bias")).cast("array<double>")


def split_features_and_bias(array_col: str) -> list[Column]:
    """Split an array built by ``concat_features_and_bias`` into features and bias columns."""
    features = F.slice(array_col, 1, size(array_col) - 1)
    return [features.alias("features"), element_at(array_col, -1).alias("bias")]


@dataclass(frozen=True)
class FactorModel:
    """Scores a user-track pair as the dot product of their vectors plus both biases.

    ``vectors`` holds (kind, id, features, bias). In a fitted model it also holds each id's encoded
    index ``idx`` and its number of training ``pairs``, so the id mappings are saved with the
    vectors and cannot get out of sync. ``properties`` holds the model parameters.
    """

    vectors: DataFrame
    properties: dict = field(default_factory=dict)

    @classmethod
    def of(cls, users: DataFrame, tracks: DataFrame) -> "FactorModel":
        """Build a model from (user_id, features, bias) and (track_id, features, bias) rows."""
        return cls(
            to_factor_vectors(users, USER).unionByName(to_factor_vectors(tracks, TRACK))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        """Load the latest complete model snapshot from ``folder``."""
        snapshot = snapshots.load(spark, folder)
        return cls(snapshot.read("vectors"), snapshot.properties)

    @classmethod
    def load_matching(
        cls, spark: SparkSession, folder: str, **expected
    ) -> "FactorModel | None":
        """Load the saved model if it exists and has the ``expected`` properties, else return None."""
        snapshot = snapshots.get_latest_snapshot(spark, folder)
        if snapshot is None or any(
            snapshot.properties.get(key) != expected[key] for key in expected
        ):
            return None
        return cls(snapshot.read("vectors"), snapshot.properties)

    def save(self, folder: str, **properties) -> "FactorModel":
        """Save the model to ``folder``, replacing any existing one, and return the saved model."""
        tables = {"vectors": self.vectors}
        snapshot = snapshots.publish(
            folder, tables, self.properties | properties, partition_by="kind"
        )
        return FactorModel(snapshot.read("vectors"), snapshot.properties)

    def materialized(self) -> "FactorModel":
        return replace(self, vectors=materialize(self.vectors))

    def side(self, kind: str) -> DataFrame:
        """Return the user or track factors as (<kind>_id, features, bias)."""
        factors = self.vectors.filter(col("kind") == kind)
        features = col("features").cast("array<double>")
        return factors.select(col("id").alias(f"{kind}_id"), features, "bias")

    @property
    def users(self) -> DataFrame:
        return self.side(USER)

    @property
    def tracks(self) -> DataFrame:
        return self.side(TRACK)

    def rank(self) -> int:
        """Return the number of latent factors, or DEFAULT_RANK if the model is empty."""
        first_row = self.vectors.select(size("features")).first()
        return first_row[0] if first_row else DEFAULT_RANK

    def without_biases(self) -> "FactorModel":
        return replace(self, vectors=self.vectors.withColumn("bias", lit(0.0)))

    def with_more_tracks(self, tracks: DataFrame) -> "FactorModel":
        """Append (track_id, features, bias) rows for tracks that are not yet in the model."""
        new_vectors = to_factor_vectors(tracks, TRACK)
        return replace(
            self,
            vectors=self.vectors.unionByName(new_vectors, allowMissingColumns=True),
        )

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Restrict the model to the given distinct ``users``, ignoring unknown ones."""
        return FactorModel.of(
            self.users.join(users, "user_id", "left_semi"), self.tracks
        )

    def score(self, pairs: DataFrame, keyed_like: DataFrame | None = None) -> DataFrame:
        """Add a ``score`` column. Pairs whose user or track has no vector are dropped.

        ``keyed_like`` is passed through to ``star_join``.
        """
        dimension_tables = [
            (
                self.side(kind).toDF(f"{kind}_id", f"{kind}_features", f"{kind}_bias"),
                f"{kind}_id",
            )
            for kind in KINDS
        ]
        score = (
            dot("user_features", "track_features")
            + col("user_bias")
            + col("track_bias")
        )
        joined = star_join(pairs, dimension_tables, keyed_like=keyed_like)
        return joined.select(*pairs.columns, score.alias("score"))


def read_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    kinds: Sequence[str] = KINDS,
) -> FactorModel:
    """Load the model from ``model_dir`` if given, else from the <kind>_factors tables for ``kinds``."""
    if model_dir:
        return FactorModel.load(spark, model_dir)

    def read_factors(kind: str) -> DataFrame:
        return to_factor_vectors(read_table(spark, data_dir, f"{kind}_factors"), kind)

    return FactorModel(
        reduce(DataFrame.unionByName, map_concurrently(spark, read_factors, kinds))
    )
