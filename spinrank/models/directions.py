"""Helpers for distributed spherical k-means, which clusters unit vectors by cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from spinrank.functions.columns import norm, random_key
from spinrank.functions.matrices import to_matrix

_COSINES_PER_BATCH = 1_000_000


def normalize_features(df: DataFrame) -> DataFrame:
    """L2-normalize ``features``, dropping rows with a zero vector."""
    nonzero_df = df.withColumn("length", norm("features")).filter(col("length") > 0)
    normalized = transform("features", lambda value: value / col("length"))
    return nonzero_df.withColumn("features", normalized).drop("length")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def sample_centroids(df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample up to ``k`` distinct feature vectors to use as initial centroids."""
    sort_key = random_key(seed, "centres", col("features"))
    return to_matrix(
        df.select("features").distinct().orderBy(sort_key).limit(k).toArrow()[0]
    )


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each vector's top ``k`` centroids by cosine similarity, unordered."""
    batch_size = max(1, _COSINES_PER_BATCH // len(centroids))
    nearest = []
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centroids.T
        indices = (
            cosines.argmax(axis=1)[:, None] if k == 1 else cosines.argpartition(-k)
        )
        nearest.append(indices[:, -k:].astype(np.int32))
    return np.concatenate(nearest)


def sum_by_centroid(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum ``features`` by nearest centroid, pre-aggregating each partition before the shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            vectors = to_matrix(batch[0])
            np.add.at(sums, nearest_centroids(vectors, centroids)[:, 0], vectors)
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": flat_indices, "value": sums.ravel()[flat_indices]}
        )

    partial_sums = df.select("features").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    flat_indices, values = (
        partial_sums.groupBy("cell").agg(F.sum("value")).toArrow().columns
    )
    totals = np.zeros(centroids.shape)
    totals.flat[flat_indices.to_numpy()] = values.to_numpy()
    return totals
