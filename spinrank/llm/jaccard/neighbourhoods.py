"""Build the initial candidate regions for the similarity join.

Almost all pairs of texts share no shingle and have a Jaccard distance of exactly 1, so a pivot
sampled from the whole corpus is equidistant from almost all texts. Two lossless filters, an overlap
bound and prefix filtering, prune the search space first so that pivots are sampled only among
nearby texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from spinrank.llm.common.arrays import to_binary
from spinrank.llm.common.components import connected_components
from spinrank.llm.common.frames import skew_safe_join, stored, sum_column
from spinrank.llm.common.tally import count_key_frequencies
from spinrank.llm.common.texts import slices
from spinrank.llm.jaccard.shingles import SimilarityConfig
from spinrank.operators.skew import skew_join

# Document frequency cap: shingles in at least this many texts are treated as equally common.
COUNT_CEILING = 64
_TYPICAL_WORD_BYTES = 6


def compute_shingle_frequencies(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize (text_id, n_shingles, counts) with each shingle's frequency across distinct texts.

    ``counts`` is null for a text with too few shared shingles to meet the similarity threshold.
    """

    def pack_if_candidate(counts: np.ndarray) -> bytes | None:
        n_shared = np.count_nonzero(counts > 1)
        return (
            counts.tobytes()
            if n_shared >= max(1, similarity.min_overlap(len(counts)))
            else None
        )

    expected_keys = sum_column(texts, "n_bytes") // _TYPICAL_WORD_BYTES
    frequencies = count_key_frequencies(
        texts,
        similarity.shingles,
        pack_if_candidate,
        expected_keys=expected_keys,
        ceiling=COUNT_CEILING,
    )
    return stored(frequencies.toDF("text_id", "n_shingles", "counts"))


def build_candidate_regions(
    texts: DataFrame, counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (region, text_id, copies, shingles) such that every linked pair is within one region.

    This uses prefix filtering: with shingles ordered rarest first, the first shingle two linked sets
    share is in the prefix of both. A region is a connected component of texts sharing prefix shingles.
    """
    candidates = counts.filter(col("counts").isNotNull()).select("text_id", "counts")
    rows = skew_safe_join(
        texts.select("text_id", "copies", "text"), candidates, "text_id", "inner"
    )

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_shingle_sets(batch, similarity) for batch in slices(batches))

    schema = "text_id long, copies long, shingles binary, leading array<long>"
    sets = stored(rows.mapInArrow(shingle_partition, schema))
    prefixes = sets.select("text_id", explode("leading").alias("shingle"))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("text_id").alias("first"), count("*").alias("n")
    )
    edges = skew_join(prefixes, shingle_stats.filter(col("n") > 1), "shingle").select(
        "text_id", "first"
    )
    regions = connected_components(edges.distinct()).select(
        col("node").alias("text_id"), col("component").cast("string").alias("region")
    )
    return skew_safe_join(sets.drop("leading"), regions, "text_id", "inner")


def _to_shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingles, offsets = similarity.shingles(batch["text"])
    prefixes = []
    for shingle_set, packed_counts in zip(
        np.split(shingles, offsets[1:-1]), batch["counts"].to_pylist()
    ):
        counts = np.frombuffer(packed_counts, np.uint8)
        max_unmatched = len(shingle_set) - similarity.min_overlap(len(shingle_set))
        prefix_indices = np.argsort(counts, kind="stable")[: max_unmatched + 1]
        prefixes.append(
            shingle_set[prefix_indices[counts[prefix_indices] > 1]].view(np.int64)
        )
    sets = batch.select(["text_id", "copies"])
    sets = sets.append_column("shingles", to_binary(shingles, offsets))
    return sets.append_column("leading", pa.array(prefixes, pa.list_(pa.int64())))
