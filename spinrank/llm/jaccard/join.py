"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

Exact duplicates are merged first. The distinct texts go through candidate generation in
``neighbourhoods``, recursive Voronoi partitioning in ``regions`` and the exact join in ``leaves``.
The resulting links (pairs that meet the similarity threshold) are then grouped into connected
components. Shingles are compared by 64-bit hashes; nothing else is approximate.

A text without words has no links, not even to its exact duplicates. Rows that share an id are
still separate documents, and identical rows are linked to each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    min_by,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)

from spinrank.llm.common.components import connected_components
from spinrank.llm.common.frames import (
    MAX_ID,
    skew_safe_join,
    digest,
    deduplicate_texts,
    text_or_empty,
    nulls_last_key,
    stored,
    unwrap_documents,
    wrap_documents,
)
from spinrank.llm.jaccard.leaves import join_within_regions
from spinrank.llm.jaccard.neighbourhoods import (
    build_candidate_regions,
    compute_shingle_frequencies,
)
from spinrank.llm.jaccard.regions import partition_regions
from spinrank.llm.jaccard.shingles import SimilarityConfig
from spinrank.operators.skew import skew_join
from spinrank.runtime import scratch_scope


def jaccard_join(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is
    null only if all those ids are null. ``n_links`` counts the other rows linked to this one.
    """
    rows = docs.select(col("doc_id").cast("long"), digest(text_or_empty())).toDF(
        "doc_id", "text_key"
    )
    joined = skew_join(
        rows, _cluster_texts(docs, SimilarityConfig(width, threshold)), "text_key"
    )
    min_id = when(col("n_shingles") > 0, nullif("group_id", lit(MAX_ID)))
    component_id = least(min_id, "doc_id").alias("component_id")
    return joined.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep exactly one row per connected component, unchanged: the one with the smallest id.

    Ties are broken by a hash of the row's content.
    """
    clusters = _cluster_texts(docs, SimilarityConfig(width, threshold)).filter(
        col("n_links") > 0
    )
    rows = wrap_documents(docs).withColumn("text_key", digest("text"))
    singletons = skew_safe_join(rows, clusters.select("text_key"), "text_key", "anti")
    canonical_texts = clusters.filter("leads").select("text_key", "group_id")
    candidates = skew_safe_join(rows, canonical_texts, "text_key", "inner").filter(
        nulls_last_key() == col("group_id")
    )
    content_hash = xxhash64(to_json("row"))
    canonical_rows = candidates.groupBy("text_key").agg(
        min_by("row", content_hash).alias("row")
    )
    return unwrap_documents(
        singletons.select("row").union(canonical_rows.select("row"))
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize (text_key, n_shingles, n_links, group_id, leads) for each distinct text.

    ``group_id`` is the minimum ``nulls_last_key`` in the text's component. ``leads`` marks one text
    with that value as the component's canonical text.
    """
    with scratch_scope() as scope:
        texts = deduplicate_texts(docs)
        counts = compute_shingle_frequencies(texts, similarity)
        regions = partition_regions(
            build_candidate_regions(texts, counts, similarity), similarity
        )
        links = stored(join_within_regions(regions, similarity))
        components = connected_components(links.select("text_id", "root"))

        sort_key = struct("first_id", "text_key")
        labeled_texts = (
            texts.select("text_id", "copies", sort_key.alias("own"))
            .join(counts.select("text_id", "n_shingles"), "text_id")
            .join(
                links.groupBy("text_id").agg(F.sum("links").alias("links")),
                "text_id",
                "left",
            )
            .join(components.toDF("text_id", "component"), "text_id", "left")
        )
        labeled_texts = stored(
            labeled_texts.withColumn("component", coalesce("component", "text_id"))
        )
        min_keys = (
            labeled_texts.filter("links > 0")
            .groupBy("component")
            .agg(F.min("own").alias("first"))
        )
        canonical_key = coalesce("first", "own")
        n_exact_duplicates = when(col("n_shingles") > 0, col("copies") - 1).otherwise(0)
        clusters = skew_join(labeled_texts, min_keys, "component", "left").select(
            "own.text_key",
            "n_shingles",
            (n_exact_duplicates + coalesce("links", lit(0))).alias("n_links"),
            canonical_key["first_id"].alias("group_id"),
            (canonical_key == col("own")).alias("leads"),
        )
        return scope.keep(stored(clusters))
