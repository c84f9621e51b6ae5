"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from spinrank.llm.common.arrays import batch_by_weight
from spinrank.llm.common.frames import skew_safe_join, stored
from spinrank.runtime import scratch_scope

# Number of edges a task contracts into star graphs at a time.
LOCAL_EDGES = 1_000_000


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Materialize (node, component) for an edge list given as two long columns.

    Nodes with only self-loops are omitted. A component is labeled with the id of one of its nodes.
    In each iteration, tasks contract their edges into star graphs and every node is relabeled to
    its lowest-ranked neighbour. Ranking alternates between id, which collapses a star of any size
    at once, and hash, which shortens a chain by a constant factor.
    """
    with scratch_scope() as scope:
        stars = _contract_to_stars(edges.toDF("node", "other"))
        labels = mapping = _compute_relabeling(stars, 0)
        for iteration in count(1):
            relabeled = _apply_relabeling(
                _apply_relabeling(stars, mapping, "node"), mapping, "other"
            )
            stars = _contract_to_stars(
                relabeled.filter(col("node") != col("other")).distinct()
            )
            if stars.isEmpty():
                return scope.keep(labels)
            mapping = _compute_relabeling(stars, iteration)
            labels = stored(_apply_relabeling(labels, mapping, "component"))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_weight(
            ((len(batch), batch) for batch in batches), LOCAL_EDGES
        ):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, local_ids = np.unique(np.concatenate(endpoints), return_inverse=True)
            roots = nodes[label_local_components(len(nodes), *np.split(local_ids, 2))]
            is_leaf = roots != nodes
            yield pa.record_batch({"node": nodes[is_leaf], "other": roots[is_leaf]})

    return stored(
        edges.select("node", "other").mapInArrow(
            contract_partition, "node long, other long"
        )
    )


def _compute_relabeling(stars: DataFrame, iteration: int) -> DataFrame:
    def rank_key(column: str) -> Column:
        return xxhash64(column, lit(iteration)) if iteration % 2 else col(column)

    symmetric_edges = stars.union(stars.select("other", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("other", rank_key("other")).alias("other")
    )
    target = when(rank_key("other") < rank_key("node"), col("other")).otherwise(
        col("node")
    )
    return stored(min_neighbours.select("node", target.alias("component")))


def _apply_relabeling(rows: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    joined = skew_safe_join(rows, mapping.toDF(column, "target"), column)
    return joined.withColumn(column, coalesce("target", column)).select(rows.columns)
