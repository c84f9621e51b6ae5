"""A self-organizing map (Kohonen, "Self-Organizing Maps", 2001), trained in batch form on Spark.

Each centroid of a square grid moves towards the unit vectors assigned to it and to its grid
neighbours. The neighbourhood shrinks at each step, so nearby cells end up with similar vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from spinrank.functions.matrices import to_matrix
from spinrank.models.directions import nearest_centroids, l2_normalize, sum_by_centroid

ROWS_PER_CELL = 8
# Width of the Gaussian neighbourhood kernel in the last step, in cells.
FINAL_NEIGHBOURHOOD_WIDTH = 0.3
# Maximum offset of a vector from the centre of its cell, per axis.
CELL_RADIUS = 0.3


@dataclass(frozen=True)
class TasteMap:
    """A fitted self-organizing map. ``grid[x, y]`` is the centroid of a cell."""

    grid: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, rank: int, max_side: int, steps: int, seed: int
    ) -> "TasteMap":
        """Train on the unit-norm ``features`` of a materialized ``df``, in one pass per step."""
        side = min(max_side, max(2, math.isqrt(df.count() // ROWS_PER_CELL)))
        grid = l2_normalize(np.random.default_rng(seed).normal(size=(side, side, rank)))
        offsets = np.subtract.outer(np.arange(side), np.arange(side))
        for width in np.geomspace(side / 4, FINAL_NEIGHBOURHOOD_WIDTH, steps):
            sums = sum_by_centroid(df, grid.reshape(-1, rank)).reshape(grid.shape)
            kernel = np.exp(-0.5 * (offsets / width) ** 2)
            # The epsilon term preserves the centroid of a cell whose neighbourhood is empty.
            grid = l2_normalize(np.tensordot(kernel, kernel @ sums, 1) + 1e-6 * grid)
        return cls(grid)

    def place(self, features_col: str) -> Column:
        """Map each vector to an (x, y) struct: its nearest cell, offset towards the neighbours."""
        side, _, rank = self.grid.shape
        centroids = self.grid.reshape(-1, rank)
        gradients = np.stack(np.gradient(self.grid, axis=(0, 1)), axis=2)
        gradients = l2_normalize(gradients).reshape(-1, 2, rank)

        def compute_coordinates(batch: pa.Array) -> pa.Array:
            vectors = to_matrix(batch)
            cells = nearest_centroids(vectors, centroids)[:, 0]
            projections = np.einsum(
                "nar,nr->an", gradients[cells], vectors - centroids[cells]
            )
            x, y = np.divmod(cells, side) + CELL_RADIUS * np.tanh(2 * projections)
            return pa.StructArray.from_arrays([x, y], ["x", "y"])

        return arrow_udf(compute_coordinates, "x double, y double")(features_col)
