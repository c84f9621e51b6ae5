"""The index-encoded user-track interaction matrix used to fit the factor models."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from spinrank.operators.encoding import IdIndex
from spinrank.runtime import materialize, scratch_scope
from spinrank.sources.snapshots import compute_fingerprint


@dataclass(frozen=True)
class PlayMatrix:
    """``cells`` holds ``size`` materialized (user_idx, track_idx, plays) rows, encoded by ``index``."""

    index: IdIndex
    cells: DataFrame
    size: int

    @classmethod
    def of(cls, pairs: DataFrame, index: IdIndex | None = None) -> "PlayMatrix":
        """Encode ``pairs`` with ``index``, building a frequency-ordered index if none is given."""
        with scratch_scope() as scope:
            if index is None:
                pairs = materialize(pairs)
                index = IdIndex.by_frequency(pairs)
                scope.keep_inputs_of(index.rows())
            encoded = index.encode(pairs).select("user_idx", "track_idx", "plays")
            cells = scope.keep(materialize(encoded))
        return cls(index, cells, cells.count())

    @cached_property
    def fingerprint(self) -> str:
        """Hash of the cells and id index, so a checkpoint is never resumed on different data."""
        return f"{compute_fingerprint(self.cells)}/{compute_fingerprint(self.index.rows())}"
