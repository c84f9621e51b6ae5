"""Track the lineage of a folder's tables, so that data from different inputs is never mixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from spinrank.files import Location
from spinrank.sources import snapshots


class StaleStateError(ValueError):
    """Raised when a folder holds tables that were built from a different input."""


def fingerprint_files(df: DataFrame) -> str | None:
    """Fingerprint the input files of ``df`` without reading them. Return None if it has none."""
    if not (paths := df.inputFiles()):
        return None
    return str(sum(Location.of_uri(df.sparkSession, path).stamp() for path in paths))


def _compute_content_digest(df: DataFrame) -> str:
    """Return an order-independent digest of the rows.

    Unlike ``snapshots.compute_fingerprint``, this supports duplicate rows.
    """
    row_hash = xxhash64(*df.columns).cast("decimal(20,0)")
    return "{}:{}".format(*df.agg(count("*"), F.sum(row_hash)).first())


def record_origin(folder: str, df: DataFrame) -> None:
    """Record ``df`` as the input that the tables in ``folder`` are built from."""
    origin = {"files": fingerprint_files(df), "content": _compute_content_digest(df)}
    snapshots.publish_properties(df.sparkSession, f"{folder}/_origin", origin)


def validate_origin(folder: str, df: DataFrame) -> None:
    """Record the origin of a new folder, or raise StaleStateError if the recorded one differs.

    Content is compared only if the file fingerprint has changed or is unavailable, so the same rows
    in new files are accepted.
    """
    recorded = snapshots.get_latest_snapshot(df.sparkSession, f"{folder}/_origin")
    if recorded is None:
        record_origin(folder, df)
        return
    fingerprint = fingerprint_files(df)
    origin = recorded.properties
    if (
        fingerprint is None or fingerprint != origin["files"]
    ) and _compute_content_digest(df) != origin["content"]:
        raise StaleStateError(
            f"{folder} was started from other training data; use a new folder"
        )
