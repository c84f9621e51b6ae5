"""Jobs that analyze the logs of past training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from spinrank.operators import run_logs
from spinrank.runtime import resolve_output_folder, releases_scratch
from spinrank.sources.tables import read_table
from spinrank.sources.upserts import TableSpec, UpsertStore

_RESULT_COLUMN_TYPES = {
    "algorithm": "string",
    "rank": "int",
    "reg": "double",
    "alpha": "double",
    "damping": "double",
    "epoch": "int",
    "value": "double",
    "load_s": "double",
    "train_s": "double",
    "logged_at": "timestamp",
}


def _get_latest_value(name: str) -> Column:
    return max_by(name, struct("epoch", "logged_at"))


_RESULTS_SPEC = TableSpec(
    "run_id bigint, split string, "
    + ", ".join(map(" ".join, _RESULT_COLUMN_TYPES.items())),
    keys=["run_id", "split"],
    merge=dict.fromkeys(_RESULT_COLUMN_TYPES, _get_latest_value),
)


@releases_scratch
def run_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run's parameters, final scores and timings into a single results table.

    Existing results in ``out_dir`` are only replaced by a later log entry for the same run, so the
    job is idempotent and a log can be published incrementally, in any order.
    """
    runs = read_table(spark, data_dir, "runs")
    run_scores = read_table(spark, data_dir, "run_scores")
    store = UpsertStore(
        spark,
        resolve_output_folder(spark, out_dir, "run_results"),
        {"results": _RESULTS_SPEC},
    )
    store.upsert({"results": run_logs.final_results(runs, run_scores)})
    return store.read("results").drop("logged_at")


@releases_scratch
def early_stop(spark: SparkSession, data_dir: str, *, patience: int = 2) -> DataFrame:
    """Determine each logged run's early stopping epoch and the checkpoint to restore."""
    return run_logs.stopping_points(read_table(spark, data_dir, "run_scores"), patience)


@releases_scratch
def select_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each hyperparameter sweep's best run by validation score and report its test score."""
    runs = read_table(spark, data_dir, "runs")
    run_scores = read_table(spark, data_dir, "run_scores")
    return run_logs.sweep_winners(runs, run_scores)
