"""Utilities for session setup, shared scratch storage and running Spark jobs concurrently."""

import gc
import logging
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spinrank.files import Location, parquet_writer

log = logging.getLogger(__name__)
_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "open_scope", default=None
)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # By default every sort, even in a short task, allocates and zeroes a page of up to 64 MB.
    "spark.buffer.pageSize": "2m",
    # Avoid recompiling generated code in jobs that repeatedly run dozens of small plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Training loops leave shuffle files behind at each step; periodic GC lets Spark clean them up.
    "spark.cleaner.periodicGC.interval": "2min",
}
# Approximate shuffle budget per query plan in a loop. A plan always covers at least one step.
MAX_PLAN_BYTES = 2**30
# Loops run concurrently only while their combined per-step shuffle fits this many plan budgets.
MAX_CONCURRENT_PLANS = 4

# Rows of packed numeric blocks are megabytes in size and compress poorly.
_PACKED_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("spinrank")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a folder that ends with the application.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="spinrank-")
        Location(spark, folder).remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _make_unique_path(spark: SparkSession, prefix: str) -> str:
    return (
        f"{get_shared_folder(spark).rstrip('/')}/spinrank/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return a job's output path: ``out_dir`` if set, otherwise a new path in the shared folder."""
    folder = str(out_dir) if out_dir else _make_unique_path(spark, job)
    log.info("%s writes to %s", job, folder)
    return folder


class ScratchScope:
    """Tracks the scratch folders created within one ``scratch_scope`` block."""

    def __init__(self, parent: "ScratchScope | None"):
        self._outer = parent
        self._folders: dict[object, Location] = {}

    def keep(self, table: DataFrame) -> DataFrame:
        """Move a table from ``materialize`` to the parent scope so that it outlives this block."""
        _register_for_cleanup(self._outer, table, self._folders.pop(table))
        return table

    def keep_inputs_of(self, result: DataFrame) -> DataFrame:
        """Call ``keep`` on every scratch table in this scope that ``result`` reads."""
        path_segments = {
            name for file in result.inputFiles() for name in file.split("/")
        }
        for owner in [
            owner
            for owner, folder in self._folders.items()
            if folder.name in path_segments
        ]:
            self.keep(owner)
        return result

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables now. DataFrames not owned by this scope are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


def _register_for_cleanup(
    scope: ScratchScope | None, owner: object, folder: Location
) -> None:
    if scope is None:
        folder.remove_on_exit()
    else:
        scope._folders[owner] = folder


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long loops."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        scope.release(*scope._folders)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables on return, except those its result reads."""

    @wraps(job)
    def wrapper(*args, **options) -> DataFrame:
        with scratch_scope() as scope:
            return scope.keep_inputs_of(job(*args, **options))

    return wrapper


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder with the same lifetime as a ``materialize`` table."""
    folder = _make_unique_path(spark, "scratch")
    Location(spark, folder).make_folder()
    _register_for_cleanup(_active_scope.get(), folder, Location(spark, folder))
    return folder


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table in the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer the actual table
    size. The table is deleted when the enclosing ``scratch_scope`` exits, or on application exit
    if there is none. It is read with ``read_session``, which defaults to the DataFrame's own
    session. ``options`` are passed to the Parquet writer.
    """
    spark = read_session or df.sparkSession
    folder = _make_unique_path(spark, "scratch")
    with writing(df.sparkSession):
        parquet_writer(df).options(**(options or {})).save(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _register_for_cleanup(_active_scope.get(), table, Location(spark, folder))
    return table


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the session for the duration of the block."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def _get_write_settings(spark: SparkSession) -> dict[str, str]:
    return {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


_writes_lock = threading.Lock()
_active_writes: dict[SparkSession, tuple[int, ExitStack]] = {}


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each write in this block as soon as it completes.

    They would otherwise remain until the next JVM garbage collection. Blocks may overlap across
    any number of threads; the session's original settings are restored when the last one exits.
    """
    with _writes_lock:
        ref_count, exit_stack = _active_writes.get(spark, (0, ExitStack()))
        if ref_count == 0:
            exit_stack.enter_context(
                temporary_settings(spark, _get_write_settings(spark))
            )
        _active_writes[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _writes_lock:
            ref_count, _ = _active_writes.pop(spark)
            if ref_count == 1:
                exit_stack.close()
            else:
                _active_writes[spark] = ref_count - 1, exit_stack


def get_checkpoint_interval(step_bytes: int, max_steps: int) -> int:
    """Return the number of steps between checkpoints when each step shuffles ``step_bytes``."""
    return max(1, min(max_steps, MAX_PLAN_BYTES // max(1, step_bytes)))


def get_max_concurrent_loops(step_bytes: int, max_loops: int) -> int:
    """Return how many loops to run concurrently. A single large loop saturates the cluster."""
    return get_checkpoint_interval(step_bytes // MAX_CONCURRENT_PLANS, max_loops)


@cache
def _get_non_adaptive_session(spark: SparkSession) -> SparkSession:
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(name) or not name.startswith("spark."):
            new_session.conf.set(name, value)
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    return new_session


def materialize_without_aqe(df: DataFrame, packed: bool = False) -> DataFrame:
    """Materialize a long chain of explicitly partitioned shuffles with AQE disabled.

    Adaptive query execution cannot improve such a plan and would replan it after every stage.
    A separate session disables AQE without affecting concurrent jobs. Set ``packed`` if each row
    holds a whole numeric block.
    """
    spark = df.sparkSession
    view = f"spinrank_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view)
    non_adaptive_df = _get_non_adaptive_session(spark).table(f"{database}.{view}")
    spark.catalog.dropGlobalTempView(view)
    return materialize(
        non_adaptive_df, spark, _PACKED_ROW_WRITE_OPTIONS if packed else None
    )


def freeze_worker_gc() -> None:
    """Exclude the Python worker's loaded libraries from garbage collection. Call from short tasks.

    The worker runs GC after every task, and traversing pandas alone takes longer than a short task.
    """
    if gc.get_freeze_count() < 10_000:
        gc.freeze()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, num_chunks: int) -> int:
    """Return the task count for bounded-size chunks. Each task handles its chunks sequentially."""
    return max(
        1, min(num_chunks, max(task_slots(spark), get_shuffle_partitions(spark)))
    )


class JobPool(ThreadPoolExecutor):
    """A thread pool whose jobs inherit the caller's job group, scheduler pool and scratch scope."""

    def __init__(self, spark: SparkSession, size: int):
        super().__init__(size)
        self._spark = spark

    def submit(self, job: Callable, /, *args) -> Future:
        wrapped_job = inheritable_thread_target(self._spark)(job)
        return super().submit(copy_context().run, wrapped_job, *args)

    def __exit__(self, exc_type, *_) -> None:
        self.shutdown(cancel_futures=exc_type is not None)


def map_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Return ``[job(item) for item in items]``, running up to ``max_workers`` jobs at once."""
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with JobPool(spark, max_workers) as pool:
        futures = [pool.submit(job, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent ``jobs`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


class Stopwatch:
    """Times a ``with`` block and stores the elapsed time in ``seconds``."""

    seconds: float

    def __enter__(self) -> "Stopwatch":
        self._start = time.perf_counter()
        return self

    def __exit__(self, *_) -> None:
        self.seconds = time.perf_counter() - self._start
