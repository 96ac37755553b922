"""Helpers for session configuration, shared storage and concurrent Spark job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from costloom.sources.folder import Folder

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single chargeback plan generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# A task that writes to more partitions than this falls back to a sort-based write.
MAX_OPEN_FILES = 16

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_step_partition: ContextVar[str | None] = ContextVar("step_partition", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("costloom")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="costloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared storage root."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def write_new_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> int:
    """Write Parquet to a path that must not exist yet, and return the row count."""
    observation = Observation()
    rows.observe(observation, F.expr("count(1) AS row_count")).write.parquet(
        path, partitionBy=partition_by
    )
    return observation.get["row_count"]


def materialize(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to shared storage, read them back, and return the DataFrame and row count.

    Iterative algorithms use this instead of `checkpoint`, which propagates its input's size
    estimate. Each iteration's joins would multiply that estimate again, until planning takes
    longer than execution.
    """
    temp_dir = _temporary_folder.get()
    path = new_shared_path(
        rows.sparkSession, f"{temp_dir}/step" if temp_dir else "step"
    )
    row_count = write_new_parquet(rows, path, _step_partition.get())
    return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count


@contextmanager
def partitioned_steps(spark: SparkSession, column: str) -> Iterator[None]:
    """Partition `materialize` output by a low-cardinality column within this context.

    This enables partition pruning for filters on the column. Each task keeps one file open per
    partition value, avoiding the sort that a partitioned write otherwise requires.
    """
    token = _step_partition.set(column)
    try:
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
        ):
            yield
    finally:
        _step_partition.reset(token)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate data that `materialize` wrote within this context.

    This is safe when the block writes out its results, so none of its DataFrames are used later.
    """
    temp_dir = f"steps-{uuid.uuid4().hex}"
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        Folder(spark, get_shared_root(spark)).remove(temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within this context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failed job's error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        thread_targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
