"""Spark session setup, shared scratch storage, and helpers for persisting intermediate results."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtsight.sources.folders import Folder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

TASK_INPUT_SETTING = "spark.courtsight.taskInputBytes"
# In a sort or a hash table, rows take roughly 20x their size in Parquet files.
DEFAULT_TASK_INPUT_BYTES = 8 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression costs several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every key seen, so it must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# The size that Spark assumes for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_scratch_tables: list[str] = []
_cache_users: Counter[int] = Counter()
_cache_lock = Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the defaults the jobs are tuned for; `settings` override them."""
    builder = SparkSession.builder.appName("courtsight")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder, which all executors can access and which survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_folder()


@cache
def _get_local_scratch_folder() -> str:
    folder = tempfile.mkdtemp(prefix="courtsight-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Default checkpoints to the shared folder so iterative MLlib estimators can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str = "stage", compression: str | None = None
) -> DataFrame:
    """Write `rows` to the shared folder and read them back to avoid recomputing on executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    _scratch_tables.append(path)
    # Dictionary encoding is slow for numeric metrics, and these files are read only a few times.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that `materialize` created during the block.

    A job's result may still depend on them, so it must be written or collected inside the block.
    """
    initial_count = len(_scratch_tables)
    try:
        yield
    finally:
        while len(_scratch_tables) > initial_count:
            Folder(spark, _scratch_tables.pop()).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block that scans them repeatedly.

    Spark shares one cache entry between equivalent plans, so it is reference-counted and
    unpersisted only when the last block using it exits.
    """
    plan_hash = rows.semanticHash()
    with _cache_lock:
        _cache_users[plan_hash] += 1
        if not rows.storageLevel.useMemory:
            rows.persist()
    try:
        yield rows
    finally:
        with _cache_lock:
            _cache_users[plan_hash] -= 1
            if not _cache_users[plan_hash]:
                del _cache_users[plan_hash]
                rows.unpersist()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` from plan statistics, without running a Spark job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def make_partitioner(
    sized_by: DataFrame, *key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions a DataFrame by `key`.

    The partition count scales with the input size of `sized_by` to keep task size bounded.
    DataFrames that use the same partitioner join on `key` without another shuffle. Input that is
    small or of unknown size is left to AQE, which coalesces partitions but never adds any.
    """
    spark = sized_by.sparkSession
    input_bytes = estimate_input_bytes(sized_by)
    n_tasks = input_bytes / int(
        spark.conf.get(TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT_BYTES))
    )
    if n_tasks <= 1 or input_bytes >= _UNKNOWN_BYTES:
        return lambda rows: rows.repartition(*key)
    n_cores = spark.sparkContext.defaultParallelism
    return lambda rows: rows.repartition(n_cores * math.ceil(n_tasks / n_cores), *key)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or summary statistics whose exact size the optimizer knows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class _PickledPayload:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a `value` of bounded size, using cloudpickle to include the classes it needs."""
    return spark.sparkContext.broadcast(_PickledPayload(value))


def once(method: Callable[..., T]) -> Callable[..., T]:
    """Memoize a method so it runs once per instance and arguments, even under concurrent calls."""

    @wraps(method)
    def wrapper(self, *args) -> T:
        calls = vars(self).setdefault("_calls", {})
        lock, result = calls.setdefault((method, args), (Lock(), []))
        with lock:
            if not result:
                result.append(method(self, *args))
        return result[0]

    return wrapper


def stage(compute: Callable[[Any], T]) -> property:
    """Wrap `compute` as a thread-safe cached property."""
    return property(once(compute))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark jobs, up to `max_workers` at a time, and return results in order."""
    with ThreadPoolExecutor(max_workers or CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
