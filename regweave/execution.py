"""Shared utilities for Spark sessions, materialization, partitioning and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from regweave.figures import (
    MetricsObserver,
    get_known_row_count,
    measure,
    with_metrics_from,
)
from regweave.filesystem import RAW_LOCAL_FS_CONF, FileSystem

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Count matrices compress to about two bytes per row, so even small files are worth splitting
    # and cost more to broadcast than their size on disk suggests.
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.sql.files.openCostInBytes": "262144",
    # Outputs are partitioned by sample; listing a few hundred directories is faster on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming queries keep state for every key they have seen, which outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs chain many queries; these three settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}

MAX_CONCURRENT_ACTIONS = 16
TASK_BYTES_SETTING = "spark.regweave.bytesPerTask"
DEFAULT_TASK_BYTES = 128 << 20
MAX_TASKS = 200_000
SMALL_TABLE_ROWS_SETTING = "spark.regweave.fewRows"
DEFAULT_SMALL_TABLE_ROWS = 30_000

_scratch_lock = threading.RLock()
_scratch_folders: dict[str, str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept your own session."""
    builder = SparkSession.builder.appName("regweave")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="regweave-"))
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/regweave-{purpose}-{uuid.uuid4().hex}"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this process's directory for intermediate tables, deleted when Spark exits."""
    with _scratch_lock:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _scratch_folders:
            _scratch_folders[shared_dir] = FileSystem(
                spark, shared_dir
            ).make_scratch_folder(shared_dir)
        return _scratch_folders[shared_dir]


def materialize(
    frame: DataFrame, replacing: Sequence[DataFrame] = (), observing: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` to a Parquet table in the shared directory and read it back.

    This truncates lineage, survives executor loss and gives later joins accurate size statistics.
    ``replacing`` lists earlier results of this function to delete; they must not be read again.
    ``measure`` can then return the row count and the ``observing`` aggregates without a Spark job.
    """
    spark = frame.sparkSession
    observer = MetricsObserver(observing)
    path = f"{get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    writer = observer.watch(frame).write.options(**RAW_LOCAL_FS_CONF)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    materialized_df = observer.vouch_for(spark.read.schema(frame.schema).parquet(path))
    with _scratch_lock:
        _scratch_tables[materialized_df] = path
        stale_paths = [_scratch_tables.pop(df) for df in replacing]
    for stale_path in stale_paths:
        FileSystem(spark, stale_path).remove_scratch_table(stale_path)
    return materialized_df


def materialize_narrowly(frame: DataFrame, **options: Sequence) -> DataFrame:
    """Call :func:`materialize` and coalesce the result to one partition if it is small.

    Joins and aggregations on such tables avoid a shuffle, which would launch a task per shuffle
    partition. This helps in the late iterations of an algorithm whose narrow tables shrink.
    """
    materialized_df = materialize(frame, **options)
    if measure(materialized_df) > _get_small_table_threshold(materialized_df):
        return materialized_df
    coalesced_df = with_metrics_from(materialized_df, materialized_df.coalesce(1))
    with _scratch_lock:
        _scratch_tables[coalesced_df] = _scratch_tables.pop(materialized_df)
    return coalesced_df


def coalesce_if_small(materialized_df: DataFrame) -> DataFrame:
    """Coalesce a materialized table to one partition if its row count is known to be small."""
    n_rows = get_known_row_count(materialized_df)
    if n_rows is None or n_rows > _get_small_table_threshold(materialized_df):
        return materialized_df
    return with_metrics_from(materialized_df, materialized_df.coalesce(1))


def _get_small_table_threshold(frame: DataFrame) -> int:
    return int(
        frame.sparkSession.conf.get(
            SMALL_TABLE_ROWS_SETTING, str(DEFAULT_SMALL_TABLE_ROWS)
        )
    )


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def estimate_task_count(*frames: DataFrame, waves: int = 1) -> int:
    """Estimate the number of tasks needed to process ``frames``.

    Use the largest of the configured shuffle partition count, ``waves`` tasks per core (to balance
    skewed groups), and a count based on input file size.
    """
    spark = frames[0].sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    tasks_by_size = min(sum(map(file_bytes, frames)) // bytes_per_task, MAX_TASKS)
    return max(
        shuffle_partitions, waves * spark.sparkContext.defaultParallelism, tasks_by_size
    )


def file_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate for ``frame``'s largest file source, without running a job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    file_relations = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return max((rel.sizeInBytes() for rel in file_relations), default=0)


def repartition_by_keys(frame: DataFrame, *keys: str, waves: int = 1) -> DataFrame:
    """Hash-partition ``frame`` by ``keys``, for work that is expensive relative to its input size.

    Adaptive execution sizes partitions by shuffle bytes and would coalesce such work into one task.
    """
    return frame.repartition(estimate_task_count(frame, waves=waves), *keys)


def copartition_by_keys(
    frames: Sequence[DataFrame], *keys: str, waves: int = 1
) -> list[DataFrame]:
    """Co-partition ``frames`` as in :func:`repartition_by_keys`, so joins need no extra shuffle."""
    n_partitions = estimate_task_count(*frames, waves=waves)
    return [frame.repartition(n_partitions, *keys) for frame in frames]


def apply_to_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    waves: int = 1,
) -> DataFrame:
    """Cogroup both inputs by ``keys`` and apply ``func`` per key. Either side may be empty."""
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    aliased_dfs = [
        df.selectExpr(*(f"{c} AS {c}" for c in df.columns))
        for df in (left_df, right_df)
    ]
    left_df, right_df = copartition_by_keys(aliased_dfs, *keys, waves=waves)
    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(func, schema)
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
