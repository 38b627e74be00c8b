"""Spark session setup, partition sizing and shared scratch storage for intermediate results."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups let a single task's output, such as the lines of a large archive, be read in parallel.
_SCRATCH_ROW_GROUP_BYTES = 1 << 23

# Sorting or aggregating this many filing-table rows takes a few hundred megabytes of memory per task.
ROWS_PER_TASK = 1 << 19

# Approximate shuffle size of ROWS_PER_TASK narrow rows that hold little more than their keys.
_SHUFFLED_BYTES_PER_TASK = 1 << 23

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("stakebook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Required on a cluster; local sessions default to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="stakebook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet to get column and partition pruning and accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.option("parquet.block.size", _SCRATCH_ROW_GROUP_BYTES).partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, *partition_by: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a ``scratch_table`` and return it with the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return scratch_table(observed, *partition_by), observation.get


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for rows that are small but expensive to process, such as paths of files to read.

    A cluster may still be scaling up, so there the larger of its current cores and its shuffle partitions is used.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def task_count_for_rows(rows: int, multiple_of: int = 1) -> int:
    """Return the number of tasks needed to process ``rows`` rows with at most about ``ROWS_PER_TASK`` per task."""
    return multiple_of * max(math.ceil(rows / (multiple_of * ROWS_PER_TASK)), 1)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily size shuffle partitions for ``rows`` rows, if one partition per core is not enough.

    AQE coalesces partitions by compressed size, which is a poor proxy for the memory needed to sort or aggregate them.
    Unlike ``repartition``, this preserves the map-side steps that reduce a hot key before its shuffle.
    """
    cores = spark.sparkContext.defaultParallelism
    num_tasks = task_count_for_rows(rows, cores)
    overrides = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return changed_settings(spark, overrides if num_tasks > cores else {})


def scale_initial_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Like ``scale_shuffle_partitions``, but keeps AQE coalescing for jobs where many shuffles have far fewer rows."""
    cores = spark.sparkContext.defaultParallelism
    num_tasks = task_count_for_rows(rows, cores)
    overrides = {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            _SHUFFLED_BYTES_PER_TASK
        ),
    }
    return changed_settings(spark, overrides if num_tasks > cores else {})


def scale_scan_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily split file scans into enough partitions to sort ``rows`` rows, as far as row groups allow."""
    cores = spark.sparkContext.defaultParallelism
    num_tasks = task_count_for_rows(rows, cores)
    return changed_settings(
        spark,
        (
            {"spark.sql.files.minPartitionNum": str(num_tasks)}
            if num_tasks > cores
            else {}
        ),
    )


def run_in_parallel[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
