"""Spark session creation and tuning, and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

TUNING_CONF = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Report rows expand to 20x their compressed size in sorts and aggregations, so Spark's defaults (128 MB of
    # input and 64 MB of shuffle data per task) would let tasks grow to gigabytes before parallelism increases.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Many periods are small; without this, a single task would write all of their files sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The default 4 MB open cost makes small periods look as expensive as large ones, so large ones share a task.
    "spark.sql.files.openCostInBytes": "128k",
    # Listing a few years of period partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Applied only to sessions created by this library.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Other tools read Spark's default INT96 timestamps as timezone-naive.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A period close compiles far more classes than the 100 cached by default, and its reports share many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds jars to its session, and a per-session class loader would recompile every class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each sort and aggregation in each task allocates an initial memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # AQE regenerates the plan description after each stage, which is slow for wide plans.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 6


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a tuned session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("dealertally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    apply_tuning(spark)
    return spark


def apply_tuning(spark: SparkSession) -> None:
    """Apply each ``TUNING_CONF`` value that is not already set on the session. These do not affect results."""
    cores = spark.sparkContext.defaultParallelism
    # AQE coalesces small shuffle partitions, so prefer a high partition count on a cluster.
    num_partitions = (
        cores if spark.sparkContext.master.startswith("local") else max(200, 4 * cores)
    )
    # Also cap partition discovery parallelism; Spark would otherwise launch one task per path for long file lists.
    parallelism_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    set_conf_defaults(
        spark, TUNING_CONF | dict.fromkeys(parallelism_keys, str(num_partitions))
    )


def set_conf_defaults(spark: SparkSession, conf: Mapping[str, str]) -> None:
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], with_jobs: bool = True
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns the results in input order. If an action fails, the others finish before its error is raised.
    ``with_jobs`` propagates the caller's job group and scheduler pool; it can be disabled for file-only actions.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        actions = [
            inheritable_thread_target(spark)(action) if with_jobs else action
            for action in actions
        ]
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]
