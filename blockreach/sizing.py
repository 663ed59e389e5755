"""Result size guards and parallelism helpers for work whose cost Spark cannot estimate from input size."""

import math
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, including those a cluster has yet to allocate."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def distribute_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as paths of files to read.

    The partition count is explicit because adaptive query execution would otherwise coalesce such
    rows into a single partition based on their size.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has no more partitions than cores, ahead of expensive per-row work.

    ``key`` should be a unique column. A large table is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores, key)


def coalesce_scan(df: DataFrame, num_partitions: float) -> DataFrame:
    """Coalesce a scan's small partitions to reduce task overhead, but not below the number of cores."""
    return df.coalesce(
        max(math.ceil(num_partitions), df.sparkSession.sparkContext.defaultParallelism)
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
