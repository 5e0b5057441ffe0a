"""Helpers for choosing partition counts and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_scan(scan_df: DataFrame) -> int:
    """Return the larger of the scan's partition count and the core count, capped at the session's shuffle partitions."""
    spark = scan_df.sparkSession
    return min(
        max(scan_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
