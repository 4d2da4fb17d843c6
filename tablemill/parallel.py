"""Parallelism helpers that improve cluster utilization when a single step would leave cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def partition_count(scan_df: DataFrame) -> int:
    """Return the number of partitions of a file or checkpoint scan, without triggering a job."""
    return scan_df.rdd.getNumPartitions()


def ensure_parallelism(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, key)
        if 2 * partition_count(scan_df) < num_cores
        else scan_df
    )


def run_together[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def run_with_python_warmup[T](spark: SparkSession, step: Callable[[], T]) -> T:
    """Run a step while warming up Python workers on a few cores. They are needed later and take seconds to start."""
    num_tasks = max(spark.sparkContext.defaultParallelism // 4, 1)

    def warm_up_workers() -> None:
        spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
            lambda batches: batches, "id bigint"
        ).rdd.count()

    return run_together(spark, step, warm_up_workers)[0]


def prefetch[T](spark: SparkSession, items: Iterator[T]) -> Iterator[T]:
    """Yield each item while the jobs that produce the next one run in the background. Items must not be None."""
    fetch_next = inheritable_thread_target(spark)(lambda: next(items, None))
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(fetch_next)
        while (item := future.result()) is not None:
            future = executor.submit(fetch_next)
            yield item
