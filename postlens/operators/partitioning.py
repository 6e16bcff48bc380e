"""Partition sizing for cases where Spark's defaults perform poorly. Does not affect results."""

from math import ceil

from pyspark.sql import DataFrame

# Tables up to this size may consist of fewer Parquet row groups than there are cores.
SMALL_TABLE_ROWS = 8_000_000

# Minimum number of rows that justifies a separate task.
MIN_TASK_ROWS = 5_000

# Approximate maximum number of rows cached per task in an iterative job.
MAX_TASK_ROWS = 2_000_000

# Approximate maximum number of narrow rows, such as caption words, sorted or grouped per task.
MAX_GROUPED_ROWS = 1_000_000


def repartition_if_small(df: DataFrame, count: int) -> DataFrame:
    """Repartition a small table of about ``count`` rows across the cores before text processing.

    Spark cannot split a row group, so one core would otherwise process a million rows alone. A
    large table has enough row groups and is returned unchanged.
    """
    num_partitions = _effective_parallelism(df, count)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and count <= SMALL_TABLE_ROWS
        else df
    )


def materialize_for_iteration(df: DataFrame) -> DataFrame:
    """Ensure a materialized table has enough partitions for its size, regardless of session config."""
    count = df.count()
    num_partitions = max(ceil(count / MAX_TASK_ROWS), _effective_parallelism(df, count))
    return (
        df.repartition(num_partitions)
        if num_partitions > df.rdd.getNumPartitions()
        else df
    )


def grouping_partition_count(df: DataFrame, count: int) -> int:
    """Return the partition count to sort or group about ``count`` narrow rows derived from ``df``.

    Spark sizes partitions by compressed bytes, but such rows are many times larger in memory.
    """
    return max(ceil(count / MAX_GROUPED_ROWS), _effective_parallelism(df, count), 1)


def _effective_parallelism(df: DataFrame, count: int) -> int:
    return min(df.sparkSession.sparkContext.defaultParallelism, count // MIN_TASK_ROWS)
