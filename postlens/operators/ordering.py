"""Ranking and ordering operations for groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.workspace import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so a group's task
    receives at most ``limit`` rows per partition regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def with_range_slices(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows into slices of similar size and add the partition ID as ``slice``.

    A window partitioned by group and slice is bounded even if the group is not. The range bounds
    come from a random sample, so the result is materialized to give all readers the same slices.
    """
    return materialize(
        df.repartitionByRange(*sort_cols).withColumn("slice", F.spark_partition_id())
    )


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the rank range of each distinct non-null value in its group, for exact quantiles.

    Returns the keys, the value, the 1-based positions of its ``first`` and ``last`` occurrence in
    sort order, and the group's ``size``. Null keys are grouped like any other key.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    sliced = with_range_slices(histogram, [*keys, value_col]).withColumn(
        "part", F.struct(*keys, "slice")
    )

    group_window = Window.partitionBy(*[F.col("part")[key] for key in keys])
    slice_counts = sliced.groupBy("part").agg(F.sum("count").alias("rows"))
    offsets = slice_counts.select(
        "part",
        (F.sum("rows").over(group_window.orderBy("part.slice")) - F.col("rows")).alias(
            "offset"
        ),
        F.sum("rows").over(group_window).alias("size"),
    )
    last_position = F.col("offset") + F.sum("count").over(
        Window.partitionBy("part").orderBy(value_col)
    )
    return (
        sliced.join(offsets, "part")
        .withColumn("last", last_position)
        .select(
            *keys,
            value_col,
            (F.col("last") - F.col("count") + 1).alias("first"),
            "last",
            "size"
        )
    )
