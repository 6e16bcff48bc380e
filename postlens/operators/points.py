"""Build, cache and aggregate *points*, the deduplicated vectors that iterative jobs read.

A point is a distinct vector, stored as ``indices`` and ``values``, with its occurrence count in
``copies``. Duplicate captions are therefore read only once per pass.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import vectors
from postlens.functions.sparse import sum_stripes, merge_stripes, encode_stripes
from postlens.operators.partitioning import materialize_for_iteration
from postlens.workspace import materialize

# Partial sums are merged on the executors if that avoids collecting at least this many cells. The
# data collected per pass is thus bounded by the model size, regardless of point and task counts.
MAX_COLLECTED_CELLS = 4_194_304

_STRIPE_SCHEMA = "stripe int, length int, sums binary"


def as_points(vectorized: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate vectors into materialized points, using ``columns`` as extra grouping keys."""
    grouped = vectorized.groupBy(*columns, vectors.indices(), vectors.values())
    return materialize(grouped.agg(F.count("*").alias("copies")))


@contextmanager
def cached(points: DataFrame) -> Iterator[DataFrame]:
    """Persist the points on the executors for the duration of the ``with`` block."""
    points = materialize_for_iteration(points).persist()
    try:
        yield points
    finally:
        points.unpersist()


def aggregate_points(
    points: DataFrame, size: int, accumulate: Callable, model
) -> np.ndarray:
    """Aggregate the points in one pass, calling ``accumulate(acc, model, batches)`` per partition.

    Each ``acc`` starts as ``size`` zeros and is updated in place. Returns the total of these partial
    sums. Unless their combined size is small, they are merged through a shuffle before collection.
    """
    broadcast_model = points.sparkSession.sparkContext.broadcast(model)

    def aggregate_partition(batches):
        acc = np.zeros(size)
        accumulate(acc, broadcast_model.value, batches)
        yield encode_stripes(acc)

    partial_sums = points.mapInArrow(aggregate_partition, _STRIPE_SCHEMA)
    if (points.rdd.getNumPartitions() - 1) * size >= MAX_COLLECTED_CELLS:
        partial_sums = partial_sums.repartition("stripe").mapInArrow(
            merge_stripes, _STRIPE_SCHEMA
        )
    collected = partial_sums.toArrow()
    broadcast_model.destroy()
    return sum_stripes(collected.to_batches(), size)
