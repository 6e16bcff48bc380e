"""Partition rows into shards of equal byte size, clustered by metadata using a k-d tree.

A node covering ``n`` shards is split along its widest dimension at the weighted median: the point
with ``n // 2`` shards' worth of bytes to its left. All nodes of a level are split together. Medians
are found by iteratively refining histograms over all rows. The histograms are aggregated map-side
before the shuffle, so no single task receives a whole node or hot key. Only the tree, one split
point per shard, is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from postlens.llm.tables import (
    unique_column_name,
    materialize_table,
    exclusive_running_sum,
    with_offset,
)

DIMENSIONS = ("source", "lang", "n_chars")
TARGET_BYTES = 256 << 20

# Storage overhead per row, excluding its text.
ROW_BYTES = 16

# A split may deviate from the median by this fraction of one shard's bytes, or else by half a row.
TOLERANCE = 0.001

HISTOGRAM_BINS = 1_024

# A key is a coordinate followed by a row hash as tie-breaker, so equal values can be split.
_COORDINATE_BITS, _TIE_BITS = 24, 38


def row_bytes(text: Column) -> Column:
    """Return a document's stored size: its text's UTF-8 bytes (0 if null) plus :data:`ROW_BYTES`."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + ROW_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a consecutive, zero-based ``slot`` within each shard.

    If ``num_shards`` is omitted, it is derived from ``target_bytes``. Numeric and timestamp
    dimensions are ordered by value, other types by hash; each dimension's width is normalized by
    its range over all rows. Nulls and non-finite values sort first.

    The result is independent of row order and partitioning. Ids may be null. Rows with the same
    id, size and dimensions share a shard but get distinct slots. Some shards stay empty if there
    are too few rows, or if single rows exceed the shard size. Other columns pass through, and
    empty input yields an empty result.
    """
    if (
        not dimensions
        or target_bytes < 1
        or (num_shards is not None and num_shards < 1)
    ):
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    size = row_bytes(F.col("text"))
    row_hash = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), size, *dimensions)
    values = F.array(*(_dimension_value(docs, name) for name in dimensions))
    projected = docs.select(
        size.alias("size"), row_hash.alias("identity"), values.alias("values")
    )
    points = materialize_table(projected, "shard-points")

    axes = [F.col("values")[axis] for axis in range(len(dimensions))]
    bounds = (
        F.zeroifnull(agg_fn(value)) for value in axes for agg_fn in (F.min, F.max)
    )
    total_bytes, *bounds = points.agg(F.zeroifnull(F.sum("size")), *bounds).first()
    ranges = list(zip(bounds[::2], bounds[1::2]))
    num_shards = num_shards or max(ceil(total_bytes / target_bytes), 1)
    keyed_points = points.select(
        "size", _keys(F.col("values"), F.col("identity"), ranges).alias("keys")
    )
    tree = _build_partition_tree(
        keyed_points, len(dimensions), num_shards, total_bytes / num_shards
    )

    sort_col = unique_column_name(docs, "draw")
    shard = tree.locator(docs)(_keys(values, row_hash, ranges))
    sharded_docs = docs.withColumns({"shard": shard, sort_col: F.xxhash64(row_hash)})
    return with_offset(sharded_docs, "slot", "shard", F.col(sort_col), F.lit(1)).drop(
        sort_col
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files by part number gives slot order.
    """
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


@dataclass(eq=False)
class _PartitionTree:
    """A k-d tree storing the split axis and key per shard boundary, for the levels built so far."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int = 0

    def first_shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the first shard id of the node that contains each row of keys."""
        low = np.zeros(len(keys), dtype=np.int32)
        high = np.full(len(keys), len(self.cuts))
        for _ in range(self.depth):
            mid = (low + high) // 2
            key = keys[np.arange(len(keys)), self.axes[mid]]
            go_right = (key >= self.cuts[mid]) | (mid == low)
            low = np.where(go_right, mid, low)
            high = np.where(go_right, high, mid)
        return low.astype(np.int32)

    def locator(self, df: DataFrame):
        """Broadcast the tree and return a UDF that applies :meth:`first_shards` to a keys column."""
        broadcast_tree = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("int")
        def locate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for keys in batches:
                matrix = keys.flatten().to_numpy().reshape(len(keys), -1)
                yield pa.array(broadcast_tree.value.first_shards(matrix))

        # Prevent Spark from evaluating the UDF a second time for a join's null filter.
        return locate.asNondeterministic()


def _dimension_value(docs: DataFrame, name: str) -> Column:
    if isinstance(docs.schema[name].dataType, NumericType | TimestampType):
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < float("inf"), value)
    return F.when(F.col(name).isNotNull(), F.xxhash64(name).cast("double"))


def _keys(
    values: Column, row_hash: Column, ranges: Sequence[tuple[float, float]]
) -> Column:
    tie_breaker = F.shiftrightunsigned(row_hash, 64 - _TIE_BITS)
    keys = []
    for axis, (low, high) in enumerate(ranges):
        normalized = (values[axis] / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
        coordinate = F.zeroifnull(1 + F.floor(normalized * (2**_COORDINATE_BITS - 2)))
        keys.append(F.shiftleft(coordinate, _TIE_BITS) + tie_breaker)
    return F.array(*keys)


def _build_partition_tree(
    keyed_points: DataFrame, dimensions: int, num_shards: int, shard_bytes: float
) -> _PartitionTree:
    tree = _PartitionTree(
        np.zeros(num_shards, dtype=np.int64), np.zeros(num_shards, dtype=np.int64)
    )
    keys = [F.col("keys")[axis] for axis in range(dimensions)]
    boundaries = np.array([0, num_shards])
    while len(boundaries) <= num_shards:
        node_points = keyed_points.withColumn(
            "node", tree.locator(keyed_points)("keys")
        ).persist()
        node_stats = node_points.groupBy("node").agg(
            F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
        )
        midpoints = dict(
            zip(boundaries.tolist(), ((boundaries[:-1] + boundaries[1:]) // 2).tolist())
        )
        searches, bytes_before = [], 0
        for node, size, lows, highs in sorted(node_stats.collect()):
            if midpoints[node] != node:
                widths = (np.array(highs) >> _TIE_BITS) - (np.array(lows) >> _TIE_BITS)
                tree.axes[midpoints[node]] = axis = int(widths.argmax())
                # Target the boundary's global byte offset so errors don't accumulate across levels.
                target_offset = min(
                    max(midpoints[node] * shard_bytes - bytes_before, 0.0), size - 0.5
                )
                searches.append((node, axis, lows[axis], highs[axis], target_offset))
            bytes_before += size
        for node, split_key in _find_split_keys(
            node_points, searches, TOLERANCE * shard_bytes
        ):
            tree.cuts[midpoints[node]] = split_key
        node_points.unpersist()
        tree.depth += 1
        boundaries = np.union1d(boundaries, list(midpoints.values()))
    return tree


def _find_split_keys(
    node_points: DataFrame, searches: list[tuple], tolerance_bytes: float
) -> Iterator[tuple[int, int]]:
    """Yield each search's node and the key in ``low..high`` with about ``wanted`` bytes before it."""
    key = F.get("keys", F.col("axis"))
    low = F.col("low")
    high = F.col("high")
    bin_width = F.call_function("div", high - low, F.lit(HISTOGRAM_BINS)) + 1
    bin_number = F.call_function("div", key - low, bin_width).alias("bin")
    bytes_before = exclusive_running_sum(
        F.col("size"), Window.partitionBy("node").orderBy("bin")
    )
    while searches:
        search_table = pa.table(
            list(zip(*searches)), ["node", "axis", "low", "high", "wanted"]
        )
        median_bins = (
            node_points.join(
                F.broadcast(node_points.sparkSession.createDataFrame(search_table)),
                "node",
            )
            .filter(key.between(low, high))
            .groupBy("node", "axis", "wanted", bin_number)
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("size").alias("size"),
            )
            .withColumn("wanted", F.col("wanted") - bytes_before)
            .filter("wanted >= 0 AND wanted < size")
            .select("node", "axis", "low", "high", "wanted", "size")
        )
        searches = []
        for row in median_bins.collect():
            if (
                row.low == row.high
                or min(row.wanted, row.size - row.wanted) <= tolerance_bytes
            ):
                yield row.node, row.low if 2 * row.wanted < row.size else row.high + 1
            else:
                searches.append(row[:-1])
