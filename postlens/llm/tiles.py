"""Tiled pairwise comparison within hash buckets of any size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import group_starts, rebatch_by_group
from postlens.llm.tables import materialize_table

# Approximate bytes of tile data that a task compares at a time.
COMPARISON_BYTES = 4 << 20

_TILE_KEY = ("key", "tile")


def build_tiles(
    entries: DataFrame,
    member_col: str,
    weight: Column,
    is_resolved: Column | None = None,
) -> DataFrame:
    """Partition each ``key`` bucket with multiple entries into sorted tiles of bounded size.

    ``weight`` is the fraction of a slice's capacity that an entry uses. A bucket larger than one
    slice is split by a hash of ``member_col``, and each pair of slices gets its own tile. No pairs
    are missed, and the tiles of a hot bucket are distributed across all tasks.

    ``is_resolved`` marks the entries of a bucket already known to be in the same group. They go in
    its last slices, which are compared with all unresolved slices but not with each other.
    """
    is_resolved = F.lit(False) if is_resolved is None else is_resolved
    unresolved_slices, resolved_slices = (
        F.ceil(F.sum(weight * flag.cast("int"))) for flag in (~is_resolved, is_resolved)
    )
    buckets = (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("entries"),
            unresolved_slices.alias("open"),
            (unresolved_slices + resolved_slices).alias("slices"),
        )
        .filter("entries > 1 AND open > 0")
        .drop("entries")
    )
    member_hash = F.xxhash64(member_col)
    unresolved_slices = F.col("open")
    total_slices = F.col("slices")
    other_slice_id = F.col("other")
    slice_id = F.when(
        is_resolved,
        unresolved_slices + F.pmod(member_hash, total_slices - unresolved_slices),
    ).otherwise(F.pmod(member_hash, unresolved_slices))
    other_slice_ids = F.sequence(
        F.lit(0), F.when(is_resolved, unresolved_slices).otherwise(total_slices) - 1
    )
    replicated_df = entries.join(
        materialize_table(buckets, "buckets"), "key"
    ).withColumn("other", F.explode(other_slice_ids))
    tile_id = F.least(slice_id, other_slice_id) * total_slices + F.greatest(
        slice_id, other_slice_id
    )
    return _partition_by_tile(
        replicated_df, entries.columns, tile_id, F.signum(slice_id - other_slice_id)
    )


def build_disjoint_tiles(
    entries: DataFrame, member_col: str, buckets: DataFrame
) -> DataFrame:
    """Hash-partition each ``(key, portions)`` bucket into ``portions`` disjoint tiles."""
    tile_id = F.pmod(F.xxhash64("key", member_col), F.col("portions"))
    return _partition_by_tile(
        entries.join(buckets, "key"), entries.columns, tile_id, F.lit(0)
    )


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no tile is split across batches."""
    return rebatch_by_group(batches, _TILE_KEY, COMPARISON_BYTES)


def iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of candidate pairs, pairing each row with at most one earlier row per step.

    In a single-slice tile, each row is paired with all preceding rows. In a two-slice tile, each
    row of the second slice is paired with all rows of the first.
    """
    starts = _group_start_per_row(tiles, _TILE_KEY)
    row_indices = np.arange(len(tiles))
    ends = np.where(
        tiles["side"].to_numpy(),
        _group_start_per_row(tiles, (*_TILE_KEY, "side")),
        row_indices,
    )
    row_indices = np.argsort(starts - ends, kind="stable")
    candidate_starts = starts[row_indices]
    remaining_counts = len(row_indices) - np.bincount(ends - starts).cumsum()[:-1]
    for step, count in enumerate(remaining_counts.tolist()):
        yield candidate_starts[:count] + step, row_indices[:count]


def _partition_by_tile(
    entries: DataFrame, columns: Sequence[str], tile_id: Column, side: Column
) -> DataFrame:
    tiled_df = entries.select(
        *columns, tile_id.alias("tile"), side.cast("byte").alias("side")
    )
    return tiled_df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "side")


def _group_start_per_row(tiles: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return, for each row, the start index of its run of equal keys."""
    starts = group_starts(tiles, keys)
    return np.repeat(starts, np.diff(starts, append=len(tiles)))
