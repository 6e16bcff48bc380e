"""Exact nearest neighbours in Hamming space by multi-index hashing (Norouzi et al., 2014).

Each code is split into ``m`` segments, with one hash table per segment. A search probes the tables
round-robin, increasing the radius by one bit per round. After step ``t`` every code within ``t``
bits has been seen, so the search stops as soon as its k-th best verified distance is at most ``t``.

Codes and queries are hash-partitioned into blocks that each fit in a task, and every code block is
indexed and searched for every query block. Code blocks are processed in *waves* of increasing size.
A query's current k-th best match bounds the next wave, which searches no further and returns only
better matches, so the search radius and match count shrink as more of the table is scanned.
Each block indexes at most k copies of a code, and duplicate queries share one search.
"""

from collections.abc import Iterator
from functools import cache
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm.tables import materialize_table
from postlens.operators.ordering import top_per_group

NEIGHBORS = 10

BLOCK_CODES = 1 << 20
BLOCK_QUERIES = 1 << 14

# Each wave multiplies the total number of blocks searched by this factor.
WAVE_GROWTH = 8

# Approximate batch size for bucket lookups and candidate verification within a task.
STEP = 1 << 16

# Maximum tasks per wave. With more tiles than this, a task searches several sequentially.
MAX_TASKS = 1 << 16

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbor_id": pa.int64(), "distance": pa.int32()}
)


def sign_code(vector: Column) -> Column:
    """Binarize a vector, setting one bit per positive component and padding to whole bytes.

    Null and NaN components are treated as non-positive. A null vector yields a null code.
    """

    @F.arrow_udf("binary")
    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_numpy(zero_copy_only=False)
        codes = [
            None if row is None else np.packbits(row > 0).tobytes() for row in rows
        ]
        return pa.array(codes, pa.binary())

    return pack_sign_bits(vector)


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBORS,
    block_codes: int = BLOCK_CODES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's exact k nearest codes as ``(query_id, rank, neighbor_id, distance)``.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Ties go to
    the lower id, and a query present in ``codes`` matches itself. Only codes of equal length are
    compared. Rows with a null id or a null or empty code are dropped, and both inputs are
    deduplicated. Queries with the same id share one ranking. Empty input yields an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    codes = _filter_valid_codes(codes)
    queries = _filter_valid_codes(queries)
    num_query_blocks = max(ceil(queries.count() / block_queries), 1)
    first_wave_size = ceil(
        codes.sparkSession.sparkContext.defaultParallelism / num_query_blocks
    )
    num_code_blocks = max(ceil(codes.count() / block_codes), first_wave_size)
    codes = codes.withColumn("code_block", _block_id(num_code_blocks))
    queries = queries.withColumn("query_block", _block_id(num_query_blocks))

    initial_bounds = {"reach": 8 * F.length("code"), "rival": F.lit(None).cast("long")}
    wave = range(first_wave_size)
    top_k = _top_k_matches(
        _search_wave(
            codes, queries.withColumns(initial_bounds), wave, num_query_blocks, k
        ),
        k,
    )
    while wave := range(wave.stop, min(wave.stop * WAVE_GROWTH, num_code_blocks)):
        top_k = materialize_table(top_k, "nearest")
        new_matches = _search_wave(
            codes, _with_search_bounds(queries, top_k, k), wave, num_query_blocks, k
        )
        top_k = _top_k_matches(top_k.drop("rank").union(new_matches), k)
    return top_k.select("query_id", "rank", "neighbor_id", "distance")


class MultiIndex:
    """Multi-index hash tables for one block, built from a byte matrix with one row per code."""

    def __init__(self, codes: np.ndarray):
        self._count = len(codes)
        self._words = _words(codes)
        num_bits = 8 * codes.shape[1]
        # Segments of log2(len(codes)) bits give about one code per bucket.
        num_segments = ceil(num_bits / max(len(codes).bit_length() - 1, 1))
        self._bits = np.array_split(np.arange(num_bits), num_segments)
        self._tables = []
        for positions, values in zip(self._bits, self._segments(codes)):
            offsets = np.append(
                0, np.bincount(values, minlength=1 << len(positions)).cumsum()
            )
            self._tables.append(
                (np.argsort(values).astype(np.int32), offsets.astype(np.int32))
            )

    def nearest(
        self, queries: np.ndarray, k: int, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's k nearest codes; lower rows win ties.

        ``reach`` is each query's maximum search distance. Unfilled slots have a distance above it.
        """
        query_words = _words(queries)
        segment_values = list(self._segments(queries))
        # Encode each match as distance * count + row so that numeric order equals rank order.
        top_k = np.outer(reach.astype(np.int64) + 1, np.full(k, self._count))
        pending = np.arange(len(queries))
        for step in count():
            radius, segment = divmod(step, len(self._tables))
            for query_idx, rows in self._probe(
                segment, radius, pending, segment_values[segment]
            ):
                distances = np.zeros(len(rows), dtype=np.int64)
                for code_word, query_word in zip(self._words, query_words):
                    distances += np.bitwise_count(
                        code_word.take(rows) ^ query_word.take(query_idx)
                    )
                _update_top_k(top_k, query_idx, distances * self._count + rows)
            pending = pending[
                np.minimum(top_k[:, -1] // self._count, reach)[pending] > step
            ]
            if not len(pending):
                return top_k % self._count, top_k // self._count

    def _segments(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per segment, holding that segment's integer value for every code."""
        for positions in self._bits:
            values = np.zeros(len(codes), dtype=np.int64)
            for bit in positions.tolist():
                values = values * 2 + (codes[:, bit // 8] >> bit % 8 & 1)
            yield values

    def _probe(
        self,
        segment: int,
        radius: int,
        query_idx: np.ndarray,
        segment_values: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) index pairs whose segment differs by ``radius`` bits."""
        rows, offsets = self._tables[segment]
        masks = _bit_flip_masks(len(self._bits[segment]), radius)
        for batch in _slice_by_size(np.full(len(query_idx), len(masks))):
            buckets = (segment_values[query_idx[batch], None] ^ masks).ravel()
            bucket_queries = np.repeat(query_idx[batch], len(masks))
            ends = offsets.take(buckets + 1)
            sizes = ends - offsets.take(buckets)
            for chunk in _slice_by_size(sizes):
                shifts = np.repeat(ends[chunk] - np.cumsum(sizes[chunk]), sizes[chunk])
                candidates = rows.take(np.arange(len(shifts)) + shifts)
                yield np.repeat(bucket_queries[chunk], sizes[chunk]), candidates.astype(
                    np.intp
                )


def _slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Return contiguous slices whose sizes sum to at most :data:`STEP`, excluding the first item."""
    totals = np.cumsum(sizes)
    starts = np.searchsorted(totals, np.arange(0, sizes.sum(), STEP), side="right")
    return (
        slice(*bounds)
        for bounds in pairwise([*dict.fromkeys(starts.tolist()), len(sizes)])
    )


def _update_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, matches: np.ndarray
) -> None:
    """Merge matches in place into the sorted ``top_k`` rows at ``query_idx``, dropping duplicates."""
    improved = np.flatnonzero(matches < top_k[:, -1].take(query_idx))
    if len(improved):
        changed = np.unique(query_idx[improved])
        stride = top_k[changed, -1].max() + 1
        existing = changed[:, None] * stride + top_k[changed]
        new = query_idx[improved] * stride + matches[improved]
        merged = np.sort(np.append(existing, new))
        query_rows, matches = np.divmod(merged[np.diff(merged, prepend=-1) > 0], stride)
        ranks = np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
        in_top_k = ranks < top_k.shape[1]
        top_k[query_rows[in_top_k], ranks[in_top_k]] = matches[in_top_k]


def _words(codes: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to columns of zero-padded 64-bit words."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64).T.copy()


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) == radius)


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    deduplicated = materialize_table(
        df.select(F.col("id").cast("long"), "code").distinct(), "codes"
    )
    return deduplicated.where(F.col("id").isNotNull() & (F.length("code") > 0))


def _block_id(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id", "code"), F.lit(blocks)).cast("int")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], ["distance", "neighbor_id"], k)


def _with_search_bounds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add the k-th match's distance (``reach``) and id (``rival``) as bounds for new matches."""
    kth_match = top_k.where(F.col("rank") == k).select(
        "query_id", "distance", "neighbor_id"
    )
    joined = queries.join(kth_match.toDF("id", "reach", "rival"), "id", "left")
    return joined.withColumn("reach", F.coalesce("reach", 8 * F.length("code")))


def _search_wave(
    codes: DataFrame, queries: DataFrame, wave: range, num_query_blocks: int, k: int
) -> DataFrame:
    """Return each query's matches from every code block in the wave."""

    def explode_block_ids(blocks: range) -> Column:
        return F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))

    def search_tile(code_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(code_block, query_block, k)

    wave_codes = codes.where(F.col("code_block").between(wave[0], wave[-1]))
    sides = [
        wave_codes.withColumn(
            "query_block", explode_block_ids(range(num_query_blocks))
        ),
        queries.withColumn("code_block", explode_block_ids(wave)),
    ]
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tile_cols = ("code_block", "query_block", "width")
    num_tasks = min(len(wave) * num_query_blocks, MAX_TASKS)
    grouped_codes, grouped_queries = (
        side.withColumn("width", F.length("code"))
        .repartition(num_tasks, *tile_cols)
        .groupBy(*tile_cols)
        for side in sides
    )
    return grouped_codes.cogroup(grouped_queries).applyInArrow(
        search_tile, from_arrow_schema(_MATCH_SCHEMA)
    )


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not (len(block) and len(queries)):
        return _MATCH_SCHEMA.empty_table()
    block = _limit_duplicate_codes(block, k).sort_by("id")
    unique_queries = queries.group_by("code", use_threads=False).aggregate(
        [("reach", "max")]
    )
    index = MultiIndex(_to_byte_matrix(block["code"]))
    query_matrix = _to_byte_matrix(unique_queries["code"])
    results = index.nearest(query_matrix, k, unique_queries["reach_max"].to_numpy())
    inverse_idx = pc.index_in(queries["code"], unique_queries["code"]).to_numpy()
    rows, distances = (values[inverse_idx].ravel() for values in results)

    repeated_queries = queries.drop_columns("code").take(
        np.repeat(np.arange(len(queries)), k)
    )
    neighbor_ids = block["id"].take(rows)
    wins_tie = (
        pc.less(neighbor_ids, repeated_queries["rival"]).fill_null(True).to_numpy()
    )
    matches = pa.table(
        [repeated_queries["id"], neighbor_ids, distances], schema=_MATCH_SCHEMA
    )
    return matches.filter(distances < repeated_queries["reach"].to_numpy() + wins_tie)


def _limit_duplicate_codes(block: pa.Table, k: int) -> pa.Table:
    """Keep the k lowest ids per code, since further duplicates always lose the tie-break."""
    ordered = block.sort_by([("code", "ascending"), ("id", "ascending")])
    exceeds_limit = pc.equal(
        ordered["code"][k:], ordered["code"][: max(len(ordered) - k, 0)]
    )
    return pa.concat_tables([ordered[:k], ordered[k:].filter(pc.invert(exceeds_limit))])


def _to_byte_matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    buffer = b"".join(codes.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint8).reshape(len(codes), -1)
