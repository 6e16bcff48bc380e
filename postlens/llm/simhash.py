"""Near-duplicate document detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

A fingerprint's segments are arranged in a ring. If two fingerprints differ in at most ``d`` bits,
some segment starts a *chain*: for every length ``l``, the next ``l`` of the ``m`` segments differ
in at most ``l * d / m`` bits. The first segments of a chain serve as hash keys, the later ones
prune a bucket's candidate pairs, and only the remaining pairs get the full Hamming distance check.

A large cluster of near-duplicates skews its buckets, but most of its edges are redundant. An
oversized bucket is therefore first compared only within small chunks, which connects most of the
cluster. Only the members outside the bucket's largest component are then compared with all of it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import UnionFind, connected_components
from postlens.llm.tables import ROW_KEY, row_key, unique_column_name, materialize_table
from postlens.llm.tiles import (
    iter_candidate_pairs,
    build_disjoint_tiles,
    build_tiles,
    rebatch_by_tile,
)

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# A bucket with more distinct fingerprints than this is oversized and split into chunks of this size.
PORTION_FINGERPRINTS = 256

# Pairs left unresolved by the chunked pass are compared in tiles of two slices of this size.
SLICE_FINGERPRINTS = 1_024

# Shingles per batch when counting bits, capped so that a 16-bit counter cannot overflow.
_VOTES_PER_STEP = 65_535


@dataclass(frozen=True)
class Ring:
    """The pigeonring segments and chains for a maximum Hamming distance.

    A distance of three gives eight segments and 24 keys of 32 bits, so unrelated fingerprints
    rarely share a bucket even among billions.
    """

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"the distance must be from 0 to {BITS // 2 - 1} bits")

    @property
    def segments(self) -> int:
        return 2 * (self.max_distance + 1)

    @property
    def key_length(self) -> int:
        """The length of the longest chain that allows at most one differing bit."""
        return max(
            length for length in range(self.segments + 1) if self.budget(length) <= 1
        )

    def budget(self, length: int) -> int:
        """Return how many bits may differ in the first ``length`` segments of a chain."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets) -> int:
        """Return the bitmask of the segments at ``offsets`` from ``start``, as a signed long."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        bits = sum(
            1 << bit
            for bit in range(BITS)
            if bit * self.segments // BITS in segment_ids
        )
        return bits - (bits >> (BITS - 1) << BITS)

    def key_masks(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs used to build bucket keys.

        Two fingerprints with a chain from ``start`` are equal under at least one of its masks.
        """
        offsets = range(self.key_length)
        may_differ = [offset for offset in offsets if self.budget(offset + 1)]
        return [
            (start, self.mask(start, set(offsets) - set(differing)))
            for start in range(self.segments if may_differ else 1)
            for differing in combinations(may_differ, self.budget(self.key_length))
        ]

    def chain_checks(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks, budget)`` for each budget's longest chain, with one mask per start."""
        starts = range(self.segments)
        return [
            (
                np.array([self.mask(start, range(length)) for start in starts]),
                self.budget(length),
            )
            for length in range(self.key_length, self.segments)
            if self.budget(length) < self.budget(length + 1)
        ]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text's word shingles, duplicates included, as a signed long.

    Text is tokenized on ASCII whitespace and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words forms one shingle. A null text, or one without words, hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the minimum id in the connected component. Rows with a null id are grouped like any other;
    ``component_id`` is null only if all ids in the component are. Texts without words form one
    group. Other columns are ignored. Texts are hashed in full, and empty input yields no groups.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labeled = members.join(materialize_table(component_ids, "group-ids"), "root")
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns.

    The row with the lowest id is kept, nulls last. Ties, including duplicates, are resolved by text.
    """
    min_row_key = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY))
    canonical = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_row_key.alias("first"))
    )
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY]
    canonical_keys = canonical.select(*(f"first.{name}" for name in ROW_KEY)).toDF(
        *key_cols
    )
    deduplicated = docs.withColumns(dict(zip(key_cols, row_key()))).dropDuplicates(
        key_cols
    )
    return deduplicated.join(canonical_keys, key_cols).drop(*key_cols)


def find_fingerprint_roots(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Map each non-null ``fingerprint`` to its component's minimum, as ``(node, root)``.

    Fingerprints that are their own root are omitted.
    """
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    entries = _entries(distinct, ring)
    bucket_sizes = entries.groupBy("key").count().filter("count > 1")
    num_chunks = F.ceil(F.col("count") / PORTION_FINGERPRINTS).alias("portions")
    buckets = materialize_table(bucket_sizes.select("key", num_chunks), "buckets")
    tiles = build_disjoint_tiles(entries, "fingerprint", buckets)
    roots = connected_components(_build_edges(tiles, ring, "fingerprint"))

    oversized = buckets.filter("portions > 1").select("key")
    if oversized.isEmpty():
        return roots
    oversized_entries = materialize_table(
        _entries(_with_roots(distinct, roots), ring).join(oversized, "key"), "crowds"
    )
    return connected_components(
        _build_edges(_build_unresolved_tiles(oversized_entries), ring, "root").union(
            roots
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, id and fingerprint, plus its group's minimum fingerprint as ``root``."""
    ring = Ring(max_distance)
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_table(
        docs.select(*row_key(), "doc_id", fingerprint_col), "fingerprints"
    )
    return _with_roots(fingerprints, find_fingerprint_roots(fingerprints, ring))


def _with_roots(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _entries(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Explode each row into one entry per bucket, adding the bucket ``key`` and chain ``start``."""
    keys = [
        F.struct(
            F.xxhash64(F.lit(mask_idx), F.col("fingerprint").bitwiseAND(mask)).alias(
                "key"
            ),
            F.lit(start).cast("byte").alias("start"),
        )
        for mask_idx, (start, mask) in enumerate(ring.key_masks())
    ]
    return fingerprints.select("*", F.inline(F.array(*keys)))


def _build_unresolved_tiles(entries: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest component."""
    component_sizes = entries.groupBy("key", "root").count()
    largest = component_sizes.groupBy("key").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    flagged = entries.join(materialize_table(largest, "largest-groups"), "key")
    flagged = flagged.withColumn("settled", F.col("root") == F.col("largest")).drop(
        "largest"
    )
    load = F.lit(1 / SLICE_FINGERPRINTS)
    return build_tiles(
        materialize_table(flagged, "crowds"), "fingerprint", load, F.col("settled")
    )


def _build_edges(tiles: DataFrame, ring: Ring, node: str) -> DataFrame:
    """Return enough edges between ``node`` values to connect all near-duplicates in each tile."""
    return tiles.mapInArrow(
        partial(_build_tile_edges, ring, node), "node long, parent long"
    )


def _build_tile_edges(
    ring: Ring, node: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_tile(batches):
        union_find = UnionFind(tiles[node])
        buffer = []
        num_buffered = 0
        for pairs in _find_close_pairs(ring, tiles):
            buffer.append(pairs)
            num_buffered += pairs.shape[1]
            # Each union scans all rows, so buffer at least that many pairs to amortize the cost.
            if num_buffered >= len(tiles):
                union_find.unite(*np.hstack(buffer))
                buffer, num_buffered = [], 0
        if buffer:
            union_find.unite(*np.hstack(buffer))
        yield union_find.links()


def _find_close_pairs(ring: Ring, tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the candidate pairs that pass the chain filters and the full Hamming distance check."""
    fingerprints = tiles["fingerprint"].to_numpy()
    starts = tiles["start"].to_numpy()
    chain_filters = [
        (fingerprints & masks[starts], budget) for masks, budget in ring.chain_checks()
    ]
    for left, right in iter_candidate_pairs(tiles):
        for bits, budget in [*chain_filters, (fingerprints, ring.max_distance)]:
            within_budget = np.flatnonzero(
                _bits(bits.take(left) ^ bits.take(right)) <= budget
            )
            left = left.take(within_budget)
            right = right.take(within_budget)
        yield np.stack([left, right])


def _bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for offset in range(0, len(hashes), _VOTES_PER_STEP):
        bits = np.unpackbits(hashes[offset : offset + _VOTES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
