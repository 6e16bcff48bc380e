"""Length-aware segment index for the edit-distance join on lines (Pass-Join; Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains one
of them unchanged, near the same position. Segments are indexed by line length and segment number,
and each line probes the index with the few substrings that could match a segment.

Lines from the same template share a segment and skew one bucket, although few of them match.
Removing a shared substring keeps two matching lines within the threshold, so an oversized bucket is
joined again on the *remainders* of its lines, until the keys come from the fields that differ.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postlens.llm.batches import slice_by_text_bytes
from postlens.llm.tables import materialize_table

# Factor by which a split may grow a bucket's candidate pairs. Splitting on a long constant between
# two fields has no immediate benefit, but leaves a shorter remainder for the next split.
MAX_GROWTH = 1.1

# A split that exceeds MAX_GROWTH is still worthwhile above about DETOUR_LINES * length**2 lines.
DETOUR_LINES = 16

# Approximate bytes of line text that a task splits per batch.
SPLIT_BATCH_BYTES = 4 << 20


@lru_cache(maxsize=16_384)
def probes(length: int, max_edits: int, min_length: int) -> list[tuple[int, int, int]]:
    """Return ``(start, end, index)`` for each substring a line probes with, own segments first.

    ``index`` encodes a segment number and a line length of at most ``length``. Some unchanged
    segment has no more edits than segments on either side, which bounds how far it can shift.
    """
    num_segments = max_edits + 1
    own_segments, other_probes = [], []
    for other_length in range(max(min_length, length - max_edits), length + 1):
        length_diff = length - other_length
        for segment in range(num_segments):
            start = other_length * segment // num_segments
            end = other_length * (segment + 1) // num_segments
            remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining),
                min(segment, length_diff + remaining) + 1,
            ):
                probe = (
                    start + shift,
                    end + shift,
                    other_length * num_segments + segment,
                )
                (other_probes if length_diff or shift else own_segments).append(probe)
    return own_segments + other_probes


def probe_keys(
    line: str, max_edits: int, min_length: int = 0, parent: int = 0
) -> list[int]:
    """Return an unsigned hash for each of a line's :func:`probes`, scoped to bucket ``parent``."""
    return [
        xxh3_64_intdigest(line[start:end].encode(), parent + index)
        for start, end, index in probes(len(line), max_edits, min_length)
    ]


def get_remainders(
    line: str, key: int, parent: int, prefix_len: int, suffix_len: int, max_edits: int
) -> set[str]:
    """Return a line's remainders after removing the text shared by all lines in bucket ``key``.

    Strips the common prefix and suffix or, if both lengths are 0, removes the bucket's segment.
    A line that contains the segment at several positions may have several remainders.
    """
    if prefix_len or suffix_len:
        return {line[prefix_len : len(line) - suffix_len]}
    keyed_probes = zip(
        probe_keys(line, max_edits, parent=parent), probes(len(line), max_edits, 0)
    )
    return {
        line[:start] + line[end:]
        for probe_key, (start, end, _) in keyed_probes
        if probe_key == key % 2**64
    }


def split_oversized_buckets(
    entries: DataFrame, load: Column, max_edits: int
) -> DataFrame:
    """Repeatedly split each bucket whose total ``load`` exceeds 1 into child buckets.

    Entries are ``(key, tag, line, indexed)``, where ``indexed`` marks the key as one of the line's
    own segments. Lines within ``max_edits`` edits still share a bucket afterwards.

    When lines differ from a common text at different positions, a split adds candidate pairs that
    later splits remove. That overhead per line depends only on its length, so such a bucket is
    split only if it is large enough, and is otherwise left unchanged.
    """
    finalized = []
    entries = entries.withColumns(
        {"rest": F.col("line"), "parent": F.lit(0).cast("long")}
    )
    while not (
        oversized := _find_oversized_buckets(entries, load, max_edits)
    ).isEmpty():
        affixes = _common_affix_lengths(entries, oversized, max_edits)
        child_entries = _probe_remainders(entries.join(affixes, "key"), max_edits)
        split_keys, child_keys = _select_beneficial_splits(oversized, child_entries)
        finalized.append(entries.join(split_keys, "key", "left_anti"))
        entries = materialize_table(
            child_entries.join(child_keys, "key", "left_semi"), "line-candidates"
        )
    return reduce(DataFrame.unionByName, finalized, entries).drop("rest", "parent")


def _find_oversized_buckets(
    entries: DataFrame, load: Column, max_edits: int
) -> DataFrame:
    """Return oversized buckets with a non-empty segment, so every split shortens the remainders."""
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("crowd"),
        F.sum(load).alias("load"),
        F.min(F.length("rest")).alias("shortest"),
    )
    return materialize_table(
        buckets.filter((buckets.load > 1) & (buckets.shortest > max_edits)), "crowded"
    )


def _common_affix_lengths(
    entries: DataFrame, oversized: DataFrame, max_edits: int
) -> DataFrame:
    """Return the common prefix and suffix lengths of each bucket's remainders.

    Rows are ``(key, head, tail)``. Both lengths are 0 if a segment is longer than their sum.
    """

    @F.arrow_udf("int")
    def common_prefix_length(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        pairs = zip(min_values.to_pylist(), max_values.to_pylist())
        return pa.array([len(commonprefix(pair)) for pair in pairs], pa.int32())

    remainder = F.col("rest")
    reversed_remainder = F.reverse("rest")
    min_length = F.col("shortest")
    affixes = (
        entries.join(oversized, "key")
        .groupBy("key", "shortest")
        .agg(
            common_prefix_length(F.min(remainder), F.max(remainder)).alias("head"),
            common_prefix_length(
                F.min(reversed_remainder), F.max(reversed_remainder)
            ).alias("tail"),
        )
    )
    prefix_len = affixes["head"]
    suffix_len = F.least(affixes["tail"], min_length - affixes["head"])
    long_enough = ((prefix_len + suffix_len) * (max_edits + 1) >= min_length).cast(
        "int"
    )
    length_cols = (prefix_len * long_enough).alias("head"), (
        suffix_len * long_enough
    ).alias("tail")
    return materialize_table(affixes.select("key", *length_cols), "shared-ends")


def _probe_remainders(entries: DataFrame, max_edits: int) -> DataFrame:
    """Build the next level's entries, recording each one's source bucket as ``parent``."""
    input_cols = ("rest", "key", "parent", "head", "tail")
    passthrough_cols = ["key", "tag", "line", "indexed"]

    def compute_remainder_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in slice_by_text_bytes(batch["line"], SPLIT_BATCH_BYTES)
            ):
                rows, remainders, keys = [], [], []
                for row, entry in enumerate(
                    zip(*(chunk[name].to_pylist() for name in input_cols))
                ):
                    for remainder in get_remainders(*entry, max_edits):
                        rows.append(row)
                        remainders.append(remainder)
                        keys.append(probe_keys(remainder, max_edits, parent=entry[1]))
                signed_keys = pa.array(keys, pa.list_(pa.uint64())).view(
                    pa.list_(pa.int64())
                )
                result = chunk.select(passthrough_cols).take(pa.array(rows, pa.int64()))
                result = result.append_column("rest", pa.array(remainders, pa.string()))
                yield result.append_column("keys", signed_keys)

    schema = "key long, tag long, line string, indexed boolean, rest string, keys array<long>"
    keyed_remainders = materialize_table(
        entries.mapInArrow(compute_remainder_keys, schema), "line-rests"
    )
    return (
        keyed_remainders.withColumnRenamed("key", "parent")
        .select("*", F.posexplode("keys").alias("number", "key"))
        .withColumn("indexed", F.col("indexed") & (F.col("number") <= max_edits))
        .drop("keys", "number")
    )


def _select_beneficial_splits(
    oversized: DataFrame, child_entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of the buckets worth splitting and of the child buckets that replace them."""
    buckets = child_entries.groupBy("parent", "key").agg(
        F.count("*").alias("size"), F.max("indexed").alias("indexed")
    )
    children = materialize_table(
        buckets.filter("indexed AND size > 1"), "finer-buckets"
    )
    pair_counts = (
        children.groupBy("parent").agg(F.sum(F.pow("size", 2))).toDF("key", "pairs")
    )
    within_growth_limit = F.zeroifnull("pairs") <= MAX_GROWTH * F.pow("crowd", 2)
    amortizes_overhead = F.col("crowd") > DETOUR_LINES * F.pow("shortest", 2)
    beneficial = oversized.join(pair_counts, "key", "left").filter(
        within_growth_limit | amortizes_overhead
    )
    split_keys = materialize_table(beneficial.select("key"), "splits")
    return split_keys, children.join(split_keys.toDF("parent"), "parent").select("key")
