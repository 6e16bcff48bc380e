"""Exact and fuzzy line deduplication using a partition-based edit distance join.

Every line probes the segment index from :mod:`postlens.llm.segments`. The join shuffles only
hashes. Text is fetched for lines that have a candidate match, and candidates are verified with a
banded bit-parallel edit distance.
"""

from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from postlens.llm.components import UnionFind, connected_components
from postlens.llm.edit_distance import within_edit_distance
from postlens.llm.segments import probe_keys, split_oversized_buckets
from postlens.llm.tables import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    unique_column_name,
    materialize_table,
)
from postlens.llm.tiles import iter_candidate_pairs, build_tiles, rebatch_by_tile

MAX_EDITS = 2

# Below this length, two edits affect more than 10% of a line and tend to change its meaning.
MIN_FUZZY_LENGTH = 20

# Buckets that exceed these line or byte limits are compared across multiple tiles.
SLICE_LINES = 1_024
SLICE_BYTES = 4 << 20

# Buckets that span more slices than this are first split on additional segments.
OVERSIZED_BUCKET_SLICES = 4

_HISTOGRAM_BINS = 32


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_length: int = MIN_FUZZY_LENGTH,
) -> DataFrame:
    """Deduplicate lines of ``text`` across the corpus and add ``n_lines`` and ``removed_lines``.

    Text is split on line feeds. Two lines match if they are equal, or if both have at least
    ``min_fuzzy_length`` characters and are within ``max_edits`` edits. Matches are clustered
    transitively, and only the first line of each cluster is kept, ordered by id (nulls last) and
    then position. ``removed_lines`` lists each removed line's zero-based ``position``, along with
    the document (``kept_in``) and position (``kept_at``) of the line retained for its cluster.

    Blank lines are always kept. Null text stays null and has no lines. Rows with the same id and
    text count as one document and get the same result; different texts with the same id are ordered
    by hash. Lines may be any length. Other columns pass through, and empty input gives empty output.
    """
    if not 0 <= max_edits < min_fuzzy_length:
        raise ValueError("max_edits must be at least 0 and below min_fuzzy_length")
    lines = _explode_lines(docs)
    hashed_lines = materialize_table(
        _hash_lines(lines, max_edits, min_fuzzy_length), "line-hashes"
    )
    components = connected_components(
        _build_edges(lines, _find_candidate_entries(hashed_lines, max_edits), max_edits)
    )
    joined, removed_col = join_by_row_key(
        docs,
        _find_lines_to_remove(hashed_lines.drop("keys", "tag"), components),
        "removed",
    )

    lines_col = unique_column_name(joined, "parts")
    positions = F.sequence(F.lit(0), F.array_size(lines_col) - 1)
    kept_positions = F.array_except(positions, F.col(removed_col)["position"])
    deduplicated_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    output_columns = {
        "text": F.coalesce(deduplicated_text, "text"),
        "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("long"),
        "removed_lines": F.coalesce(removed_col, F.array()),
    }
    return (
        joined.withColumn(lines_col, _split_lines(F.col("text")))
        .withColumns(output_columns)
        .drop(lines_col, removed_col)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its location and a ``tag`` hash for text lookups."""
    keyed_docs = docs.select(
        F.col("doc_id").isNull().alias("unnamed"), *row_key(), "text"
    )
    return (
        keyed_docs.select(
            "unnamed", *ROW_KEY, F.posexplode(_split_lines(F.col("text")))
        )
        .withColumnsRenamed({"pos": "position", "col": "line"})
        .filter(F.btrim("line", F.lit(" \t\x0b\f\r")) != "")
        .withColumn("tag", F.xxhash64("line"))
    )


def _hash_lines(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Replace each line with a 128-bit ``digest`` and its probe ``keys``.

    Only the first occurrence of a line in each batch gets keys.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest_cache = {}
            digests = []
            keys = array("Q")
            offsets = [0]
            for line in batch["line"].to_numpy(zero_copy_only=False):
                if line not in digest_cache:
                    digest_cache[line] = xxh3_128_digest(line.encode())
                    keys.extend(probe_keys(line, max_edits, min_length))
                digests.append(digest_cache[line])
                offsets.append(len(keys))
            key_lists = pa.ListArray.from_arrays(offsets, np.frombuffer(keys, np.int64))
            hashed_batch = batch.drop_columns("line").append_column(
                "digest", pa.array(digests)
            )
            yield hashed_batch.append_column("keys", key_lists)

    schema = f"{lines.drop('line').schema.toDDL()}, digest binary, keys array<long>"
    return lines.mapInArrow(hash_batches, schema)


def _find_candidate_entries(hashed_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(key, tag, indexed)`` for both sides of each probe matching another line's segment."""
    probes = hashed_lines.select(
        "tag", F.posexplode("keys").alias("number", "key")
    ).select("key", "tag", (F.col("number") <= max_edits).alias("indexed"))
    sole_owner = F.when(F.min("tag") == F.max("tag"), F.min("tag"))
    segment_index = (
        probes.filter("indexed").groupBy("key").agg(sole_owner.alias("owner"))
    )
    matches = probes.join(materialize_table(segment_index, "segments"), "key")
    matches = matches.filter(~F.col("owner").eqNullSafe(F.col("tag")))
    # Lines that share a segment match each other, but a sole owner must be emitted explicitly.
    sides = F.array(
        F.struct("tag", "indexed"),
        F.struct(F.col("owner").alias("tag"), F.lit(True).alias("indexed")),
    )
    candidates = matches.select("key", F.inline(sides)).filter(F.col("tag").isNotNull())
    return materialize_table(
        candidates.groupBy("key", "tag").agg(F.max("indexed").alias("indexed")),
        "meetings",
    )


def _build_edges(lines: DataFrame, candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return enough edges between line digests to connect all near-duplicate lines."""
    lines_by_tag = lines.groupBy("tag").agg(F.collect_set("line").alias("line"))
    candidate_lines = lines_by_tag.join(candidates, "tag").withColumn(
        "line", F.explode("line")
    )
    load = F.least(F.lit(1.0), 1 / SLICE_LINES + F.octet_length("line") / SLICE_BYTES)
    entries = split_oversized_buckets(
        materialize_table(candidate_lines, "line-candidates"),
        load / OVERSIZED_BUCKET_SLICES,
        max_edits,
    )
    verify_pairs = partial(_build_tile_edges, max_edits)
    return build_tiles(entries, "tag", load).mapInArrow(
        verify_pairs, "node binary, parent binary"
    )


def _build_tile_edges(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_tile(batches):
        lines = tiles["line"].to_numpy(zero_copy_only=False)
        is_indexed = tiles["indexed"].to_numpy(zero_copy_only=False)
        histograms = _char_histograms(lines)
        union_find = UnionFind(
            pa.array([xxh3_128_digest(line.encode()) for line in lines])
        )
        for left, right in iter_candidate_pairs(tiles):
            is_disconnected = union_find.roots(left) != union_find.roots(right)
            needs_check = is_disconnected & (is_indexed[left] | is_indexed[right])
            left, right = left[needs_check], right[needs_check]
            # Prefilter by histogram: an edit changes at most two character counts, each by one.
            passes_filter = (
                np.abs(histograms[left] - histograms[right]).sum(axis=1)
                <= 2 * max_edits
            )
            left, right = left[passes_filter], right[passes_filter]
            checks = (
                within_edit_distance(a, b, max_edits)
                for a, b in zip(lines[left], lines[right])
            )
            is_match = np.fromiter(checks, dtype=bool)
            union_find.unite(left[is_match], right[is_match])
        yield union_find.links()


def _char_histograms(lines: np.ndarray) -> np.ndarray:
    counts = np.empty((len(lines), _HISTOGRAM_BINS), dtype=np.int32)
    for row, line in enumerate(lines):
        code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        counts[row] = np.bincount(
            code_points % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS
        )
    return counts


def _find_lines_to_remove(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Return a sorted ``removed`` array of duplicate lines for each document that has any."""
    clustered = occurrences.join(
        components.withColumnRenamed("node", "digest"), "digest", "left"
    ).select(
        F.coalesce("root", "digest").alias("root"),
        F.struct("unnamed", *ROW_KEY, "position").alias("place"),
    )
    first_occurrences = (
        clustered.groupBy("root")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = clustered.join(
        materialize_table(first_occurrences, "first-lines"), "root"
    ).filter("place != first")
    kept_in = F.when(~F.col("first.unnamed"), F.col("first.doc")).alias("kept_in")
    kept_at = F.col("first.position").alias("kept_at")
    removed = F.sort_array(F.collect_set(F.struct("place.position", kept_in, kept_at)))
    return duplicates.groupBy(*(f"place.{name}" for name in ROW_KEY)).agg(
        removed.alias("removed")
    )
