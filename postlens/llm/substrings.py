"""Exact substring deduplication using difference-cover anchors.

A *difference cover* is a set of residues modulo a period whose differences include every residue.
For any two positions, some common offset smaller than the period therefore maps both into the
cover. Two copies of a long window thus share a short *anchor* at a cover position, regardless of
alignment. Only anchors are hashed across the whole corpus, about one per four words.

Duplicate anchors are then extended by grouping, with no pairwise comparison. An anchor's *context*
is the span of all windows that contain it. If the whole context is duplicated, so are its windows.
If an anchor has several distinct contexts, one occurrence of each is checked window by window.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_digest, xxh3_128_digest

from postlens.llm.batches import slice_by_text_bytes
from postlens.llm.tables import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    materialize_table,
    with_struct_fields,
)

WINDOW_WORDS = 35

# This period has a difference cover of size 5 and gives 15-word anchors for a 35-word window.
PERIOD = 21

# The search for a minimum difference cover is too slow for larger periods.
MAX_PERIOD = 40

# Bytes of text that a task hashes and deduplicates locally at a time.
SLICE_BYTES = 4 << 20

_POSITION_KEY = (*ROW_KEY, "start")
_HASHED_SCHEMA = (
    "doc long, version int, start int, repeated boolean, high long, low long"
)
_FLAGGED_SCHEMA = "doc long, version int, start int, repeated boolean, variant boolean"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)


def drop_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, period: int = PERIOD
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the input.

    Words are split on ASCII whitespace and matched exactly; passages are compared by 128 hash bits.
    All occurrences are removed, including those within one text and those in duplicate rows. Each
    word is removed with its trailing whitespace, and other formatting is preserved. ``period``
    affects performance but not the result.

    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (0-based word positions, end exclusive).
    A null text stays null and has no words. Ids may be null or duplicated, and texts of any length
    are supported. Other columns pass through, and empty input produces empty output.
    """
    if not 1 <= period <= min(window_words, MAX_PERIOD):
        raise ValueError(
            f"the period must be from 1 to the window's length, at most {MAX_PERIOD}"
        )
    content = F.col("text").cast("binary").alias("content")

    cover_mask = np.isin(np.arange(period), difference_cover(period))
    anchor_matches = _find_passage_matches(
        docs.select(*row_key(), content),
        partial(_hash_anchors, window_words, cover_mask),
    )

    candidates, variants_col = join_by_row_key(
        docs.select("doc_id", "text"), anchor_matches, "variants"
    )
    candidates = candidates.where(F.array_size(variants_col) > 0).select(
        *row_key(), content, variants_col
    )
    window_matches = _find_passage_matches(
        candidates, partial(_hash_windows, window_words, period)
    )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_spans(contents: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = zip(contents, *repeats.flatten())
        return pa.array(
            [_remove_repeated_spans(*row, window_words, period) for row in rows],
            _RESULT_TYPE,
        )

    matches = anchor_matches.withColumnRenamed("repeated", "contexts").join(
        window_matches, list(ROW_KEY), "left"
    )
    matches = matches.select(
        *ROW_KEY, F.struct("contexts", "repeated").alias("repeats")
    )
    joined_df, repeats_col = join_by_row_key(docs, matches, "repeats")
    return with_struct_fields(
        joined_df, remove_spans(content, repeats_col), *_RESULT_TYPE.names
    ).drop(repeats_col)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo ``period``."""
    # Every cover contains two consecutive residues, so it can be shifted to include 0 and 1.
    prefix = tuple(range(min(2, period)))
    for suffix_size in count():
        for suffix in combinations(range(2, period), suffix_size):
            cover = prefix + suffix
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def _find_passage_matches(docs: DataFrame, hash_fn: Callable) -> DataFrame:
    """Hash each passage into two longs and collect the start positions of matches per document.

    ``repeated`` lists the passages that match another on both ``high`` and ``low``. Where passages
    share ``high`` but differ in ``low``, ``variants`` includes a representative of each ``low``.
    """
    # Sort for determinism: a retried task must deduplicate and partition its rows the same way.
    sorted_df = docs.sortWithinPartitions(*ROW_KEY)
    hashed_df = sorted_df.mapInArrow(partial(_hash_passages, hash_fn), _HASHED_SCHEMA)
    partitioned_df = hashed_df.repartition("high").sortWithinPartitions(
        "high", "low", *_POSITION_KEY
    )
    flagged_df = partitioned_df.mapInArrow(
        _flag_duplicates, _FLAGGED_SCHEMA
    ).repartition(*ROW_KEY)
    agg_exprs = [
        F.collect_set(F.when(F.col(flag), F.col("start"))).alias(name)
        for flag, name in (("repeated", "repeated"), ("variant", "variants"))
    ]
    return materialize_table(flagged_df.groupBy(*ROW_KEY).agg(*agg_exprs), "matches")


def _flag_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield duplicates and variants from sorted hashes. A batch's last row may be emitted twice."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        high = batch["high"].to_numpy()
        low = batch["low"].to_numpy()
        is_repeated = _duplicate_masks(high, low)[1] | batch["repeated"].to_numpy(
            zero_copy_only=False
        )
        low_changed = np.append(False, (high[1:] == high[:-1]) & (low[1:] != low[:-1]))
        is_variant = low_changed | np.roll(low_changed, -1)
        flagged = batch.select(_POSITION_KEY).append_column(
            "repeated", pa.array(is_repeated)
        )
        yield flagged.append_column("variant", pa.array(is_variant)).filter(
            is_repeated | is_variant
        )
        carryover = [batch[-1:]]


def _duplicate_masks(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted hashes: equal to the previous, and equal to either neighbor."""
    matches_prev = np.zeros(len(high), dtype=bool)
    matches_prev[1:] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return matches_prev, matches_prev | np.roll(matches_prev, -1)


class _TokenizedText:
    """Text with whitespace normalized to single spaces, so any passage is a contiguous slice."""

    def __init__(self, content: pa.Scalar):
        self._joined = b" ".join([b"", *(content.as_py() or b"").split(), b""])
        self._gaps = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))

    def __len__(self) -> int:
        return len(self._gaps) - 1

    def hashes(
        self, starts: np.ndarray, ends: np.ndarray, digest_fn: Callable
    ) -> np.ndarray:
        """Hash each ``[start, end)`` word range and return the concatenated digests as int64s."""
        joined = self._joined
        bounds = zip(self._gaps[starts].tolist(), self._gaps[ends].tolist())
        return np.frombuffer(
            b"".join([digest_fn(joined[a:b]) for a, b in bounds]), np.int64
        )


def _hash_anchors(
    window: int, cover_mask: np.ndarray, words: _TokenizedText
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor start positions and an (anchor hash, context hash) pair for each."""
    period, num_words = len(cover_mask), len(words)
    anchor_length = window - period + 1
    starts = np.arange(num_words - anchor_length + 1 if num_words >= window else 0)
    starts = starts[cover_mask[starts % period]]
    prefix_lengths = np.minimum(starts, period - 1)
    context_hashes = words.hashes(
        starts - prefix_lengths, np.minimum(starts + window, num_words), xxh3_64_digest
    )
    anchor_hashes = words.hashes(starts, starts + anchor_length, xxh3_64_digest)
    return starts, np.column_stack([anchor_hashes, context_hashes ^ prefix_lengths])


def _hash_windows(
    window: int, period: int, words: _TokenizedText, anchors: pa.ListScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and 128-bit hashes of windows containing any of the anchors."""
    anchor_starts = _positions_to_numpy(anchors)
    starts = np.flatnonzero(
        _coverage_mask(
            anchor_starts - period + 1, anchor_starts + 1, len(words) - window + 1
        )
    )
    return starts, words.hashes(starts, starts + window, xxh3_128_digest).reshape(-1, 2)


def _hash_passages(
    hash_fn: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["content"], SLICE_BYTES):
            contents, *extra_cols = batch[row_slice].drop_columns(ROW_KEY).columns
            starts, hashes = zip(
                *map(hash_fn, map(_TokenizedText, contents), *extra_cols)
            )
            yield _build_hash_batch(batch[row_slice], starts, np.concatenate(hashes))


def _build_hash_batch(
    docs: pa.RecordBatch, starts: Sequence[np.ndarray], hashes: np.ndarray
) -> pa.RecordBatch:
    """Build one row per passage. Among duplicates within the batch, only one keeps its hash.

    The rest are already flagged as repeated and use their document id as the shuffle key instead,
    so a very frequent passage does not cause partition skew.
    """
    order = np.argsort(hashes[:, 0])
    matches_prev, is_repeated = np.empty((2, len(order)), dtype=bool)
    matches_prev[order], is_repeated[order] = _duplicate_masks(*hashes[order].T)
    row_keys = docs.select(ROW_KEY).take(
        np.repeat(np.arange(len(docs)), list(map(len, starts)))
    )
    columns = {
        "doc": row_keys["doc"],
        "version": row_keys["version"],
        "start": np.concatenate(starts).astype(np.int32),
        "repeated": is_repeated,
        "high": np.where(matches_prev, row_keys["doc"].to_numpy(), hashes[:, 0]),
        "low": np.where(matches_prev, 0, hashes[:, 1]),
    }
    return pa.record_batch(columns)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions below ``length`` covered by any ``[start, end)`` range."""
    start_counts = np.bincount(np.clip(starts, 0, length), minlength=length + 1)
    end_counts = np.bincount(np.clip(ends, 0, length), minlength=length + 1)
    return np.cumsum(start_counts - end_counts)[:length] > 0


def _positions_to_numpy(positions: pa.ListScalar) -> np.ndarray:
    return (
        positions.values.to_numpy()
        if positions.is_valid
        else np.empty(0, dtype=np.int32)
    )


def _remove_repeated_spans(
    content: pa.Scalar,
    anchors: pa.ListScalar,
    windows: pa.ListScalar,
    window: int,
    period: int,
) -> tuple:
    """Remove a text's repeated anchor contexts and windows, returning a ``_RESULT_TYPE`` tuple."""
    text = content.as_py()
    anchors = _positions_to_numpy(anchors)
    windows = _positions_to_numpy(windows)
    byte_values = np.frombuffer(b" " + (text or b""), np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    word_offsets = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    if not len(anchors) + len(windows):
        return text, len(word_offsets), 0, []
    first_starts = np.append(anchors - period + 1, windows)
    last_starts = np.append(anchors, windows)
    is_removed = _coverage_mask(first_starts, last_starts + window, len(word_offsets))
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_bounds = [
        0,
        *np.append(word_offsets, len(text))[span_bounds].tolist(),
        len(text),
    ]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        deduped_text,
        len(word_offsets),
        int(is_removed.sum()),
        list(map(tuple, span_bounds.reshape(-1, 2).tolist())),
    )
